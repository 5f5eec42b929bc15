"""Quality scores from two classifiers that teach each other.

One classifier sees a document's words, the other what a page record tells
without them: source, language and layout numbers. Both start from labelled
documents. In each round they judge all unlabelled ones, and each passes a
number of its confident answers to the other as labels, spread over languages
and sources. At the end both are calibrated on labelled documents that neither
has learned from, and their evidence is added up, as for two views that are
independent given the answer.

Both are logistic regressions over hashed yes-or-no features. They learn on the
driver from a number of documents that does not grow with the corpus; features
are counted and documents judged in parallel. A beginning that different words
of a text share is a feature too, since inflected and compound words hide a
telling stem. Only those words and beginnings count whose frequency clearly
differs between good documents and those with one fault, within a language or
over all; rare ones would let the classifier learn its sample by heart.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from tarmac.llm.shared import map_rows, written

# Labelled documents to learn from, and confident answers handed over per view and round: in all, and per language, source and answer.
MAX_LABELLED = 20_000
MAX_HANDED_OVER = 4_000
HANDED_OVER_TOGETHER = 50
ROUNDS = 2
CONFIDENCE = 0.97
MIN_QUALITY = 0.5

FEATURES = 1 << 21
BEGINNING_BYTES = 5
FAULTS = ("quality = 0", "toxic = 1")

# How clearly the shares of good and of faulty documents must differ, as the root of the likelihood ratio statistic.
MIN_DEVIATION = 5.0

_FIRST_PASSES = {"words": 40, "page": 5}
_PENALTY = 1e-5
_CAPITALS = bytes(range(0x41, 0x5B))
_SIGNS = bytes(range(0x21, 0x30)) + bytes(range(0x3A, 0x41)) + bytes(range(0x5B, 0x61)) + bytes(range(0x7B, 0x7F))
_SIGNS_TO_SPACES = bytes.maketrans(_SIGNS, b" " * len(_SIGNS))
_ANY_TEXT = crc32(b"") % FEATURES


def word_features(text: str) -> list[int]:
    """Features of a text's words, as they stand and in lower case without signs, and one for any text.

    The first `BEGINNING_BYTES` of words are features if two or more different longer words begin so.
    """
    plain = set(text.lower().encode().translate(_SIGNS_TO_SPACES).split())
    beginnings = Counter([word[:BEGINNING_BYTES] for word in plain if len(word) > BEGINNING_BYTES])
    shared = [b"%b-" % beginning for beginning, words in beginnings.items() if words > 1]
    return list({crc32(word) % FEATURES for word in (*plain, *text.encode().split(), *shared, b"")})


def _deviation(held: Column, size: Column, other_held: Column, other_size: Column) -> Column:
    """Root of the likelihood ratio statistic for two groups of documents that hold a feature equally often."""
    share = (held + other_held) / (size + other_size)
    terms = [
        F.when(count > 0, count * F.log(count / expected)).otherwise(0.0)
        for seen, n in ((held, size), (other_held, other_size)) for count, expected in ((seen, n * share), (n - seen, n * (1 - share)))
    ]
    return F.sqrt(2 * F.greatest(sum(terms[1:], terms[0]), F.lit(0.0)))


def telling_features(labelled: DataFrame, min_deviation: float = MIN_DEVIATION) -> np.ndarray:
    """Marks the features that good documents and those with a fault hold clearly more or less often, and the one of any text.

    `labelled` has `text`, `lang`, `good` (0 or 1) and `faults`, an array of
    yes-or-no answers. Each fault is compared within every language and over all.
    """
    faults = range(len(labelled.select("faults").first()["faults"]) if not labelled.isEmpty() else 0)
    groups = ["fine", *[f"fault_{i}" for i in faults]]
    marks = [F.col("good").alias("fine"), *[(F.col("faults")[i] & (F.col("good") == 0)).cast("int").alias(f"fault_{i}") for i in faults]]
    lang = F.coalesce("lang", F.lit("")).alias("lang")
    held = map_rows(labelled.select("text", lang, *marks), "features array<int>, lang string, " + ", ".join(f"{g} int" for g in groups), lambda: lambda text, *rest: (word_features(text or ""), *rest))
    by_lang = held.select(F.explode("features").alias("feature"), "lang", *groups).groupBy("feature", "lang").agg(*[F.sum(g).alias(g) for g in groups])
    sizes = labelled.select(lang, *marks).groupBy("lang").agg(*[F.sum(g).alias(f"n_{g}") for g in groups])
    totals = sizes.agg(*[F.sum(f"n_{g}").alias(f"n_{g}") for g in groups]).first()
    all_langs = Window.partitionBy("feature")
    # Languages are at most as many as the documents that are learned from.
    counted = by_lang.select("*", *[F.sum(g).over(all_langs).alias(f"all_{g}") for g in groups]).join(F.broadcast(sizes), "lang")
    telling = F.lit(False)
    for fault in groups[1:]:
        for prefix, size in (("", lambda g: F.col(f"n_{g}")), ("all_", lambda g: F.lit(totals[f"n_{g}"]))):
            both = (size("fine") > 0) & (size(fault) > 0)
            telling = telling | F.coalesce(both & (_deviation(F.col(prefix + "fine"), size("fine"), F.col(prefix + fault), size(fault)) > min_deviation), F.lit(False))
    marked = np.zeros(FEATURES, bool)
    marked[[row["feature"] for row in counted.where(telling).select("feature").distinct().collect()]] = True
    marked[_ANY_TEXT] = True
    return marked


def page_features(text: bytes, source: str | None, lang: str | None) -> list[int]:
    """Source, language and rough layout numbers."""
    words, size = text.split(), max(1, len(text))
    share = lambda signs: (size - len(text.translate(None, signs))) / size
    facts = {
        "source": source, "lang": lang, "length": int(2 * math.log2(size)), "line": int(2 * math.log2(size / (1 + text.count(b"\n")))),
        "word": int(4 * math.log2(size / max(1, len(words)))), "capitals": int(25 * share(_CAPITALS)), "signs": int(25 * share(_SIGNS)),
        "distinct": int(10 * len(set(words)) / max(1, len(words))),
    }
    return [crc32(f"{name}={value}".encode()) % FEATURES for name, value in facts.items()]


@dataclass
class View:
    """A linear classifier, with the slope and intercept that calibrate its margins.

    `seen` holds how far each weight has been moved, for learning on; it is empty once that is done.
    """

    weights: np.ndarray
    seen: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def margin(self, features: np.ndarray | list[int]) -> float:
        return float(self.weights[features].sum()) / math.sqrt(len(features))

    def log_odds(self, features: np.ndarray | list[int]) -> float:
        return self.slope * self.margin(features) + self.intercept


@dataclass(frozen=True)
class QualityModel:
    """Both views, the words that count, and the log-odds of a good document."""

    words: View
    page: View
    telling: np.ndarray
    prior: float

    def chance(self, text: str, source: str | None, lang: str | None) -> float:
        evidence = -self.prior
        words = np.array(word_features(text))
        for view, features in ((self.words, words[self.telling[words]]), (self.page, page_features(text.encode(), source, lang))):
            evidence += view.log_odds(features)
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, evidence))))


def _log_odds(chance: float) -> float:
    return math.log(chance / (1 - chance))


def _fit(rows: list[np.ndarray], good: np.ndarray, passes: int, start: View | None = None) -> View:
    """Logistic regression by one-by-one steps that shrink for frequent features."""
    weights = start.weights.copy() if start else np.zeros(FEATURES, np.float32)
    seen = start.seen.copy() if start else np.full(FEATURES, 1e-6, np.float32)
    order = np.random.default_rng(passes)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            features = rows[i]
            own = weights[features]
            scale = 1 / math.sqrt(len(features))
            margin = max(-30.0, min(30.0, float(own.sum()) * scale))
            step = (1 / (1 + math.exp(-margin)) - float(good[i])) * scale + _PENALTY * own
            size = seen[features] + step * step
            seen[features] = size
            weights[features] = own - 0.3 * step / np.sqrt(size)
    return View(weights, seen)


def _calibrate(view: View, margins: np.ndarray, good: np.ndarray) -> None:
    """Fit slope and intercept so that margins become log-odds, by Newton's method.

    Answers are taken as slightly unsure, which keeps the slope finite where
    the margins tell all documents apart.
    """
    x = np.column_stack([margins, np.ones(len(margins))])
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    fit = np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        curvature = x.T @ (x * (chance * (1 - chance))[:, None]) + 1e-3 * np.eye(2)
        fit = fit + np.clip(np.linalg.solve(curvature, x.T @ (target - chance) - 1e-3 * fit), -1, 1)
    view.slope, view.intercept = map(float, fit)


def _sample(rows: DataFrame, most: int) -> DataFrame:
    """About `most` rows, chosen by a hash of `id`; all if there are fewer."""
    share = min(1.0, most / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(1_000_000)) < share * 1_000_000)


def train(
    docs: DataFrame, labels: DataFrame, text: str = "text", source: str = "source", lang: str = "lang", doc_id: str = "doc_id",
    good: str = "quality = 1 AND toxic = 0", faults: tuple[str, ...] = FAULTS, max_labelled: int = MAX_LABELLED, rounds: int = ROUNDS, confidence: float = CONFIDENCE,
) -> QualityModel | None:
    """Learn from labelled documents; `good` says over the labels which ones to accept,
    and `faults` what can be wrong with the others.

    Uses about `max_labelled` labelled documents and all unlabelled ones. A
    fifth of the labelled ones is kept for calibration. Labels that are null or
    without an id are left out; a document labelled twice is good only if both
    say so. Returns None if the labels don't hold both answers.
    """
    known = (
        labels.select(F.col(doc_id).alias("id"), F.expr(good).cast("int").alias("good"), F.array(*[F.coalesce(F.expr(f), F.lit(False)) for f in faults]).alias("faults"))
        .where("id IS NOT NULL AND good IS NOT NULL")
        .groupBy("id").agg(F.min("good").alias("good"), F.array(*[F.max(F.col("faults")[i]) for i in range(len(faults))]).alias("faults"))
    )
    # Of bounded size, so it can be sent to all tasks, and texts stay where they are.
    chosen = F.broadcast(written(_sample(known, max_labelled).withColumn("place", F.xxhash64("id")), "labelled"))
    named = {"id": doc_id, "text": text, "source": source, "lang": lang}
    texts = docs.select(*[F.col(f"`{c}`").cast("string").alias(n) if n != "id" else F.col(f"`{c}`").alias(n) for n, c in named.items()])
    labelled = texts.join(chosen, "id")
    telling = telling_features(labelled.where(F.pmod("place", F.lit(5)) != 0))

    def new_function():
        def features(text: str | None, source: str | None, lang: str | None, doc_id: object) -> tuple:
            words = np.array(word_features(text or ""))
            return doc_id, source or "", lang or "", words[telling[words]], page_features((text or "").encode(), source, lang)

        return features

    id_type = texts.schema["id"].dataType.simpleString()
    found = map_rows(texts.select("text", "source", "lang", "id"), f"id {id_type}, source string, lang string, words array<int>, page array<int>", new_function)
    # Joined once with all labels, as every round reads the unlabelled rows.
    features = written(found.join(known.select("id", F.lit(True).alias("labelled")), "id", "left"), "page-features")
    return _learn(features.join(chosen, "id").toArrow().sort_by("place"), features.where("labelled IS NULL"), rounds, confidence)


def _arrays(rows: pa.Table, name: str) -> list[np.ndarray]:
    return [row.values.to_numpy() for row in rows[name]]


def _learn(rows: pa.Table, unlabelled: DataFrame, rounds: int, confidence: float) -> QualityModel | None:
    """Both views, from the features of labelled documents in random order and of all unlabelled ones."""
    answers, held_out = rows["good"].to_numpy(), rows["place"].to_numpy() % 5 == 0
    labelled, checked = np.flatnonzero(~held_out), np.flatnonzero(held_out)
    if len(set(answers[labelled])) < 2 or len(set(answers[checked])) < 2:
        return None
    views = {name: _arrays(rows, name) for name in ("words", "page")}
    pick = lambda name, at: [views[name][i] for i in at]
    models = {name: _fit(pick(name, labelled), answers[labelled], _FIRST_PASSES[name]) for name in views}
    calibrate = lambda: [_calibrate(model, np.array([model.margin(row) for row in pick(name, checked)]), answers[checked] == 1) for name, model in models.items()]
    for _ in range(rounds):
        # A view that can't see a fault is then never sure that a document is good.
        calibrate()
        handed = {name: _confident_answers(unlabelled, name, model, confidence) for name, model in models.items()}
        for name, other in (("words", "page"), ("page", "words")):
            learned = pick(name, labelled) + _arrays(handed[other], name)
            models[name] = _fit(learned, np.concatenate([answers[labelled], handed[other]["good"].to_numpy()]), 1, models[name])
    calibrate()
    for model in models.values():
        model.seen = np.empty(0, np.float32)
    marked = np.zeros(FEATURES, bool)
    marked[np.unique(np.concatenate(views["words"]))] = True
    return QualityModel(models["words"], models["page"], marked, _log_odds((answers[checked].sum() + 1) / (len(checked) + 2)))


def _confident_answers(unlabelled: DataFrame, view: str, model: View, confidence: float) -> pa.Table:
    """Documents of which a view is sure, with its answer as `good`, spread over languages, sources and answers."""
    judge = View(model.weights, np.empty(0), model.slope, model.intercept)
    judged = map_rows(
        unlabelled.select("lang", "source", "words", "page"), "lang string, source string, words array<int>, page array<int>, odds double",
        lambda: lambda lang, source, words, page: (lang, source, words, page, judge.log_odds(words if view == "words" else page)),
    )
    order = F.xxhash64("words", "page")
    together = Window.partitionBy("lang", "source", "good").orderBy(order)
    sure = judged.where(F.abs("odds") > _log_odds(confidence)).withColumn("good", (F.col("odds") > 0).cast("int"))
    spread = sure.withColumn("n", F.row_number().over(together)).where(F.col("n") <= HANDED_OVER_TOGETHER)
    return spread.orderBy(order).limit(MAX_HANDED_OVER).select("words", "page", "good").toArrow()


def score(
    docs: DataFrame, model: QualityModel | None, text: str = "text", source: str = "source", lang: str = "lang", min_quality: float = MIN_QUALITY,
) -> DataFrame:
    """Add `quality_score` (0 to 1) and `accepted` to every row of `docs`.

    Without a model all documents are accepted with a score of 1. Null values
    count as values of their own, a null text as an empty one. Columns of these
    names are replaced; all rows are kept.
    """
    kept = docs.drop("quality_score", "accepted")
    if model is None:
        return kept.select("*", F.lit(1.0).alias("quality_score"), F.lit(True).alias("accepted"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    quoted = [F.col("`" + c.replace("`", "``") + "`") for c in kept.columns]
    rows = kept.select(*[F.col(f"`{c}`").cast("string").alias(f"_{i}") for i, c in enumerate((text, source, lang))], F.struct(*quoted).alias("document"))
    scored = map_rows(
        rows, StructType([rows.schema["document"]]).add("quality_score", DoubleType()),
        lambda: lambda t, s, l, document: (document, shared.value.chance(t or "", s, l)),
    )
    return scored.select("document.*", "quality_score", (F.col("quality_score") >= min_quality).alias("accepted"))
