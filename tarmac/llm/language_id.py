"""Language identification by rank-order profiles of character n-grams.

A language's profile lists the most frequent 1- to 3-grams of its sample texts
by rank. A document is ranked the same way, and the language whose profile has
the n-grams least out of place wins. An n-gram that a profile lacks counts as
out of place by the profile's length.

Texts are lower-cased; every run of characters other than letters counts as
one space, and no n-gram spans a space.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.shared import map_rows

PROFILE_SIZE = 400
SAMPLE_PER_LANGUAGE = 2_000
UNDETERMINED = "und"


@dataclass(frozen=True)
class Profiles:
    """Ranks of `grams` (sorted) in each language; a missing one has rank `size`."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int


def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _ranked_grams(text: str, letters: np.ndarray, size: int | None) -> tuple[np.ndarray, np.ndarray]:
    """The text's n-grams and their counts, most frequent first, ties by code.

    An n-gram is packed into one whole number, 21 bits a character.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    is_letter = letters[points]
    if not is_letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    points = np.concatenate([[32], np.where(is_letter, points, 32), [32]]).astype(np.int64)
    points = points[np.concatenate([[True], (points[1:] != 32) | (points[:-1] != 32)])]
    pairs = points[:-1] << 21 | points[1:]
    triples = (pairs[:-1] << 21 | points[2:])[points[1:-1] != 32]
    grams, counts = np.unique(np.concatenate([points[points != 32], pairs, triples]), return_counts=True)
    order = np.argsort(-counts, kind="stable")[:size]
    return grams[order], counts[order]


def learn_profiles(
    docs: DataFrame, text: str = "text", lang: str = "lang",
    profile_size: int = PROFILE_SIZE, sample_per_language: int = SAMPLE_PER_LANGUAGE,
) -> Profiles:
    """Profiles of the languages named in `lang`.

    Uses about `sample_per_language` texts of each language, chosen by a hash
    of the text, so that what reaches the driver is bounded by the number of
    languages. Rows without a text or a language are left out.
    """
    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return Profiles([], np.empty(0, np.int64), np.empty((0, 0), np.int64), profile_size)
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample_per_language / n))])
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def new_function():
        letters = _letters()

        def grams(lang: str, text: str) -> tuple:
            codes, counts = _ranked_grams(text, letters, None)
            return lang, codes.tolist(), counts.tolist()

        return grams

    counted = map_rows(sample.select("lang", "text"), "lang string, grams array<long>, counts array<long>", new_function)
    totals = (
        counted.select("lang", F.explode(F.arrays_zip("grams", "counts")).alias("g"))
        .groupBy("lang", F.col("g.grams").alias("gram")).agg(F.sum("g.counts").alias("n"))
    )
    by_rank = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = totals.select("lang", "gram", (F.row_number().over(by_rank) - 1).alias("place")).where(F.col("place") < profile_size).collect()
    languages = sorted({r["lang"] for r in top})
    grams = np.array(sorted({r["gram"] for r in top}), np.int64)
    ranks = np.full((len(grams), len(languages)), profile_size, np.int64)
    if top:
        places = np.searchsorted(grams, [r["gram"] for r in top])
        ranks[places, [languages.index(r["lang"]) for r in top]] = [r["place"] for r in top]
    return Profiles(languages, grams, ranks, profile_size)


def identify(docs: DataFrame, profiles: Profiles, text: str = "text") -> DataFrame:
    """`lang_pred` and `score` for every row of `docs`; its other columns are kept.

    The score is 1 for a text whose n-grams stand exactly as in the profile
    and 0 for one that shares none with it. A text that is null or has no
    letter is `und` with score 0. Equal distances go to the language that
    sorts first. An existing column of the same name is replaced.
    """
    kept = docs.drop("lang_pred", "score")
    names = [c for c in kept.columns if c != text]

    def new_function():
        letters = _letters()

        def predict(text: str | None, *rest) -> tuple:
            grams, _ = _ranked_grams(text or "", letters, profiles.size)
            if not len(grams) or not profiles.languages:
                return *rest, UNDETERMINED, 0.0
            at = np.minimum(np.searchsorted(profiles.grams, grams), len(profiles.grams) - 1)
            ranks = np.where((profiles.grams[at] == grams)[:, None], profiles.ranks[at], profiles.size)
            missing = ranks == profiles.size
            distance = np.where(missing, profiles.size, abs(ranks - np.arange(len(grams))[:, None])).sum(axis=0)
            best = int(distance.argmin())
            return *rest, profiles.languages[best], float(1 - distance[best] / (profiles.size * len(grams)))

        return predict

    types = {f.name: f.dataType.simpleString() for f in kept.schema}
    schema = ", ".join([f"`{n}` {types[n]}" for n in names] + ["lang_pred string", "score double"])
    return map_rows(kept.select(text, *names), schema, new_function)
