"""Near duplicates, reject patterns, name conflicts and lookup history against brute force on made-up records."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import builders as b
import pytest
from pyspark.sql import functions as F

from tarmac.operators import resends, rules, value_patterns
from tarmac.operators.staging import TEXT_COLUMNS
from tarmac.schemas import RECORD_COLUMNS
from tarmac.sources import lookup_history


def made_up(seed, count, columns, values=("", None, "x", " x", "y")):
    """Clean records of two batches with up to four values swapped, so that copies and near copies abound."""
    rng = random.Random(seed)
    return [
        {"_batch": rng.choice(["b1", "b2"]), "_row": i, **{c: rng.choice(values) for c in rng.sample(columns, rng.randint(0, 4))}}
        for i in range(1, count + 1)
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_near_duplicates_equal_all_pairs(spark, scratch_dir, seed):
    rows = made_up(seed, 120, RECORD_COLUMNS[::2])
    hashed = resends.hashed_records(b.landing(spark, rows))
    resends.fingerprints(hashed).write.parquet(f"{scratch_dir}/prints")
    got = {
        (r.batch_id, r.raw_row_num): (r.original_row_num, r.differing_columns)
        for r in resends.near_duplicate_records(hashed, spark.read.parquet(f"{scratch_dir}/prints")).collect()
    }
    want = {}
    for row in rows:
        full = {**b.CLEAN, **row}
        near = []
        for other in rows:
            if other["_batch"] == row["_batch"] and other["_row"] < row["_row"]:
                differing = [c for c in RECORD_COLUMNS if full[c] != {**b.CLEAN, **other}[c]]
                if len(differing) in (1, 2):
                    near.append((len(differing), other["_row"], differing))
        if near:
            want[row["_batch"], row["_row"]] = min(near)[1:]
    assert got == want and {len(columns) for _, columns in want.values()} == {1, 2}


def test_the_search_for_partners_moves_no_hashes_of_columns(spark):
    rows = [{}, {}, {"airline": "Two Air"}, {c: str(i) for i, c in enumerate(RECORD_COLUMNS)}]
    hashed = resends.hashed_records(b.landing(spark, rows))
    found = resends.sharing_a_group(hashed)
    assert found.columns == ["batch_id", "raw_row_num", "group_no"]
    assert {tuple(r) for r in found.collect()} == {("b1", row, group) for row in (1, 2, 3) for group in (1, 2)}


def test_every_choice_of_columns_belongs_to_one_whole_group():
    choices = [c for g in range(resends.GROUPS) for c in resends._choices(g)]
    assert len(choices) == len(set(choices)) == 17 + 17 * 16 // 2


def brute_patterns(rows, min_share, min_lift):
    """`rows` are (five values, rejected)."""
    met, bad = Counter(), Counter()
    for values, rejected in rows:
        for size in range(1, 6):
            for fixed in combinations(range(5), size):
                pattern = tuple(v if i in fixed else None for i, v in enumerate(values))
                met[pattern] += 1
                bad[pattern] += rejected
    rejected = sum(r for _, r in rows)
    rate = lambda p: Fraction(bad[p], met[p])
    out = {}
    for p in met:
        fixed = [i for i in range(5) if p[i] is not None]
        wider = [tuple(p[i] if i in keep else None for i in range(5)) for n in range(1, len(fixed)) for keep in combinations(fixed, n)]
        lifted = rate(p) * len(rows) >= min_lift * rejected
        if bad[p] and bad[p] >= min_share * rejected and lifted and all(rate(w) < rate(p) for w in wider):
            out[tuple("*" if v is None else v for v in p)] = (met[p], bad[p])
    return out


def test_reject_patterns_equal_brute_force(spark, scratch_dir):
    rng = random.Random(5)
    rows = []
    for _ in range(600):
        values = tuple(rng.choice(v) for v in (["A", "B", "C"], ["web", "agent", ""], ["AAA", "BBB"], ["CCC", "DDD"], ["Economy", "Business"]))
        # The fault planted for this test: airline A through agents.
        rows.append((values, rng.random() < (0.8 if values[:2] == ("A", "agent") else 0.05)))
    counts = spark.createDataFrame([(*v, int(r)) for v, r in rows], ", ".join(f"{a} string" for a in value_patterns.ATTRIBUTES) + ", r int")
    counts = counts.groupBy(*value_patterns.ATTRIBUTES).agg(F.count("r").alias("records"), F.sum("r").alias("rejected_records"))
    found = value_patterns.reject_patterns(counts, "0.05", "1.5").collect()
    got = {tuple(r)[:5]: (r.records, r.rejected_records) for r in found}
    assert got == brute_patterns(rows, Fraction(1, 20), Fraction(3, 2))
    assert ("A", "agent", "*", "*", "*") in got
    assert value_patterns.reject_patterns(counts.withColumn("rejected_records", F.lit(0))).count() == 0
    assert value_patterns.reject_patterns(counts.limit(0)).count() == 0


def test_combinations_count_each_rejected_record_once(spark):
    land = b.landing(spark, [{}, {"base_fare_bdt": "x", "days_before_departure": "-1"}, {"booking_source": None}])
    got = value_patterns.combination_counts(land, rules.quarantine(land, b.airports(spark), b.allowed_values(spark))).collect()
    assert sorted((r.booking_source, r.records, r.rejected_records) for r in got) == [("", 1, 1), ("Online Website", 2, 1)]


def test_name_conflicts_equal_brute_force(spark):
    rows = made_up(3, 80, TEXT_COLUMNS)
    got = {(r.left_column, r.right_column): tuple(r)[2:] for r in value_patterns.name_conflicts(b.landing(spark, rows)).collect()}
    text = lambda row, c: (lambda v: v if v is None else v.strip(" ").upper() if c.endswith("_code") else v.strip(" "))({**b.CLEAN, **row}[c])
    assert len(got) == 90
    for (left, right), found in got.items():
        groups = {}
        for row in rows:
            if text(row, left) and text(row, right):
                groups.setdefault(text(row, left), Counter())[text(row, right)] += 1
        compared = sum(sum(g.values()) for g in groups.values())
        conflicts = compared - sum(max(g.values()) for g in groups.values())
        assert found == (compared, len(groups), sum(len(g) > 1 for g in groups.values()), conflicts, conflicts / compared)
    empty = value_patterns.name_conflicts(b.landing(spark, []))
    assert empty.count() == empty.where("compared_records = 0 and conflict_share is null").count() == 90


def test_records_are_judged_by_the_codes_of_their_time(spark, scratch_dir):
    day = lambda n: dt.datetime(2025, 1, n, tzinfo=dt.timezone.utc)
    # AAA is always there, BBB comes on day 10, CCC goes on day 10 and returns on day 20.
    codes = {1: ["aaa ", "CCC", ""], 10: ["AAA", "BBB"], 20: ["AAA", "BBB", "CCC", None]}
    deliveries = spark.createDataFrame([(day(n), c) for n, cs in codes.items() for c in cs], "delivered_at timestamp, airport_code string")
    periods = lookup_history.store_periods(spark, scratch_dir, deliveries)
    spans = periods.select("airport_code", F.dayofmonth("valid_from"), F.dayofmonth("valid_to")).collect()
    assert {tuple(r) for r in spans} == {("AAA", 1, None), ("BBB", 10, None), ("CCC", 1, 10), ("CCC", 20, None)}
    land = b.landing(spark, [{"destination_code": c} for c in ("bbb", "BBB", "CCC", "CCC", "ZZZ", "", None)])
    landed_on = F.element_at(F.array(*[F.lit(day(n)) for n in (9, 10, 9, 10, 25, 9, 9)]), F.col("raw_row_num").cast("int"))
    got = lookup_history.judge_by_version(land.withColumn("ingested_at", landed_on), periods).orderBy("raw_row_num").collect()
    assert [tuple(r)[1:] for r in got] == [(1, True, False), (4, True, False), (5, True, True)]
