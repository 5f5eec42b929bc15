"""CSV extracts, numbering under skew, seeds, publishing and gates."""

from __future__ import annotations

import os
from collections import Counter

import builders as B
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tarmac.operators import gates
from tarmac.operators.numbering import number_within
from tarmac.sinks import fact as fact_sink
from tarmac.sinks import publish as pub
from tarmac.schemas import STAGING_COLUMNS


@pytest.mark.parametrize("width", [1, 2, 3, 1000])
def test_bucketed_numbering_equals_a_plain_window(spark, width):
    # One hot group holding most rows, plus small groups, with gaps in the order.
    data = [("hot", n * 3) for n in range(200)] + [(f"g{i % 7}", n) for i, n in enumerate(range(50))]
    df = spark.createDataFrame(data, "g string, pos long")
    got = number_within(df, ["g"], "pos", "n", width).select("g", "pos", "n")
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("pos")).cast("long"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_duplicates_with_tiny_buckets(spark):
    from tarmac.operators.duplicates import duplicate_occurrences

    rows = [{}] * 9 + [{"aircraft_type": "x"}]
    got = duplicate_occurrences(B.landing(spark, rows), bucket_rows=2).orderBy("raw_row_num").collect()
    assert [(r["raw_row_num"], r["occurrence"]) for r in got] == [(i, i) for i in range(2, 10)]


def test_failed_publish_keeps_previous_version(spark, scratch_dir):
    first = spark.createDataFrame([(1,), (2,)], "x int")
    pub.publish(spark, scratch_dir, {"t": first}, group="g")

    def refuse(_):
        raise RuntimeError("check failed")

    with pytest.raises(RuntimeError):
        pub.publish(spark, scratch_dir, {"t": spark.createDataFrame([(9,)], "x int")}, group="g", check=refuse)
    assert sorted(r["x"] for r in pub.read_published(spark, scratch_dir, "g", "t").collect()) == [1, 2]
    pub.publish(spark, scratch_dir, {"t": first}, group="g")
    assert pub.read_published(spark, scratch_dir, "g", "t").count() == 2


def test_schema_drift_names_the_columns_at_fault(spark):
    cols = list(STAGING_COLUMNS)
    fact_sink.assert_no_drift(spark, cols)
    with pytest.raises(fact_sink.SchemaDrift, match="airline missing.*surprise extra"):
        fact_sink.assert_no_drift(spark, [c for c in cols if c != "airline"] + ["surprise"])
    with pytest.raises(fact_sink.SchemaDrift, match="moved"):
        fact_sink.assert_no_drift(spark, cols[::-1])


def test_reconciliation_failures(spark):
    fact = spark.createDataFrame([(1,), (2,)], "x int")
    mart = spark.createDataFrame([(2,)], "bookings long")
    empty = spark.createDataFrame([], "bookings long")
    ok = gates.kpi_reconciliation(fact, 2, mart, mart, mart, mart)
    assert all(r["passed"] for r in ok.collect())
    bad = {r["check_name"]: r["passed"] for r in gates.kpi_reconciliation(fact, 3, empty, mart, mart, mart).collect()}
    assert not bad["fact_rows"] and not bad["kpi_fare_by_airline_rows"]
    short = spark.createDataFrame([(1,)], "bookings long")
    out = {r["check_name"]: r["passed"] for r in gates.kpi_reconciliation(fact, 2, mart, mart, short, mart).collect()}
    assert out["bookings_sum"] is False


# Faults made up for these tests, each with the rules that it breaks; two records break two rules.
FAULTS = [
    ({"base_fare_bdt": "12k", "days_before_departure": "-3"}, ["NON_NUMERIC_FARE", "NEGATIVE_LEAD_TIME"]),
    ({"source_code": "BBB", "seasonality": "Monsoon"}, ["SELF_ROUTE", "UNKNOWN_CATEGORY"]),
    ({"arrival_datetime": "2025-05-01 08:00:00"}, ["ARRIVAL_BEFORE_DEPARTURE"]),
    ({"duration_hrs": "0"}, ["IMPLAUSIBLE_DURATION"]),
    ({"days_before_departure": "104"}, ["DUPLICATE_ROW"]),
    ({"days_before_departure": "104"}, ["DUPLICATE_ROW"]),
]
CLEAN_COUNT = 18


def _mixed_rows():
    """Clean records that differ in their lead time, with the faulty ones after them."""
    return [{"days_before_departure": str(100 + i)} for i in range(CLEAN_COUNT)] + [fault for fault, _ in FAULTS]


def test_results_do_not_depend_on_partitioning(spark):
    from compare import normalized
    from tarmac.operators import rules, staging

    rows = [{}] * 4 + [{"base_fare_bdt": "x"}, {"travel_class": "Steerage"}, {"aircraft_type": "Other"}] * 3
    land = B.landing(spark, rows)
    for build in (
        lambda df: rules.quarantine(df, B.airports(spark), B.allowed_values(spark)),
        lambda df: staging.build_staging(df, B.airports(spark), B.allowed_values(spark)),
    ):
        one = normalized([tuple(r) for r in build(land.coalesce(1)).collect()])
        many = normalized([tuple(r) for r in build(land.repartition(7)).collect()])
        assert one == many


def test_rate_gate_decides_on_the_unrounded_rate(spark):
    # 1 of 20 rows rejected is exactly 0.05 and passes; 2 of 39 (0.0513) fails.
    def row(batch, i, bad):
        return {"_batch": batch, "_row": i, "days_before_departure": str(i), "base_fare_bdt": "x" if bad else "1000"}

    rows = [row("edge", i, i == 1) for i in range(1, 21)] + [row("over", i, i <= 2) for i in range(1, 40)]
    land = B.landing(spark, rows)
    from tarmac.operators import rules

    rej = rules.quarantine(land, B.airports(spark), B.allowed_values(spark))
    out = {r["batch_id"]: r for r in gates.reject_rate_gate(land, rej, 0.05).collect()}
    assert out["edge"]["passed"] and out["edge"]["reject_rate"] == 0.05
    assert not out["over"]["passed"]
