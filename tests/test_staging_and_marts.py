"""Decimal traps in staging and the marts, on hand-made records."""

from __future__ import annotations

from decimal import Decimal

import builders as B
from pyspark.sql import functions as F
from tarmac.operators import marts, staging
from tarmac.schemas import STAGING_COLUMNS


def staged(spark, rows, tolerance="0.01"):
    df = staging.build_staging(B.landing(spark, rows), B.airports(spark), B.allowed_values(spark), tolerance)
    return {r["raw_row_num"]: r for r in df.collect()}


def test_contract_columns(spark):
    df = staging.build_staging(B.landing(spark, [{}]), B.airports(spark), B.allowed_values(spark))
    assert df.columns == STAGING_COLUMNS


def test_rounding_of_parts_and_flag_on_unrounded_values(spark):
    s = staged(spark, [{"base_fare_bdt": "1.005", "tax_surcharge_bdt": "1.005", "total_fare_bdt": "2.010"}])[1]
    assert s["base_fare_bdt"] == Decimal("1.01")
    assert s["total_fare_computed_bdt"] == Decimal("2.02")
    assert s["fare_variance_bdt"] == Decimal("-0.01")
    assert s["has_fare_discrepancy"] is False


def test_tolerance_boundary_and_zero_base(spark):
    rows = [
        {"base_fare_bdt": "100", "tax_surcharge_bdt": "0", "total_fare_bdt": "100.01"},
        {"base_fare_bdt": "0", "tax_surcharge_bdt": "0", "total_fare_bdt": "5"},
        {"base_fare_bdt": "200", "tax_surcharge_bdt": "0", "total_fare_bdt": "300"},
    ]
    s = staged(spark, rows)
    assert s[1]["has_fare_discrepancy"] is False
    assert s[2]["has_fare_discrepancy"] is True and s[2]["fare_variance_pct"] == Decimal("0.000")
    assert s[3]["fare_variance_pct"] == Decimal("50.000")


def test_half_away_from_zero(spark):
    s = staged(spark, [{"base_fare_bdt": "2.675", "tax_surcharge_bdt": "1.00499999999", "total_fare_bdt": "3.68"}])[1]
    assert s["base_fare_bdt"] == Decimal("2.68")
    assert s["tax_surcharge_bdt"] == Decimal("1.01")


def test_typing_nulls_instead_of_failing(spark):
    s = staged(spark, [{"days_before_departure": "10.7"}, {"days_before_departure": "+7"}])
    assert s[1]["days_before_departure"] is None
    assert s[2]["days_before_departure"] == 7


def test_text_normalisation_and_peak_flag(spark):
    s = staged(spark, [{"destination_code": " bbb ", "airline": " Test Air ", "seasonality": "regular"}])[1]
    assert s["destination_code"] == "BBB"
    assert s["airline"] == "Test Air"
    assert s["seasonality"] == "regular" and s["is_peak_season"] is False
    assert s["stopover_count"] == 0


def fact_of(spark, rows):
    return spark.createDataFrame(rows, "airline string, seasonality string, is_peak_season boolean, "
                                       "total_fare_reported_bdt decimal(12,2), base_fare_bdt decimal(12,2), "
                                       "tax_surcharge_bdt decimal(12,2), has_fare_discrepancy boolean, "
                                       "source_code string, destination_code string, source_name string, "
                                       "destination_name string")


def test_mean_rounds_from_the_exact_quotient(spark):
    rows = [("A", "Regular", False, Decimal("100.01"), Decimal("1"), Decimal("0"), False, "X", "Y", "x", "y")] * 10000
    rows += [("A", "Regular", False, Decimal("100.00"), Decimal("1"), Decimal("0"), False, "X", "Y", "x", "y")] * 10001
    out = marts.kpi_fare_by_airline(fact_of(spark, rows)).collect()[0]
    assert out["avg_total_fare_bdt"] == Decimal("100.00")


def test_no_regular_rows_gives_zero_premium(spark):
    rows = [("A", "Eid", True, Decimal("10"), Decimal("1"), Decimal("0"), False, "X", "Y", "x", "y")]
    out = marts.kpi_seasonal_variation(fact_of(spark, rows)).collect()[0]
    assert out["vs_regular_pct"] == Decimal("0.000")


def test_route_ties_break_on_codes(spark):
    rows = [
        ("A", "Regular", False, Decimal("10"), Decimal("1"), Decimal("0"), False, "BBB", "AAA", "b2", "a"),
        ("A", "Regular", False, Decimal("10"), Decimal("1"), Decimal("0"), False, "BBB", "AAA", "b1", "a"),
        ("A", "Regular", False, Decimal("10"), Decimal("1"), Decimal("0"), False, "AAA", "CCC", "a", "c"),
        ("B", "Regular", False, Decimal("10"), Decimal("1"), Decimal("0"), False, "AAA", "CCC", "a", "c"),
        ("A", "Regular", False, Decimal("10"), Decimal("1"), Decimal("0"), False, "AAA", "BBB", "a", "b"),
    ]
    out = marts.kpi_popular_routes(fact_of(spark, rows)).orderBy("rank_position").collect()
    assert [(r["source_code"], r["destination_code"]) for r in out] == [("AAA", "CCC"), ("BBB", "AAA"), ("AAA", "BBB")]
    assert out[1]["source_name"] == "b1"
    assert out[0]["airlines_serving"] == 2
    top = marts.top_routes(marts.kpi_popular_routes(fact_of(spark, rows)), 2).collect()
    assert len(top) == 2


def test_share_and_approximate_counts(spark):
    rows = [("A", "Regular", False, Decimal("10"), Decimal("1"), Decimal("0"), False, "X", "Y", "x", "y")] * 2
    rows += [("B", "Regular", False, Decimal("10"), Decimal("1"), Decimal("0"), False, "Y", "X", "y", "x")]
    exact = {r["airline"]: r for r in marts.kpi_bookings_by_airline(fact_of(spark, rows)).collect()}
    approx = {r["airline"]: r for r in marts.approx_kpi_bookings_by_airline(fact_of(spark, rows)).collect()}
    assert exact["A"]["share_pct"] == Decimal("66.667")
    assert exact["B"]["share_pct"] == Decimal("33.333")
    assert approx["A"]["routes_served_approx"] == 1.0
    assert sum(r["bookings"] for r in exact.values()) == 3


def test_exact_rounding_helper(spark):
    from tarmac.functions.exact import round_quotient

    df = spark.createDataFrame(
        [(33300, 13769), (5, 2), (-5, 2), (2000200, 20001 * 100), (-1, 3)], "n long, d long"
    )
    got = [r[0] for r in df.select(round_quotient(F.col("n"), F.col("d"), 10, 3)).collect()]
    assert got == [Decimal("2.418"), Decimal("2.500"), Decimal("-2.500"), Decimal("1.000"), Decimal("-0.333")]
    halves = spark.createDataFrame([(1, 2000), (-1, 2000), (3, 2000)], "n long, d long")
    got = [r[0] for r in halves.select(round_quotient(F.col("n"), F.col("d"), 10, 3)).collect()]
    assert got == [Decimal("0.001"), Decimal("-0.001"), Decimal("0.002")]
