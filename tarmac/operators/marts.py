"""The four KPI marts over the fact table, and the published top-N routes.

"Fare" is always the reported total; a booking is one fact row. Means are
rounded half away from zero from the exact decimal quotient of the sum by the
count (never from a mean already rounded to some scale), see
`tarmac.functions.exact`.

Every mart is one hash aggregation: partial aggregates are combined before the
shuffle, so a hot airline or route costs one row per map task. Totals over all
rows (for shares and the season baseline) are taken from the small grouped
result, never from a second scan or a window over ungrouped rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac import settings
from tarmac.functions.exact import round_quotient

MART_ROUTES = [
    "rank_position",
    "source_code",
    "source_name",
    "destination_code",
    "destination_name",
    "bookings",
    "avg_total_fare_bdt",
    "airlines_serving",
]


def _mean(sum_col: str, count_col: str = "bookings"):
    """sum / count of cent values, rounded to cents from the exact quotient."""
    return round_quotient(F.col(sum_col) * F.lit(100), F.col(count_col) * F.lit(100), 12, 2)


def kpi_fare_by_airline(fact: DataFrame) -> DataFrame:
    """Per airline: bookings, mean/min/max total fare, mean base and tax, flagged rows."""
    g = fact.groupBy("airline").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum("total_fare_reported_bdt").alias("_sum_total"),
        F.min("total_fare_reported_bdt").alias("min_total_fare_bdt"),
        F.max("total_fare_reported_bdt").alias("max_total_fare_bdt"),
        F.sum("base_fare_bdt").alias("_sum_base"),
        F.sum("tax_surcharge_bdt").alias("_sum_tax"),
        F.count_if(F.col("has_fare_discrepancy")).alias("discrepancy_row_count"),
    )
    return g.select(
        "airline",
        "bookings",
        _mean("_sum_total").alias("avg_total_fare_bdt"),
        "min_total_fare_bdt",
        "max_total_fare_bdt",
        _mean("_sum_base").alias("avg_base_fare_bdt"),
        _mean("_sum_tax").alias("avg_tax_bdt"),
        F.col("discrepancy_row_count").cast("long").alias("discrepancy_row_count"),
    )


def kpi_seasonal_variation(fact: DataFrame) -> DataFrame:
    """Per season label: peak flag, bookings, mean fare and its percent premium over non-peak rows.

    The baseline is the exact mean total over all non-peak rows. With m = s/n
    for the group and r = S/N for the baseline, the premium 100·(m − r)/r is
    computed as 100·(s·N − S·n) / (n·S), which is exact.
    """
    g = fact.groupBy("seasonality").agg(
        F.bool_or("is_peak_season").alias("is_peak_season"),
        F.count(F.lit(1)).alias("bookings"),
        F.sum("total_fare_reported_bdt").alias("_sum_total"),
        F.sum(F.when(~F.col("is_peak_season"), F.col("total_fare_reported_bdt"))).alias("_base_sum"),
        F.count_if(~F.col("is_peak_season")).alias("_base_n"),
    )
    everything = Window.partitionBy()
    cents = "decimal(38,0)"
    with_base = g.select(
        "*",
        (F.sum("_base_sum").over(everything) * F.lit(100)).cast(cents).alias("_S"),
        F.sum("_base_n").over(everything).cast(cents).alias("_N"),
    )
    s = (F.col("_sum_total") * F.lit(100)).cast(cents)
    n = F.col("bookings").cast(cents)
    num = (s * F.col("_N") - F.col("_S") * n) * F.lit(100).cast(cents)
    den = n * F.col("_S")
    premium = F.when((F.col("_N") > 0) & (F.col("_S") > 0), round_quotient(num, den, 8, 3)).otherwise(
        F.lit(0).cast("decimal(8,3)")
    )
    return with_base.select(
        "seasonality",
        "is_peak_season",
        "bookings",
        _mean("_sum_total").alias("avg_total_fare_bdt"),
        premium.alias("vs_regular_pct"),
    )


def _bookings_base(fact: DataFrame, routes):
    g = fact.groupBy("airline").agg(
        F.count(F.lit(1)).alias("bookings"),
        routes.alias("_routes"),
        F.sum("total_fare_reported_bdt").alias("_fare_sum"),
    )
    total = F.sum("bookings").over(Window.partitionBy())
    share = F.coalesce(
        round_quotient(F.col("bookings") * F.lit(100), total, 8, 3),
        F.lit(0).cast("decimal(8,3)"),
    )
    return g, share


def kpi_bookings_by_airline(fact: DataFrame) -> DataFrame:
    """Per airline: bookings, percent share of all rows, distinct directed routes, fare sum.

    The grand total comes from a window over the grouped rows (one per
    airline), not from a second pass over the fact table.
    """
    g, share = _bookings_base(
        fact, F.count_distinct(F.struct("source_code", "destination_code"))
    )
    return g.select(
        "airline",
        "bookings",
        share.alias("share_pct"),
        F.col("_routes").cast("int").alias("routes_served"),
        F.col("_fare_sum").cast("decimal(18,2)").alias("total_fare_bdt"),
    )


def approx_kpi_bookings_by_airline(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As `kpi_bookings_by_airline`, with a HyperLogLog++ estimate of routes served.

    The sketch keeps the aggregation partial (no per-airline set of routes is
    built), so it scales to fact tables where exact distinct counts would not.
    """
    g, share = _bookings_base(
        fact,
        F.approx_count_distinct(F.concat_ws("\u0001", "source_code", "destination_code"), rsd),
    )
    return g.select(
        "airline",
        "bookings",
        share.alias("share_pct"),
        F.col("_routes").cast("double").alias("routes_served_approx"),
        F.col("_fare_sum").cast("decimal(18,2)").alias("total_fare_bdt"),
    )


def routes_by_text(fact: DataFrame) -> DataFrame:
    """Bookings and fare sum of every route, airline and pair of airport names.

    The smallest of several texts can only be found in sorted rows. With all
    texts as keys the fact is added up in hash tables, and few rows are left to sort.
    """
    return fact.groupBy("source_code", "destination_code", "airline", "source_name", "destination_name").agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("total_fare_reported_bdt").alias("sum_total")
    )


def ranked_routes(by_text: DataFrame, airlines) -> DataFrame:
    """The ranked routes from the rows of `routes_by_text`; `airlines` counts the airlines of a route."""
    g = by_text.groupBy("source_code", "destination_code").agg(
        F.min("source_name").alias("source_name"),
        F.min("destination_name").alias("destination_name"),
        F.sum("bookings").alias("bookings"),
        F.sum("sum_total").alias("_sum_total"),
        airlines.alias("_airlines"),
    )
    # A global ordering, but over grouped routes only (one row per route).
    rank = F.row_number().over(
        Window.orderBy(F.desc("bookings"), F.asc("source_code"), F.asc("destination_code"))
    )
    return g.select(
        rank.cast("int").alias("rank_position"),
        "source_code",
        "source_name",
        "destination_code",
        "destination_name",
        "bookings",
        _mean("_sum_total").alias("avg_total_fare_bdt"),
        "_airlines",
    )


def kpi_popular_routes(fact: DataFrame) -> DataFrame:
    """Every directed route ranked by bookings, then source code, then destination code."""
    return popular_routes(routes_by_text(fact))


def popular_routes(by_text: DataFrame) -> DataFrame:
    """The routes mart from the rows of `routes_by_text` (airlines are counted exactly)."""
    return ranked_routes(by_text, F.count_distinct("airline")).select(
        *MART_ROUTES[:-1], F.col("_airlines").cast("int").alias("airlines_serving")
    )


def approx_kpi_popular_routes(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As `kpi_popular_routes`, with a HyperLogLog++ estimate of airlines per route."""
    return ranked_routes(routes_by_text(fact), F.approx_count_distinct("airline", rsd)).select(
        *MART_ROUTES[:-1], F.col("_airlines").cast("double").alias("airlines_serving_approx")
    )


def top_routes(popular_routes: DataFrame, n: int = settings.TOP_ROUTES_N) -> DataFrame:
    """The `n` most booked routes of the ranking (the ranking already breaks ties)."""
    return popular_routes.where(F.col("rank_position") <= n)


def discrepancy_trend(fact: DataFrame) -> DataFrame:
    """Per airline and departure month: staged records, flagged discrepancies and their mean gap.

    Shows where reported totals drift from base plus tax over time. The mean
    percent gap covers flagged records only and is rounded half away from zero
    from the exact quotient, like every other mean here.
    """
    month = F.date_format("departure_at", "yyyy-MM")
    g = fact.groupBy("airline", month.alias("departure_month")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("has_fare_discrepancy")).alias("flagged_rows"),
        F.sum(F.when(F.col("has_fare_discrepancy"), F.col("fare_variance_pct"))).alias("_pct_sum"),
        F.count_if(F.col("has_fare_discrepancy") & F.col("fare_variance_pct").isNotNull()).alias("_pct_rows"),
    )
    return g.select(
        "airline",
        "departure_month",
        "bookings",
        F.col("flagged_rows").cast("long").alias("flagged_rows"),
        round_quotient(F.col("_pct_sum") * F.lit(1000), F.col("_pct_rows") * F.lit(1000), 8, 3).alias(
            "avg_flagged_variance_pct"
        ),
    )
