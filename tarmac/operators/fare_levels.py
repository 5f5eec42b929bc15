"""How fares are spread: sketches of daily fares, totals at every level, shifts in level and outliers.

"Fare" is the reported total; rows without one are left out where fares are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.exact import round_quotient

FARE = "total_fare_reported_bdt"

# Size of a sketch. Its rank error stays well below 0.5 % and doesn't grow as sketches are merged.
SKETCH_SIZE = 1000
MIN_DAYS = 7
OUTLIER_FACTOR = 3
MIN_MARKET_ROWS = 10


def daily_fare_sketches(fact: DataFrame, k: int = SKETCH_SIZE) -> DataFrame:
    """One row per airline and departure day: `bookings` and a mergeable `sketch` of their fares."""
    return fact.where(F.col(FARE).isNotNull()).groupBy("airline", F.to_date("departure_at").alias("day")).agg(
        F.count(F.lit(1)).alias("bookings"), F.kll_sketch_agg_double(F.col(FARE).cast("double"), F.lit(k)).alias("sketch")
    )


def fares_by_period(sketches: DataFrame, k: int = SKETCH_SIZE) -> DataFrame:
    """Median and 95th-percentile fare per airline and month, and over all days, from daily sketches alone."""
    periods = F.explode(F.array(F.date_format("day", "yyyy-MM"), F.lit("all")))
    merged = sketches.select("airline", periods.alias("period"), "bookings", "sketch").groupBy("airline", "period").agg(
        F.sum("bookings").alias("bookings"), F.kll_merge_agg_double("sketch", F.lit(k)).alias("sketch")
    )
    quantile = lambda q: F.kll_sketch_get_quantile_double("sketch", F.lit(q))
    return merged.select("airline", "period", "bookings", quantile(0.5).alias("median_fare_bdt"), quantile(0.95).alias("p95_fare_bdt"))


def fare_cube(fact: DataFrame) -> DataFrame:
    """Bookings and fares for every combination of airline, route, class and season and all their totals.

    A dimension that a row adds up over shows '*'. All levels come from one
    aggregation, and means are sums divided by counts at every level.
    """
    rows = fact.select("airline", F.struct("source_code", "destination_code").alias("route"), "travel_class", "seasonality", FARE, "has_fare_discrepancy")
    total = lambda c: F.grouping(c) == 1
    grouped = rows.cube("airline", "route", "travel_class", "seasonality").agg(
        *[total(c).alias(f"all_{c}") for c in ("airline", "route", "travel_class", "seasonality")],
        F.count(F.lit(1)).alias("bookings"), F.sum(FARE).alias("fares"), F.count(FARE).alias("priced"), F.count_if("has_fare_discrepancy").alias("discrepancy_row_count"),
    )
    shown = lambda value, dimension: F.when(F.col(f"all_{dimension}"), F.lit("*")).otherwise(F.col(value))
    return grouped.select(
        shown("airline", "airline").alias("airline"), shown("route.source_code", "route").alias("source_code"), shown("route.destination_code", "route").alias("destination_code"),
        shown("travel_class", "travel_class").alias("travel_class"), shown("seasonality", "seasonality").alias("seasonality"), "bookings",
        F.coalesce("fares", F.lit(0)).cast("decimal(22,2)").alias("total_fare_bdt"),
        round_quotient(F.col("fares") * F.lit(100), F.col("priced") * F.lit(100), 12, 2).alias("avg_total_fare_bdt"), "discrepancy_row_count",
    )


def fare_level_shifts(fact: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Per route and class, the day from which off-peak fares most clearly had another level.

    A market's series is its mean fare per departure date. It is cut where the
    squares of the differences from the means of both parts add up to least, with
    `min_days` dates or more on each side; the earliest cut wins a tie. Constant
    and shorter series have no row. Windows run over days, never over bookings.
    """
    market = ["source_code", "destination_code", "travel_class"]
    days = fact.where(~F.col("is_peak_season") & F.col(FARE).isNotNull()).groupBy(
        *[F.upper(c).alias(c) for c in market], F.to_date("departure_at").alias("day")
    ).agg((F.sum(FARE).cast("double") / F.count(FARE)).alias("fare"))
    whole, before = Window.partitionBy(*market), Window.partitionBy(*market).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    level = F.avg("fare").over(whole)
    # Differences from the overall mean, so that large fares cost no digits.
    gaps = days.where("fare IS NOT NULL").select("*", level.alias("level"), (F.col("fare") - level).alias("gap"), (F.min("fare").over(whole) < F.max("fare").over(whole)).alias("varies"))
    cut = gaps.where("varies").select(
        *market, "day", "level", F.count("gap").over(whole).alias("n"), F.sum(F.col("gap") * F.col("gap")).over(whole).alias("squares"), F.sum("gap").over(whole).alias("total"),
        F.count("gap").over(before).alias("n_before"), F.sum("gap").over(before).alias("sum_before"),
    ).where((F.col("n_before") >= min_days) & (F.col("n") - F.col("n_before") >= min_days))
    mean_before, mean_after = F.col("sum_before") / F.col("n_before"), (F.col("total") - F.col("sum_before")) / (F.col("n") - F.col("n_before"))
    explained = F.col("sum_before") * mean_before + (F.col("total") - F.col("sum_before")) * mean_after
    best = F.max_by(F.struct("day", (F.col("level") + mean_before).alias("before"), (F.col("level") + mean_after).alias("after"), (explained / F.col("squares")).alias("share")),
                    F.struct(F.round(explained / F.col("squares"), 12), -F.unix_date("day")))
    return cut.groupBy(*market).agg(best.alias("b")).select(
        *market, F.col("b.day").alias("shift_date"), F.col("b.before").alias("level_before"), F.col("b.after").alias("level_after"), F.col("b.share").alias("explained_share")
    )


def fare_outliers(fact: DataFrame, factor: int = OUTLIER_FACTOR, min_rows: int = MIN_MARKET_ROWS) -> DataFrame:
    """Rows whose fare is more than `factor` times the exact median of their route and class, or less than its `factor`th part."""
    rows = fact.where(F.col(FARE).isNotNull()).withColumn("_class", F.upper("travel_class"))
    market = ["source_code", "destination_code", "_class"]
    # The median counts equal fares, so a market costs as much memory as it has different ones.
    medians = rows.groupBy(*market).agg(F.count(F.lit(1)).alias("market_rows"), F.median(FARE).cast("decimal(15,3)").alias("median_fare_bdt")).where(F.col("market_rows") >= min_rows)
    far = (F.col(FARE) > F.col("median_fare_bdt") * factor) | (F.col(FARE) * factor < F.col("median_fare_bdt"))
    return rows.join(medians, market).where(far).select("batch_id", "raw_row_num", FARE, "market_rows", "median_fare_bdt")
