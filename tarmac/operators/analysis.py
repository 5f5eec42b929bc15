"""Reports for analysts: reject trends, lookup gaps, lead times and price levels.

Each one groups the large table first, with partial aggregation, and only then
looks across groups, so windows run over grouped rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac import settings
from tarmac.functions.exact import round_quotient
from tarmac.functions.text import ascii_trim
from tarmac.operators import gates, rules
from tarmac.operators.duplicates import later_copies
from tarmac.schemas import ROW_KEY

TREND_WINDOW = 10
LEAD_PERCENTS = (25, 50, 75, 90)
# Lead-time bands in days, both ends included; the last one is open upwards.
LEAD_BANDS = {"0_6": (0, 6), "7_13": (7, 13), "14_29": (14, 29), "30_up": (30, None)}


def batch_reject_trend(
    landing: DataFrame, rejects: DataFrame, window: int = TREND_WINDOW, threshold: float = settings.REJECT_RATE_THRESHOLD
) -> DataFrame:
    """Each batch's reject rate against that of the latest `window` batches before it that passed the gate.

    Batches are ordered by their earliest landing time, then by id.
    `batches_above_baseline` counts how many in a row, up to this one, were
    above their own baseline; rates are compared unrounded.
    """
    landed_at = landing.groupBy("batch_id").agg(F.min("ingested_at").alias("landed_at"))
    in_order = Window.orderBy("landed_at", "batch_id")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    # A batch's place is how many passed before it. Among those, the latest
    # `window` hold the places just below its own.
    placed = gates.reject_rate_gate(landing, rejects, threshold).join(landed_at, "batch_id").withColumn(
        "_place", F.coalesce(F.sum(F.col("passed").cast("int")).over(before), F.lit(0))
    )
    recent = Window.orderBy("_place").rangeBetween(-window, -1)
    whole = lambda c: F.col(c).cast("decimal(18,0)")
    compared = placed.select(
        "*",
        F.sum(F.when(F.col("passed"), F.col("rejected_rows"))).over(recent).alias("_rejected"),
        F.sum(F.when(F.col("passed"), F.col("ingested_rows"))).over(recent).alias("_ingested"),
    ).withColumn(
        "_above", F.coalesce(whole("rejected_rows") * whole("_ingested") > whole("_rejected") * whole("ingested_rows"), F.lit(False))
    )
    streaks = compared.withColumn("_streak", F.sum((~F.col("_above")).cast("int")).over(in_order))
    return streaks.select(
        "batch_id", "landed_at", "ingested_rows", "rejected_rows", "reject_rate",
        round_quotient(F.col("_rejected"), F.col("_ingested"), 7, 6).cast("double").alias("baseline_rate"),
        "passed",
        F.sum(F.col("_above").cast("long")).over(Window.partitionBy("_streak").orderBy("landed_at", "batch_id")).alias("batches_above_baseline"),
    )


def lookup_gaps(
    landing: DataFrame, airports: DataFrame, allowed_values: DataFrame, max_duration_hrs: float = settings.MAX_DURATION_HRS
) -> DataFrame:
    """Unknown airport codes and category labels, with the records that each affects.

    `released_records` would break no rule if this value alone joined its
    lookup: it is their only gap, they break no other rule and they are no
    later copy of another record.
    """
    checked = rules.with_lookup_flags(rules.prepare(landing), airports, allowed_values)
    by_lookup = {"UNKNOWN_CATEGORY", "UNKNOWN_AIRPORT"}
    other_rules = [rule.fires() for rule in rules.row_rules(max_duration_hrs) if rule.code not in by_lookup]

    def gap(field: str, column: str, missing: Column) -> Column:
        return F.when(missing, F.struct(F.lit(field).alias("lookup_field"), F.upper(ascii_trim(column)).alias("missing_value")))

    judged_codes = ~rules.blank("source_code") & ~rules.blank("destination_code")
    gaps = [gap(field, column, ~rules.blank(column) & ~F.col(flag)) for field, column, _, _, flag in rules.CATEGORY_FIELDS] + [
        gap("airport_code", column, judged_codes & ~F.col(flag))
        for column, flag in (("source_code", rules.SOURCE_KNOWN), ("destination_code", rules.DESTINATION_KNOWN))
    ]
    affected = checked.select(
        *ROW_KEY, F.array_distinct(F.array_compact(F.array(*gaps))).alias("_gaps"), F.greatest(*other_rules).alias("_other")
    ).where(F.size("_gaps") > 0)
    copies = later_copies(landing).select(*ROW_KEY, F.lit(True).alias("_copy"))
    released = (F.size("_gaps") == 1) & ~F.col("_other") & F.col("_copy").isNull()
    return (
        affected.join(copies, ROW_KEY, "left")
        .select(released.alias("_released"), F.inline("_gaps"))
        .groupBy("lookup_field", "missing_value")
        .agg(F.count(F.lit(1)).alias("affected_records"), F.count_if("_released").alias("released_records"))
    )


def route_lead_time_profile(fact: DataFrame) -> DataFrame:
    """Per directed route: bookings, exact lead-time percentiles and the mean fare of each lead-time band.

    A percentile is the smallest lead time that at least so many percent of the
    route's known ones don't exceed. Rows are first counted per route and lead
    time, so a hot route costs a few rows per task.
    """
    route = ["source_code", "destination_code"]
    days = F.col("days_before_departure")
    counted = fact.groupBy(*route, "days_before_departure").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("total_fare_reported_bdt").alias("_fares"), F.count("total_fare_reported_bdt").alias("_priced")
    )
    known = F.when(days.isNotNull(), F.col("_rows"))
    ranked = counted.select(
        "*", F.sum(known).over(Window.partitionBy(*route).orderBy("days_before_departure")).alias("_up_to"),
        F.sum(known).over(Window.partitionBy(*route)).alias("_known"),
    )

    def mean_fare(low: int, high: int | None) -> Column:
        inside = days >= low if high is None else days.between(low, high)
        fares, priced = (F.sum(F.when(inside, F.col(c))) for c in ("_fares", "_priced"))
        return round_quotient(fares * F.lit(100), priced * F.lit(100), 12, 2)

    return ranked.groupBy(*route).agg(
        F.sum("_rows").alias("bookings"),
        *[F.min(F.when(F.col("_up_to") * 100 >= F.col("_known") * p, days)).alias(f"lead_days_p{p}") for p in LEAD_PERCENTS],
        *[mean_fare(*band).alias(f"avg_fare_{name}") for name, band in LEAD_BANDS.items()],
    )


def airline_price_index(fact: DataFrame) -> DataFrame:
    """Each airline's fares in percent of its rivals' on the same route, class and season.

    Rows without a fare are left out. A row without a rival in its market counts
    only as a booking. The index is NULL where nothing can be compared.
    """
    market = ["source_code", "destination_code", "_class", "_season"]
    own = (
        fact.where("total_fare_reported_bdt IS NOT NULL")
        .groupBy("source_code", "destination_code", F.upper("travel_class").alias("_class"), F.upper("seasonality").alias("_season"), "airline")
        .agg(F.count(F.lit(1)).alias("_rows"), F.sum("total_fare_reported_bdt").alias("_fares"))
    )
    everyone = Window.partitionBy(*market)
    rivals = own.select(
        "*", (F.sum("_rows").over(everyone) - F.col("_rows")).alias("_rival_rows"), (F.sum("_fares").over(everyone) - F.col("_fares")).alias("_rival_fares")
    )
    compared = F.col("_rival_rows") > 0
    expected = F.col("_rows") * F.try_divide(F.col("_rival_fares").cast("double"), F.col("_rival_rows"))
    return rivals.groupBy("airline").agg(
        F.sum("_rows").alias("bookings"),
        F.coalesce(F.sum(F.when(compared, F.col("_rows"))), F.lit(0)).alias("compared_bookings"),
        F.try_divide(F.sum(F.when(compared, F.col("_fares"))).cast("double") * 100, F.sum(F.when(compared, expected))).alias("price_index"),
    )
