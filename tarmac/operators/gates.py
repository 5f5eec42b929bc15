"""Quality gates and audits: small metric tables plus the decisions on them.

Each gate has two parts, as in any data-quality framework: a Spark
aggregation that returns a small metrics DataFrame (one row per batch or per
check), and a decision that raises when a check fails. Only the decision runs
an action, and it only collects the small metrics table.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac import settings
from tarmac.schemas import ROW_KEY, STAGING_COLUMNS


class GateFailed(RuntimeError):
    """A quality gate decided that a run must stop."""


# ---------------------------------------------------------------- rejects


def reject_breakdown(rejects: DataFrame) -> DataFrame:
    """Reject records per reason code, largest first."""
    return (
        rejects.groupBy("reason_code")
        .agg(F.count(F.lit(1)).alias("reject_records"))
        .orderBy(F.desc("reject_records"), F.asc("reason_code"))
    )


def reject_breakdown_by_batch(rejects: DataFrame) -> DataFrame:
    """Reject records per (batch, reason code)."""
    return rejects.groupBy("batch_id", "reason_code").agg(F.count(F.lit(1)).alias("reject_records"))


def _rejected_per_batch(rejects: DataFrame) -> DataFrame:
    """Per batch: distinct rejected records and reject records.

    Distinct records are counted by first reducing to one row per record (a
    partial-aggregated group by on the record key), then counting per batch.
    """
    per_record = rejects.groupBy(*ROW_KEY).agg(F.count(F.lit(1)).alias("_records"))
    return per_record.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rejected_rows"),
        F.sum("_records").alias("reject_records"),
    )


def batch_row_accounting(landing: DataFrame, rejects: DataFrame) -> DataFrame:
    """Per landed batch: landed, rejected (distinct records), reject records and clean rows."""
    landed = landing.groupBy("batch_id").agg(F.count(F.lit(1)).alias("landed_rows"))
    rejected = _rejected_per_batch(rejects)
    joined = landed.join(rejected, "batch_id", "left")
    rejected_rows = F.coalesce(F.col("rejected_rows"), F.lit(0)).cast("long")
    return joined.select(
        "batch_id",
        "landed_rows",
        rejected_rows.alias("rejected_rows"),
        F.coalesce(F.col("reject_records"), F.lit(0)).cast("long").alias("reject_records"),
        (F.col("landed_rows") - rejected_rows).alias("clean_rows"),
    )


def reject_rate_gate(
    landing: DataFrame, rejects: DataFrame, threshold: float = settings.REJECT_RATE_THRESHOLD
) -> DataFrame:
    """Per batch: ingested and distinct rejected records, the rate to 6 places, and the decision.

    The decision uses the unrounded rate; a rate equal to the threshold passes.
    """
    acc = batch_row_accounting(landing, rejects)
    rate = F.col("rejected_rows") / F.col("landed_rows")
    return acc.select(
        "batch_id",
        F.col("landed_rows").alias("ingested_rows"),
        "rejected_rows",
        F.round(rate, 6).alias("reject_rate"),
        # Tight types keep the product exact (decimal(32,10)), so no side of the
        # comparison is rescaled.
        (
            F.col("rejected_rows").cast("decimal(20,0)")
            <= F.col("landed_rows").cast("decimal(20,0)") * _exact_threshold(threshold)
        ).alias("passed"),
    )


def _exact_threshold(threshold: float):
    """The threshold as an exact decimal literal, so `rejected <= threshold·ingested` has no float error."""
    return F.lit(str(Decimal(str(threshold)))).cast("decimal(11,10)")


# ---------------------------------------------------------------- staging

# (check name, column, statistic, comparator, bound)
COLUMN_BOUNDS = [
    ("min_base_fare_bdt", "base_fare_bdt", "min", ">=", 0),
    ("min_tax_surcharge_bdt", "tax_surcharge_bdt", "min", ">=", 0),
    ("min_days_before_departure", "days_before_departure", "min", ">=", 0),
    ("min_stopover_count", "stopover_count", "min", ">=", 0),
    ("min_total_fare_reported_bdt", "total_fare_reported_bdt", "min", ">", 0),
    ("min_duration_hrs", "duration_hrs", "min", ">", 0),
    ("max_stopover_count", "stopover_count", "max", "<=", 2),
]


def column_checks(staging: DataFrame) -> DataFrame:
    """Per batch with staged rows: every typed-column assertion with its observed value.

    One aggregation computes all 32 statistics per batch; `stack` then turns
    them into one row per check. A check with a NULL observation fails.
    """
    stats = []
    for name, column, stat, _, _ in COLUMN_BOUNDS:
        fn = F.min if stat == "min" else F.max
        stats.append(fn(column).cast("double").alias(name))
    for column in STAGING_COLUMNS:
        stats.append(F.count_if(F.col(column).isNull()).cast("double").alias(f"null_{column}"))
    per_batch = staging.groupBy("batch_id").agg(*stats)

    names = [b[0] for b in COLUMN_BOUNDS] + [f"null_{c}" for c in STAGING_COLUMNS]
    stacked = per_batch.select(
        "batch_id",
        F.inline(
            F.array(
                *[F.struct(F.lit(n).alias("check_name"), F.col(f"`{n}`").alias("observed")) for n in names]
            )
        ),
    )
    passed = F.lit(False)
    obs = F.col("observed")
    for name, _, _, op, bound in COLUMN_BOUNDS:
        test = {">=": obs >= bound, ">": obs > bound, "<=": obs <= bound}[op]
        passed = F.when(F.col("check_name") == name, F.coalesce(test, F.lit(False))).otherwise(passed)
    passed = F.when(F.col("check_name").startswith("null_"), F.coalesce(obs == 0, F.lit(False))).otherwise(passed)
    return stacked.select("batch_id", "check_name", "observed", passed.alias("passed"))


def failed_batches(checks: DataFrame) -> DataFrame:
    """Batches with at least one failing column check."""
    return checks.where(~F.col("passed")).select("batch_id").distinct()


# ---------------------------------------------------------------- fact and marts


def batch_audit(fact: DataFrame) -> DataFrame:
    """Per fact batch: rows, and rows whose computed total is not base plus tax (must be 0)."""
    bad = ~F.col("total_fare_computed_bdt").eqNullSafe(F.col("base_fare_bdt") + F.col("tax_surcharge_bdt"))
    return fact.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(bad).cast("long").alias("inconsistent_rows"),
    )


def kpi_reconciliation(
    fact: DataFrame,
    expected_rows,
    fare_by_airline: DataFrame,
    seasonal: DataFrame,
    bookings: DataFrame,
    routes: DataFrame,
) -> DataFrame:
    """Six checks: fact populated and equal to rows staged, marts populated, bookings add up.

    `expected_rows` is a one-row DataFrame with column `expected` or an int.
    Every count is a one-row aggregate; they are stacked into (name, value)
    rows and pivoted into one row, so the whole check is a single small job.
    """
    named = [
        fact.agg(F.count(F.lit(1)).cast("long").alias("v")).select(F.lit("fact_rows").alias("k"), "v"),
        fare_by_airline.agg(F.count(F.lit(1)).cast("long").alias("v")).select(
            F.lit("kpi_fare_by_airline_rows").alias("k"), "v"
        ),
        seasonal.agg(F.count(F.lit(1)).cast("long").alias("v")).select(
            F.lit("kpi_seasonal_variation_rows").alias("k"), "v"
        ),
        bookings.agg(F.count(F.lit(1)).cast("long").alias("v")).select(
            F.lit("kpi_bookings_by_airline_rows").alias("k"), "v"
        ),
        routes.agg(F.count(F.lit(1)).cast("long").alias("v")).select(F.lit("kpi_popular_routes_rows").alias("k"), "v"),
        bookings.agg(F.coalesce(F.sum("bookings"), F.lit(0)).cast("long").alias("v")).select(
            F.lit("bookings_sum").alias("k"), "v"
        ),
    ]
    if isinstance(expected_rows, DataFrame):
        named.append(expected_rows.select(F.lit("expected_rows").alias("k"), F.col("expected").cast("long").alias("v")))
    stacked = named[0]
    for df in named[1:]:
        stacked = stacked.unionByName(df)
    names = [
        "fact_rows",
        "kpi_fare_by_airline_rows",
        "kpi_seasonal_variation_rows",
        "kpi_bookings_by_airline_rows",
        "kpi_popular_routes_rows",
        "bookings_sum",
        "expected_rows",
    ]
    counts = stacked.groupBy().pivot("k", names).agg(F.first("v"))
    if not isinstance(expected_rows, DataFrame):
        counts = counts.withColumn("expected_rows", F.lit(int(expected_rows)).cast("long"))

    def check(name, observed, expected, passed):
        return F.struct(
            F.lit(name).alias("check_name"),
            observed.cast("long").alias("observed"),
            expected.cast("long").alias("expected"),
            F.coalesce(passed, F.lit(False)).alias("passed"),
        )

    fr, ex = F.col("fact_rows"), F.col("expected_rows")
    items = [check("fact_rows", fr, ex, (fr == ex) & (fr > 0))]
    for name in names[1:5]:
        items.append(check(name, F.col(name), F.lit(None), F.col(name) > 0))
    items.append(check("bookings_sum", F.col("bookings_sum"), fr, F.col("bookings_sum") == fr))
    return counts.select(F.inline(F.array(*items)))


def assert_checks_pass(checks: DataFrame, what: str) -> None:
    """Raise `GateFailed` naming every failing check of a small checks table."""
    failing = [r["check_name"] for r in checks.where(~F.col("passed")).select("check_name").collect()]
    if failing:
        raise GateFailed(f"{what} failed: {', '.join(sorted(failing))}")
