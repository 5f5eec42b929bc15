"""Run requests: validation, per-run outcome, replay into the fact, and pending reruns.

A run request names a batch (a landed batch or a CSV extract) and may
override the fare tolerance and the reject-rate threshold. Every run is
judged on its own, so outcomes do not depend on each other: the per-batch
work (quarantine, rate, staging checks) is computed once for all batches as
ordinary distributed aggregations, and each run is then a join of its request
with its batch's metrics. No loop over runs ever runs on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac import settings
from tarmac.functions.text import FINE_DECIMAL, is_negative, is_numeric, parse_decimal
from tarmac.operators import gates, rules, staging
from tarmac.schemas import RECORD_COLUMNS, ROW_KEY, STAGING_COLUMNS
from tarmac.sources import extracts as ext

# 23 places: the product with a batch's count of records then fits a decimal without rounding.
EXACT_THRESHOLD = "decimal(24,23)"


def all_records(landing: DataFrame, extracts: DataFrame) -> DataFrame:
    """Every batch's records: landed batches as landed, extracts as parsed from their lines."""
    return landing.select(*ROW_KEY, *RECORD_COLUMNS).unionByName(ext.csv_landing(extracts))


def validate_run_requests(runs: DataFrame, landing: DataFrame, extracts: DataFrame) -> DataFrame:
    """Each request's resolved tolerance and threshold, and the first problem that stops it.

    Problems, in order: 'bad_fare_tolerance' (not a number >= 0),
    'bad_reject_rate_threshold' (not a number in [0, 1]), 'missing_file'
    (the batch is neither landed nor an extract). Resolved values are NULL
    when invalid.
    """
    known = (
        landing.select("batch_id")
        .unionByName(extracts.select("batch_id"))
        .groupBy("batch_id")
        .agg(F.lit(True).alias("_known"))
    )
    tol_raw, thr_raw = F.col("fare_tolerance"), F.col("reject_rate_threshold")
    tol_val = parse_decimal(tol_raw, "decimal(20,10)")
    thr_val = parse_decimal(thr_raw, FINE_DECIMAL)
    tol_ok = tol_raw.isNull() | (is_numeric(tol_raw) & ~is_negative(tol_raw) & tol_val.isNotNull())
    thr_ok = thr_raw.isNull() | (~is_negative(thr_raw) & F.coalesce(thr_val <= 1, F.lit(False)))
    default_tol = F.lit(str(settings.FARE_TOLERANCE)).cast("decimal(20,10)")
    joined = runs.join(known, "batch_id", "left")
    return joined.select(
        "run_id",
        "batch_id",
        F.when(~tol_ok, F.lit(None)).when(tol_raw.isNull(), default_tol).otherwise(tol_val).alias("fare_tolerance"),
        F.when(~thr_ok, F.lit(None).cast("double"))
        .when(thr_raw.isNull(), F.lit(settings.REJECT_RATE_THRESHOLD))
        .otherwise(thr_val.cast("double"))
        .alias("reject_rate_threshold"),
        F.when(~tol_ok, F.lit("bad_fare_tolerance"))
        .when(~thr_ok, F.lit("bad_reject_rate_threshold"))
        .when(F.col("_known").isNull(), F.lit("missing_file"))
        .alias("problem"),
        # Exact threshold for the gate decision (no binary floating point).
        F.when(thr_ok, F.coalesce(thr_val.try_cast(EXACT_THRESHOLD), F.lit(str(settings.REJECT_RATE_THRESHOLD)).cast(EXACT_THRESHOLD)))
        .alias("_threshold_exact"),
        "requested_at",
    )


def batch_outcomes(records: DataFrame, rejects: DataFrame, extracts: DataFrame, allowed_values: DataFrame, clean: DataFrame | None = None) -> DataFrame:
    """Per batch: header verdict, landed/rejected/clean counts and whether the column checks fail.

    `records` are every batch's records (see `all_records`) and `rejects` their reject records.
    `clean` may pass the records without rejects if they are stored already.
    """
    acc = gates.batch_row_accounting(records, rejects)
    clean = clean if clean is not None else staging.clean_from_rejects(records, rejects)
    staged = staging.stage(clean, allowed_values)
    failing = gates.failed_batches(gates.column_checks(staged)).select(
        "batch_id", F.lit(True).alias("_checks_failed")
    )
    header = ext.header_contract(extracts).select("batch_id", F.col("passed").alias("_header_passed"))
    return (
        acc.join(failing, "batch_id", "left")
        .join(header, "batch_id", "full")
        .select(
            "batch_id",
            "_header_passed",
            "landed_rows",
            "rejected_rows",
            "clean_rows",
            F.coalesce(F.col("_checks_failed"), F.lit(False)).alias("_checks_failed"),
        )
    )


def _status(checked: DataFrame) -> DataFrame:
    problem = F.col("problem")
    landed = F.coalesce(F.col("landed_rows"), F.lit(0))
    rejected = F.coalesce(F.col("rejected_rows"), F.lit(0))
    # Exact: rejected <= threshold * landed, with the threshold as a decimal.
    passes_rate = (landed > 0) & (
        rejected.cast("decimal(13,0)") <= landed.cast("decimal(13,0)") * F.col("_threshold_exact")
    )
    status = (
        F.when(problem.isin("bad_fare_tolerance", "bad_reject_rate_threshold"), F.lit("refused"))
        .when(problem == F.lit("missing_file"), F.lit("missing_file"))
        .when(F.col("_header_passed") == F.lit(False), F.lit("header_failed"))
        .when(~passes_rate, F.lit("blocked"))
        .when(F.col("_checks_failed"), F.lit("failed_checks"))
        .otherwise(F.lit("loaded"))
    )
    return checked.withColumn("status", status)


def run_outcomes(
    runs: DataFrame,
    landing: DataFrame,
    extracts: DataFrame,
    airports: DataFrame,
    allowed_values: DataFrame,
    records: DataFrame | None = None,
    rejects: DataFrame | None = None,
    clean: DataFrame | None = None,
) -> DataFrame:
    """Every run with its status and counts, plus the resolved parameters (for replay).

    `records` may pass every batch's records already landed, `rejects` their
    reject records and `clean` the records without any (for instance written
    tables); by default they are derived from the inputs.
    """
    records = records if records is not None else all_records(landing, extracts)
    rejects = rejects if rejects is not None else rules.quarantine(records, airports, allowed_values)
    return judge_runs(validate_run_requests(runs, landing, extracts), batch_outcomes(records, rejects, extracts, allowed_values, clean))


def judge_runs(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Validated run requests with the status and counts that their batch's outcome gives them."""
    checked = _status(requests.join(outcomes, "batch_id", "left"))
    measured = ~F.col("status").isin("refused", "missing_file", "header_failed")
    landed = F.coalesce(F.col("landed_rows"), F.lit(0)).cast("long")
    rejected = F.coalesce(F.col("rejected_rows"), F.lit(0)).cast("long")
    return checked.select(
        "run_id",
        "batch_id",
        "status",
        F.when(measured, landed).alias("landed_rows"),
        F.when(measured, rejected).alias("rejected_rows"),
        F.when(measured & (landed > 0), F.round(rejected / landed, 6)).alias("reject_rate"),
        F.when(F.col("status") == "loaded", F.coalesce(F.col("clean_rows"), F.lit(0)))
        .otherwise(F.lit(0))
        .cast("long")
        .alias("loaded_rows"),
        "fare_tolerance",
        "requested_at",
    )


def _latest_first(*cols: str) -> Window:
    return Window.partitionBy("batch_id").orderBy(*[F.desc(c) for c in cols])


def last_loaded_runs(outcomes: DataFrame) -> DataFrame:
    """Per batch with a loaded run: the last loaded run (by requested_at, then run_id) and its tolerance."""
    loaded = outcomes.where(F.col("status") == "loaded")
    return (
        loaded.withColumn("_rank", F.row_number().over(_latest_first("requested_at", "run_id")))
        .where(F.col("_rank") == 1)
        .select("batch_id", "run_id", "fare_tolerance", "loaded_rows")
    )


def replay_fare_runs(
    runs: DataFrame,
    landing: DataFrame,
    extracts: DataFrame,
    airports: DataFrame,
    allowed_values: DataFrame,
    regular_label: str = settings.REGULAR_SEASON_LABEL,
    records: DataFrame | None = None,
    rejects: DataFrame | None = None,
) -> DataFrame:
    """The fact after applying every run in order: each loaded batch holds its last loaded run's rows.

    Applying runs one by one and upserting a batch at each load leaves, for
    every batch, exactly the rows of its last loaded run, so the final fact is
    computed directly: pick each batch's last loaded run, stage the batch with
    that run's tolerance, and tag the rows with the run id.
    """
    records = records if records is not None else all_records(landing, extracts)
    rejects = rejects if rejects is not None else rules.quarantine(records, airports, allowed_values)
    outcomes = run_outcomes(runs, landing, extracts, airports, allowed_values, records, rejects)
    return loaded_rows(last_loaded_runs(outcomes), staging.clean_from_rejects(records, rejects), allowed_values, regular_label)


def loaded_rows(chosen: DataFrame, clean: DataFrame, allowed_values: DataFrame, regular_label: str = settings.REGULAR_SEASON_LABEL) -> DataFrame:
    """The clean records of each chosen run's batch, staged with the run's tolerance and tagged with its id.

    There is one chosen run per batch at most, so they are sent to the records.
    """
    staged = staging.stage(clean.join(F.broadcast(chosen), "batch_id"), allowed_values, F.col("fare_tolerance"), regular_label, keep=["run_id"])
    return staged.select(*STAGING_COLUMNS, "run_id")


def pending_reruns(
    runs: DataFrame,
    landing: DataFrame,
    extracts: DataFrame,
    airports: DataFrame,
    allowed_values: DataFrame,
    records: DataFrame | None = None,
    rejects: DataFrame | None = None,
) -> DataFrame:
    """Batches whose latest run did not load: last run, its status, and whether any run loaded."""
    outcomes = run_outcomes(runs, landing, extracts, airports, allowed_values, records, rejects)
    ranked = outcomes.withColumn("_rank", F.row_number().over(_latest_first("requested_at", "run_id"))).withColumn(
        "_ever", F.max((F.col("status") == "loaded").cast("int")).over(Window.partitionBy("batch_id"))
    )
    return ranked.where((F.col("_rank") == 1) & (F.col("status") != "loaded")).select(
        "batch_id",
        F.col("run_id").alias("last_run_id"),
        F.col("status").alias("last_status"),
        (F.col("_ever") == 1).alias("ever_loaded"),
    )
