"""Streaming jobs: each keeps a batch result exact while records (or lines, or runs) stream in.

Every job is a `foreachBatch` query whose sink is a `BatchUpsert`: it stores
the arriving rows and rebuilds the touched batches with the same operators
the batch jobs use, so the final state equals the batch result whatever the
micro-batch boundaries, arrival order or restarts. Marts keep small per-batch
partial aggregates; the mart itself is a final aggregation over those.

Each `start_*` function takes a streaming DataFrame and returns the started
query and its sink; `trigger` is passed to `DataStreamWriter.trigger`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac import settings
from tarmac.functions.exact import round_quotient
from tarmac.operators import gates, marts, rules, staging
from tarmac.plans import runs as run_plans
from tarmac.sinks import publish
from tarmac.sources import extracts as ext
from tarmac.streaming.upsert import BatchUpsert, by_bucket


def _start(stream: DataFrame, sink: BatchUpsert, trigger: dict | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{sink.root}/_checkpoint")
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _spark(stream: DataFrame) -> SparkSession:
    return stream.sparkSession


# ------------------------------------------------------------------ landing-side


def start_quarantine(
    stream: DataFrame, root: str, airports: DataFrame, allowed_values: DataFrame, trigger: dict | None = None
) -> tuple[StreamingQuery, BatchUpsert]:
    """Reject records of the twelve rules, kept exact per batch as records stream in."""
    sink = BatchUpsert(
        _spark(stream), root, lambda recs, _: {"rejects": rules.quarantine(recs, airports, allowed_values)}, stream.schema
    )
    return _start(stream, sink, trigger), sink


def start_staging(
    stream: DataFrame, root: str, airports: DataFrame, allowed_values: DataFrame, trigger: dict | None = None
) -> tuple[StreamingQuery, BatchUpsert]:
    """Staging rows of every clean record, final once the batch's records have all arrived."""
    sink = BatchUpsert(
        _spark(stream),
        root,
        lambda recs, _: {"staging": staging.build_staging(recs, airports, allowed_values)},
        stream.schema,
    )
    return _start(stream, sink, trigger), sink


def start_reject_rate_gate(
    stream: DataFrame,
    root: str,
    airports: DataFrame,
    allowed_values: DataFrame,
    threshold: float = settings.REJECT_RATE_THRESHOLD,
    trigger: dict | None = None,
) -> tuple[StreamingQuery, BatchUpsert]:
    """Each batch's reject rate and gate decision, updated as its records arrive."""

    def rebuild(recs: DataFrame, _: list[int]) -> dict[str, DataFrame]:
        return {"gate": gates.reject_rate_gate(recs, rules.quarantine(recs, airports, allowed_values), threshold)}

    sink = BatchUpsert(_spark(stream), root, rebuild, stream.schema)
    return _start(stream, sink, trigger), sink


def mart_partials(fact: DataFrame) -> DataFrame:
    """Per batch, route, airline and airport names: counts, sums and extremes, the mergeable state of both marts.

    The names are keys, so that rows are added up in hash tables and not sorted for the smallest name.
    """
    return fact.groupBy("batch_id", "source_code", "destination_code", "airline", "source_name", "destination_name").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum("total_fare_reported_bdt").alias("sum_total"),
        F.min("total_fare_reported_bdt").alias("min_total"),
        F.max("total_fare_reported_bdt").alias("max_total"),
        F.sum("base_fare_bdt").alias("sum_base"),
        F.sum("tax_surcharge_bdt").alias("sum_tax"),
        F.count_if(F.col("has_fare_discrepancy")).alias("flagged"),
    )


def fare_by_airline_from_partials(partials: DataFrame) -> DataFrame:
    """The airline mart from its partials, with the same exact rounding of means."""
    g = partials.groupBy("airline").agg(
        F.sum("bookings").alias("bookings"),
        F.sum("sum_total").alias("s_total"),
        F.min("min_total").alias("min_total_fare_bdt"),
        F.max("max_total").alias("max_total_fare_bdt"),
        F.sum("sum_base").alias("s_base"),
        F.sum("sum_tax").alias("s_tax"),
        F.sum("flagged").alias("discrepancy_row_count"),
    )

    def mean(c: str):
        return round_quotient(F.col(c) * F.lit(100), F.col("bookings") * F.lit(100), 12, 2)

    return g.select(
        "airline",
        F.col("bookings").cast("long").alias("bookings"),
        mean("s_total").alias("avg_total_fare_bdt"),
        "min_total_fare_bdt",
        "max_total_fare_bdt",
        mean("s_base").alias("avg_base_fare_bdt"),
        mean("s_tax").alias("avg_tax_bdt"),
        F.col("discrepancy_row_count").cast("long").alias("discrepancy_row_count"),
    )


def popular_routes_from_partials(partials: DataFrame) -> DataFrame:
    """The ranked routes mart from its partials (airline counts are exact distinct counts)."""
    by_text = partials.groupBy("source_code", "destination_code", "airline", "source_name", "destination_name").agg(
        F.sum("bookings").alias("bookings"), F.sum("sum_total").alias("sum_total")
    )
    return marts.popular_routes(by_text)


def start_marts(
    stream: DataFrame, root: str, airports: DataFrame, allowed_values: DataFrame, trigger: dict | None = None
) -> tuple[StreamingQuery, BatchUpsert]:
    """Per-batch partial aggregates of the airline and route marts, kept exact as records arrive."""

    sink = BatchUpsert(
        _spark(stream), root, lambda recs, _: {"fares": mart_partials(staging.build_staging(recs, airports, allowed_values))}, stream.schema
    )
    return _start(stream, sink, trigger), sink


def current_fare_by_airline(sink: BatchUpsert) -> DataFrame:
    return fare_by_airline_from_partials(sink.current("fares"))


def current_popular_routes(sink: BatchUpsert) -> DataFrame:
    return popular_routes_from_partials(sink.current("fares"))


# ------------------------------------------------------------------ extracts


def start_land_extracts(stream: DataFrame, root: str, trigger: dict | None = None) -> tuple[StreamingQuery, BatchUpsert]:
    """Landing rows of extracts whose lines stream in, in any order; a file lands once its header passes."""
    sink = BatchUpsert(_spark(stream), root, lambda lines, _: {"landing": ext.csv_landing(lines)}, stream.schema)
    return _start(stream, sink, trigger), sink


# ------------------------------------------------------------------ runs


def _records_and_rejects(spark: SparkSession, root: str, landing: DataFrame, extracts: DataFrame, airports: DataFrame, allowed_values: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every batch's records and their reject records; extracts are parsed and records judged once, and stored."""
    start = publish.new_version()
    ext.csv_landing(extracts).write.parquet(f"{root}/landed/{start}")
    landed = spark.read.parquet(f"{root}/landed/{start}")
    records = landing.select(*landed.columns).unionByName(landed)
    rules.quarantine(records, airports, allowed_values).write.parquet(f"{root}/rejects/{start}")
    return records, spark.read.parquet(f"{root}/rejects/{start}")


def _judge_batches(
    spark: SparkSession, root: str, records: DataFrame, rejects: DataFrame, landing: DataFrame, extracts: DataFrame, allowed_values: DataFrame, clean: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Write down which batches exist and how each fares, one row a batch, and read both back."""
    batch_ids = landing.select("batch_id").unionByName(extracts.select("batch_id")).distinct()
    outcomes = run_plans.batch_outcomes(records, rejects, extracts, allowed_values, clean)
    publish.publish(spark, root, {"batch_ids": batch_ids, "batch_outcomes": outcomes}, group="judged")
    known, judged = (publish.read_published(spark, root, "judged", name) for name in ("batch_ids", "batch_outcomes"))
    return known, judged


def start_replay_runs(
    stream: DataFrame,
    root: str,
    landing: DataFrame,
    extracts: DataFrame,
    airports: DataFrame,
    allowed_values: DataFrame,
    trigger: dict | None = None,
) -> tuple[StreamingQuery, BatchUpsert]:
    """The fact as run requests stream in: each loaded batch holds its last loaded run's rows.

    Batches are judged once at each start, and their clean records are stored in
    buckets. A micro-batch then reads only the buckets of the batches it names.
    """
    spark = _spark(stream)
    records, rejects = _records_and_rejects(spark, root, landing, extracts, airports, allowed_values)
    stored = f"{root}/clean/{publish.new_version()}"
    by_bucket(staging.clean_from_rejects(records, rejects)).write.parquet(stored)
    clean = spark.read.parquet(stored)
    known, judged = _judge_batches(spark, root, records, rejects, landing, extracts, allowed_values, clean.drop("_bucket"))

    def rebuild(requests: DataFrame, buckets: list[int]) -> dict[str, DataFrame]:
        runs = run_plans.judge_runs(run_plans.validate_run_requests(requests, known, known), judged)
        named = clean.where(F.col("_bucket").isin(buckets)).drop("_bucket")
        return {"fact": run_plans.loaded_rows(run_plans.last_loaded_runs(runs), named, allowed_values)}

    sink = BatchUpsert(spark, root, rebuild, stream.schema)
    return _start(stream, sink, trigger), sink


def start_pending_reruns(
    stream: DataFrame, root: str, landing: DataFrame, extracts: DataFrame, airports: DataFrame, allowed_values: DataFrame, trigger: dict | None = None
) -> StreamingQuery:
    """The batches whose latest run did not load, kept current as run requests stream in.

    Batches are judged once at each start. The stream then keeps one row of state
    per batch, and each micro-batch publishes the whole small list anew.
    """
    spark = _spark(stream)
    records, rejects = _records_and_rejects(spark, root, landing, extracts, airports, allowed_values)
    known, judged = _judge_batches(spark, root, records, rejects, landing, extracts, allowed_values)
    runs = run_plans.judge_runs(run_plans.validate_run_requests(stream, known, known), judged)
    latest = runs.groupBy("batch_id").agg(
        F.max(F.struct("requested_at", "run_id", "status")).alias("last"), F.bool_or(F.col("status") == "loaded").alias("ever_loaded")
    )
    pending = latest.where("last.status <> 'loaded'").select(
        "batch_id", F.col("last.run_id").alias("last_run_id"), F.col("last.status").alias("last_status"), "ever_loaded"
    )
    writer = pending.writeStream.outputMode("complete").option("checkpointLocation", f"{root}/_checkpoint").foreachBatch(
        lambda rows, _: publish.publish(spark, root, {"pending_reruns": rows}, group="pending_reruns")
    )
    return (writer.trigger(**trigger) if trigger else writer).start()


def current_pending_reruns(spark: SparkSession, root: str) -> DataFrame:
    return publish.read_published(spark, root, "pending_reruns", "pending_reruns")
