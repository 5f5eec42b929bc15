"""Streams that stop and go on end with the result of the batch job, on small made-up tables."""

from __future__ import annotations

import builders as b
import pytest
from compare import normalized
from pyspark.sql import functions as F
from test_runs_and_reports import FIRST, LATER, tables

from tarmac.operators import gates, marts, rules, staging
from tarmac.plans import runs
from tarmac.sinks import publish
from tarmac.streaming import jobs
from tarmac.streaming.upsert import BatchUpsert

NOW = {"availableNow": True}


def landed(spark):
    """Copies, faults and several batches, so that late rows change earlier verdicts."""
    fares = [{}, {"airline": "Two Air", "total_fare_bdt": "1200"}, {"airline": ""}, {}, {"source_code": "CCC"}]
    return b.landing(spark, fares, "b1").unionByName(b.landing(spark, fares[::-1], "b2"))


FARES = {
    "quarantine": (jobs.start_quarantine, lambda sink: sink.current("rejects"), rules.quarantine),
    "staging": (jobs.start_staging, lambda sink: sink.current("staging"), staging.build_staging),
    "gate": (jobs.start_reject_rate_gate, lambda sink: sink.current("gate"), lambda land, *refs: gates.reject_rate_gate(land, rules.quarantine(land, *refs))),
    "airlines": (jobs.start_marts, jobs.current_fare_by_airline, lambda *t: marts.kpi_fare_by_airline(staging.build_staging(*t))),
    "routes": (jobs.start_marts, jobs.current_popular_routes, lambda *t: marts.kpi_popular_routes(staging.build_staging(*t))),
}


def arrive(spark, folder, parts, start):
    """Run the stream to its end after each part has arrived, as if it had been stopped in between."""
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{folder}/arrivals")
        started = start(spark.readStream.schema(part.schema).parquet(f"{folder}/arrivals"), f"{folder}/job")
        query = started[0] if isinstance(started, tuple) else started
        assert query.awaitTermination(300) and query.exception() is None
    return started


def same(got, want):
    rows = lambda df: normalized([tuple(r) for r in df.select(*want.columns).collect()])
    assert rows(got) == rows(want) != []


@pytest.mark.parametrize("name", FARES)
def test_records_in_two_parts(spark, scratch_dir, name):
    start, current, batch = FARES[name]
    refs = b.airports(spark), b.allowed_values(spark)
    land = landed(spark)
    parts = [land.where("raw_row_num > 3"), land.where("raw_row_num <= 3")]
    _, sink = arrive(spark, scratch_dir, parts, lambda stream, root: start(stream, root, *refs, trigger=NOW))
    same(current(sink), batch(land, *refs))


def test_run_requests_in_two_parts(spark, scratch_dir):
    t, first, later = tables(spark, FIRST + LATER), tables(spark, FIRST).runs, tables(spark, LATER).runs
    inputs = t.landing, t.extracts, t.airports, t.allowed_values
    _, sink = arrive(spark, f"{scratch_dir}/facts", [later, first], lambda stream, root: jobs.start_replay_runs(stream, root, *inputs, NOW))
    same(sink.current("fact"), runs.replay_fare_runs(t.runs, *inputs))
    arrive(spark, f"{scratch_dir}/reruns", [first, later], lambda stream, root: jobs.start_pending_reruns(stream, root, *inputs, NOW))
    same(jobs.current_pending_reruns(spark, f"{scratch_dir}/reruns/job"), runs.pending_reruns(t.runs, *inputs))


def test_a_replayed_epoch_counts_once(spark, scratch_dir):
    new_sink = lambda: BatchUpsert(spark, scratch_dir, lambda rows, _: {"sizes": rows.groupBy("batch_id").count().where("count <> 3")}, rows.schema)
    rows = spark.createDataFrame([("a",), ("b",)], "batch_id string")
    sizes = lambda: {r["batch_id"]: r["count"] for r in new_sink().current("sizes").collect()}
    for epoch in (0, 1, 1):
        new_sink()(rows if epoch % 2 else rows.where("batch_id = 'a'"), epoch)
    assert sizes() == {"a": 2, "b": 1}
    # A batch whose rebuild ends empty loses its earlier rows.
    new_sink()(rows.where("batch_id = 'a'"), 2)
    assert sizes() == {"b": 1}
    new_sink()(rows, 3)
    new_sink()(rows, 3)
    assert sizes() == {"a": 4, "b": 2}


def test_only_epochs_with_touched_batches_are_read_again(spark, scratch_dir):
    read = []
    rows = spark.createDataFrame([("a",), ("b",)], "batch_id string")
    sink = BatchUpsert(spark, scratch_dir, lambda rows, _: read.append(len(rows.inputFiles())) or {"rows": rows}, rows.schema, buckets=1)
    for epoch, batch in enumerate("aabb"):
        sink(rows.where(F.col("batch_id") == batch), epoch)
    assert read == [1, 2, 1, 2]
    assert sorted(r["batch_id"] for r in sink.current("rows").collect()) == ["a", "a", "b", "b"]


def test_both_marts_grow_from_one_table(spark, scratch_dir):
    land, refs = landed(spark), (b.airports(spark), b.allowed_values(spark))
    _, sink = arrive(spark, scratch_dir, [land], lambda stream, root: jobs.start_marts(stream, root, *refs, trigger=NOW))
    tables = {name.partition("/")[0] for name in publish.current_versions(spark, sink.root, "results")}
    assert tables == {"fares", "results_covered_batches"}
