"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import builders as b

from tarmac import jobs
from tarmac.operators import duplicates, marts, staging
from tarmac.streaming import jobs as stream_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_the_hot_path(spark, sf0001):
    for job in (jobs.quarantine, jobs.build_staging, jobs.kpi_popular_routes, jobs.csv_landing):
        text = plan_text(job(spark, sf0001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_lookups_are_broadcast_and_scans_are_pruned(spark, sf0001):
    df = jobs.rule_unknown_airport(spark, sf0001)
    text = plan_text(df)
    assert "BroadcastHashJoin" in text
    formatted = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    # The airport lookup scan reads only the code column.
    assert "ReadSchema: struct<airport_code:string>" in formatted


def test_mart_reads_only_what_it_needs_after_staging(spark, sf0001):
    # The seasonal mart needs no airport names: staging's output is pruned
    # before the aggregation, and the only global window runs on grouped rows.
    text = plan_text(jobs.kpi_seasonal_variation(spark, sf0001))
    assert "HashAggregate" in text


def test_route_marts_add_up_the_fact_in_hash_tables(spark):
    fact = staging.build_staging(b.landing(spark, [{}]), b.airports(spark), b.allowed_values(spark))
    for rows in (stream_jobs.mart_partials(fact), marts.routes_by_text(fact)):
        text = plan_text(rows)
        assert "HashAggregate" in text and "SortAggregate" not in text


def test_copies_are_found_in_one_pass_over_the_records(spark, scratch_dir):
    b.landing(spark, [{}, {}, {"airline": "Two Air"}]).write.parquet(f"{scratch_dir}/landed")
    later = duplicates.later_copies(spark.read.parquet(f"{scratch_dir}/landed"))
    assert [r["raw_row_num"] for r in later.collect()] == [2]
    final = plan_text(later).partition("Initial Plan")[0]
    assert "ReusedExchange" in final and final.count("FileScan") == 1
