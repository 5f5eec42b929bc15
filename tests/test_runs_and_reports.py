"""Run requests applied to one workspace, and the analysts' reports, on small made-up tables."""

from __future__ import annotations

import datetime as dt

import builders as b
from tarmac.operators import analysis, fare_model, staging
from tarmac.plans import runs
from tarmac.sinks import batches
from tarmac.sources.tables import FareTables

BAD = {"airline": ""}


def requests(spark, rows):
    """Made-up run requests: (run id, batch, day, tolerance, threshold)."""
    data = [(run, batch, dt.datetime(2025, 5, day), "manual", f"/in/{batch}.csv", tolerance, threshold) for run, batch, day, tolerance, threshold in rows]
    return spark.createDataFrame(
        data, "run_id string, batch_id string, requested_at timestamp, triggered_by string, source_path string, fare_tolerance string, reject_rate_threshold string"
    )


def tables(spark, runs):
    fares = [{"total_fare_bdt": t, "airline": a} for t, a in (("1150", "One Air"), ("1153", "Two Air"))]
    landing = b.landing(spark, fares, "b1").unionByName(b.landing(spark, [fares[0], BAD], "b2"))
    return FareTables(landing, b.extracts(spark, {"x1": [b.HEADER, b.csv_line(b.CLEAN)], "x2": ["Nonsense"]}), requests(spark, runs), b.airports(spark), b.allowed_values(spark))


FIRST = [("r1", "b1", 1, None, None), ("r2", "b2", 2, None, None), ("r3", "x2", 3, None, None), ("r4", "nowhere", 4, None, None), ("r5", "b1", 5, "-1", None)]
LATER = [("r6", "b2", 6, None, "0.5"), ("r7", "b1", 7, "5", None), ("r8", "b2", 8, None, None), ("r9", "x1", 9, None, None)]


def test_a_batch_can_become_empty(spark, scratch_dir):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "batch_id string, n int")
    batches.replace_batches(spark, scratch_dir, "g", {"t": rows}, rows)
    batches.replace_batches(spark, scratch_dir, "g", {"t": rows.where("false")}, rows.where("n = 1"))
    assert [tuple(r) for r in batches.read_batches(spark, scratch_dir, "g", "t").collect()] == [("b", 2)]


def test_lookup_gaps(spark):
    rows = [
        {"source_code": "zzz "}, {"source_code": "ZZZ", "destination_code": "YYY"}, {"source_code": "ZZZ", "destination_code": " zzz"},
        {"source_code": "", "destination_code": "QQQ"}, {"travel_class": "Deck"}, {"travel_class": "DECK", "base_fare_bdt": "-1"}, {"source_code": "zzz "}, {},
    ]
    found = analysis.lookup_gaps(b.landing(spark, rows), b.airports(spark), b.allowed_values(spark)).collect()
    assert sorted(map(tuple, found)) == [("airport_code", "YYY", 1, 0), ("airport_code", "ZZZ", 4, 1), ("travel_class", "DECK", 2, 1)]


def test_fares_are_predicted_for_anything(spark):
    staged = staging.build_staging(
        b.landing(spark, [{"travel_class": c, "total_fare_bdt": str(t + i), "booking_source": str(i)} for i in range(20) for c, t in (("Economy", 1000), ("Business", 5000))]),
        b.airports(spark), b.allowed_values(spark),
    )
    unseen = staged.limit(1).selectExpr(*[f"CAST(NULL AS {t}) AS {c}" if c != "batch_id" else "'new' AS batch_id" for c, t in staged.dtypes])
    got = fare_model.predict_fares(staged, staged.unionByName(unseen)).select("travel_class", "predicted_fare_bdt").collect()
    assert all(1000 <= fare <= 5019 for _, fare in got) and len(got) == 41
    assert all(abs(fare - {"Economy": 1010, "Business": 5010}[c]) < 200 for c, fare in got if c)
    assert {r["predicted_fare_bdt"] for r in fare_model.predict_fares(staged.where("false"), staged).collect()} == {1.0}


def test_thresholds_keep_their_digits(spark):
    limits = {"r1": "0.05", "r2": "0.04999999999999", "r3": None, "r4": "1", "r5": "1.00000000000001"}
    requests = spark.createDataFrame(
        [(r, "b1", None, limit, "2025-01-01") for r, limit in limits.items()],
        "run_id string, batch_id string, fare_tolerance string, reject_rate_threshold string, requested_at string",
    )
    known = requests.select("batch_id")
    # One record of twenty is rejected: a rate of exactly 0.05.
    outcomes = spark.createDataFrame(
        [("b1", None, 20, 1, 19, False)],
        "batch_id string, _header_passed boolean, landed_rows long, rejected_rows long, clean_rows long, _checks_failed boolean",
    )
    judged = runs.judge_runs(runs.validate_run_requests(requests, known, known), outcomes)
    assert {r.run_id: r.status for r in judged.collect()} == {"r1": "loaded", "r2": "blocked", "r3": "loaded", "r4": "loaded", "r5": "refused"}
