"""Every query with a DuckDB statement gives the same rows as that statement at sf0.01."""

from __future__ import annotations

import os

import pytest

from compare import assert_same
from tarmac import jobs
from tarmac.operators import analysis_duckdb_sql as A
from tarmac.operators import duckdb_sql as S
from tarmac.plans import duckdb_sql as R
from tarmac.sources import duckdb_sql as X

CASES = {
    **{name: (getattr(jobs, name), sql) for name, sql in S.RULE_SQL.items()},
    "quarantine": (jobs.quarantine, S.QUARANTINE_SQL),
    "exclude_rejects": (jobs.exclude_rejects, S.CLEAN_RECORDS_SQL),
    "normalize_text": (jobs.normalize_text, S.NORMALIZE_TEXT_SQL),
    "cast_measures": (jobs.cast_measures, S.CAST_MEASURES_SQL),
    "stopover_lookup": (jobs.stopover_lookup, S.STOPOVER_LOOKUP_SQL),
    "round_money": (jobs.round_money, S.ROUND_MONEY_SQL),
    "fare_reconciliation": (jobs.fare_reconciliation, S.FARE_RECONCILIATION_SQL),
    "fare_discrepancy": (jobs.fare_discrepancy, S.FARE_DISCREPANCY_SQL),
    "peak_season_flag": (jobs.peak_season_flag, S.PEAK_SEASON_FLAG_SQL),
    "build_staging": (jobs.build_staging, S.BUILD_STAGING_SQL),
    "fare_discrepancy_rows": (jobs.fare_discrepancy_rows, S.FARE_DISCREPANCY_ROWS_SQL),
    "reject_breakdown": (jobs.reject_breakdown, S.REJECT_BREAKDOWN_SQL),
    "reject_breakdown_by_batch": (jobs.reject_breakdown_by_batch, S.REJECT_BREAKDOWN_BY_BATCH_SQL),
    "batch_row_accounting": (jobs.batch_row_accounting, S.BATCH_ROW_ACCOUNTING_SQL),
    "reject_rate_gate": (jobs.reject_rate_gate, S.REJECT_RATE_GATE_SQL),
    "column_checks": (jobs.column_checks, S.COLUMN_CHECKS_SQL),
    "batch_audit": (jobs.batch_audit, S.BATCH_AUDIT_SQL),
    "kpi_fare_by_airline": (jobs.kpi_fare_by_airline, S.KPI_FARE_BY_AIRLINE_SQL),
    "kpi_seasonal_variation": (jobs.kpi_seasonal_variation, S.KPI_SEASONAL_VARIATION_SQL),
    "kpi_bookings_by_airline": (jobs.kpi_bookings_by_airline, S.KPI_BOOKINGS_BY_AIRLINE_SQL),
    "kpi_popular_routes": (jobs.kpi_popular_routes, S.KPI_POPULAR_ROUTES_SQL),
    "top_routes": (jobs.top_routes, S.TOP_ROUTES_SQL),
    "kpi_reconciliation": (jobs.kpi_reconciliation, S.KPI_RECONCILIATION_SQL),
    "discrepancy_trend": (jobs.discrepancy_trend, S.DISCREPANCY_TREND_SQL),
    "seed_airports": (jobs.seed_airports, X.SEED_AIRPORTS_SQL),
    "seed_allowed_values": (jobs.seed_allowed_values, X.SEED_ALLOWED_VALUES_SQL),
    "fact_load": (jobs.fact_load, S.BUILD_STAGING_SQL),
    "full_refresh_publish": (jobs.full_refresh_publish, S.BUILD_STAGING_SQL),
    "header_contract": (jobs.header_contract, X.HEADER_CONTRACT_SQL),
    "csv_landing": (jobs.csv_landing, X.CSV_LANDING_SQL),
    "row_lineage": (jobs.row_lineage, X.ROW_LINEAGE_SQL),
    "quarantine_new_extracts": (jobs.quarantine_new_extracts, X.QUARANTINE_NEW_EXTRACTS_SQL),
    "validate_run_requests": (jobs.validate_run_requests, R.VALIDATE_RUN_REQUESTS_SQL),
    "run_fare_batch": (jobs.run_fare_batch, R.RUN_FARE_BATCH_SQL),
    "pending_reruns": (jobs.pending_reruns, R.PENDING_RERUNS_SQL),
    "batch_reject_trend": (jobs.batch_reject_trend, A.BATCH_REJECT_TREND_SQL),
    "route_lead_time_profile": (jobs.route_lead_time_profile, A.ROUTE_LEAD_TIME_PROFILE_SQL),
    "airline_price_index": (jobs.airline_price_index, A.AIRLINE_PRICE_INDEX_SQL),
    "replay_fare_runs": (jobs.replay_fare_runs, R.REPLAY_FARE_RUNS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize(
    "name", ["quarantine", "build_staging", "csv_landing", "kpi_popular_routes", "run_fare_batch", "validate_run_requests"]
)
def test_matches_duckdb_on_odd_rows(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd table set next to the scale folders")
    job, sql = CASES[name]
    assert_same(job(spark, folder), folder, sql)
