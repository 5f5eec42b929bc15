"""DuckDB statements for run requests: validation, outcomes, pending reruns and replay.

Restates `tarmac.plans.runs` in a second engine for tests: the records of
every batch are the landed ones plus the extracts parsed from their lines,
and each run is judged with plain CTEs over them.
"""

from __future__ import annotations

from tarmac.operators.duckdb_sql import _CHECK_BOUNDS, COLS, STAGING_CTE, num
from tarmac.schemas import STAGING_COLUMNS
from tarmac.sources.duckdb_sql import LANDING_CTE

_ALL_RECORDS = f"""{LANDING_CTE},
allrec AS (
  SELECT batch_id, raw_row_num, {COLS} FROM fare_landing
  UNION ALL
  SELECT batch_id, raw_row_num, {COLS} FROM landed
)"""

_REQUESTS = f"""
known AS (SELECT DISTINCT batch_id FROM fare_landing UNION SELECT DISTINCT batch_id FROM fare_extracts),
req AS (
  SELECT r.run_id, r.batch_id, r.requested_at,
    CASE WHEN r.fare_tolerance IS NULL THEN CAST(0.01 AS DECIMAL(20,10))
         WHEN {num('r.fare_tolerance')} THEN try_cast(r.fare_tolerance AS DECIMAL(20,10)) END AS tol,
    CASE WHEN r.reject_rate_threshold IS NULL THEN CAST(0.05 AS DECIMAL(38,10))
         WHEN {num('r.reject_rate_threshold')} THEN try_cast(r.reject_rate_threshold AS DECIMAL(38,10)) END AS thr,
    k.batch_id IS NOT NULL AS is_known
  FROM fare_runs r LEFT JOIN known k ON k.batch_id = r.batch_id
),
req2 AS (
  SELECT *, coalesce(tol >= 0, false) AS tol_ok, coalesce(thr >= 0 AND thr <= 1, false) AS thr_ok FROM req
),
checked_req AS (
  SELECT run_id, batch_id, requested_at,
    CASE WHEN tol_ok THEN tol END AS fare_tolerance,
    CASE WHEN thr_ok THEN CAST(thr AS DOUBLE) END AS reject_rate_threshold,
    CASE WHEN thr_ok THEN thr END AS thr_exact,
    CASE WHEN NOT tol_ok THEN 'bad_fare_tolerance'
         WHEN NOT thr_ok THEN 'bad_reject_rate_threshold'
         WHEN NOT is_known THEN 'missing_file' END AS problem
  FROM req2
)"""

VALIDATE_RUN_REQUESTS_SQL = (
    f"WITH {_REQUESTS}\nSELECT run_id, batch_id, fare_tolerance, reject_rate_threshold, problem FROM checked_req"
)

_CHECKS_UNION = "\nUNION ALL\n".join(
    f"SELECT batch_id, coalesce(CAST({agg} AS DOUBLE) {cmp}, false) AS passed FROM stg GROUP BY batch_id"
    for _, agg, cmp in _CHECK_BOUNDS
)

# Staging over every batch's records, plus per-batch outcomes and per-run status.
_OUTCOMES = f"""{_ALL_RECORDS},{STAGING_CTE.replace("FROM fare_landing", "FROM allrec")},
acc AS (
  SELECT a.batch_id, CAST(count(*) AS BIGINT) AS landed_rows,
         CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM rejects x
              WHERE x.batch_id = a.batch_id AND x.raw_row_num = a.raw_row_num)) AS BIGINT) AS rejected_rows
  FROM allrec a GROUP BY 1
),
failing AS (SELECT DISTINCT batch_id FROM ({_CHECKS_UNION}) WHERE NOT passed),
{_REQUESTS.strip()},
status AS (
  SELECT q.run_id, q.batch_id, q.requested_at, q.fare_tolerance, a.landed_rows, a.rejected_rows,
    CASE WHEN q.problem IN ('bad_fare_tolerance', 'bad_reject_rate_threshold') THEN 'refused'
         WHEN q.problem = 'missing_file' THEN 'missing_file'
         WHEN c.passed = false THEN 'header_failed'
         WHEN NOT (coalesce(a.landed_rows, 0) > 0
                   AND coalesce(a.rejected_rows, 0) <= q.thr_exact * coalesce(a.landed_rows, 0)) THEN 'blocked'
         WHEN q.batch_id IN (SELECT batch_id FROM failing) THEN 'failed_checks'
         ELSE 'loaded' END AS status
  FROM checked_req q
  LEFT JOIN acc a ON a.batch_id = q.batch_id
  LEFT JOIN contract c ON c.batch_id = q.batch_id
)"""

RUN_FARE_BATCH_SQL = f"""WITH {_OUTCOMES}
SELECT run_id, batch_id, status,
  CASE WHEN status NOT IN ('refused', 'missing_file', 'header_failed') THEN coalesce(landed_rows, 0) END
    AS landed_rows,
  CASE WHEN status NOT IN ('refused', 'missing_file', 'header_failed') THEN coalesce(rejected_rows, 0) END
    AS rejected_rows,
  CASE WHEN status NOT IN ('refused', 'missing_file', 'header_failed') AND coalesce(landed_rows, 0) > 0
       THEN round(rejected_rows / landed_rows, 6) END AS reject_rate,
  CAST(CASE WHEN status = 'loaded' THEN landed_rows - rejected_rows ELSE 0 END AS BIGINT) AS loaded_rows
FROM status"""

PENDING_RERUNS_SQL = f"""WITH {_OUTCOMES},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY requested_at DESC, run_id DESC) AS rk,
         bool_or(status = 'loaded') OVER (PARTITION BY batch_id) AS ever
  FROM status
)
SELECT batch_id, run_id AS last_run_id, status AS last_status, ever AS ever_loaded
FROM ranked WHERE rk = 1 AND status <> 'loaded'"""

_LAST_LOADED = """
chosen AS (
  SELECT batch_id, run_id, fare_tolerance FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY requested_at DESC, run_id DESC) AS rk
    FROM status WHERE status = 'loaded')
  WHERE rk = 1
)"""

# The staging rows use the default tolerance; replay re-flags discrepancies
# with each batch's chosen run tolerance from the 10-place fares.
_FLAG = (
    "abs(CAST(total10 AS DECIMAL(38,10)) - CAST(base10 + tax10 AS DECIMAL(38,10))) "
    "> CAST(ch.fare_tolerance AS DECIMAL(38,10))"
)

REPLAY_FARE_RUNS_SQL = f"""WITH {_OUTCOMES},{_LAST_LOADED.strip()},
fares AS (
  SELECT batch_id, raw_row_num,
    CASE WHEN {num('base_fare_bdt')} THEN try_cast(base_fare_bdt AS DECIMAL(20,10)) END AS base10,
    CASE WHEN {num('tax_surcharge_bdt')} THEN try_cast(tax_surcharge_bdt AS DECIMAL(20,10)) END AS tax10,
    CASE WHEN {num('total_fare_bdt')} THEN try_cast(total_fare_bdt AS DECIMAL(20,10)) END AS total10
  FROM clean
)
SELECT {", ".join("s." + c if c != "has_fare_discrepancy" else f"{_FLAG} AS has_fare_discrepancy" for c in STAGING_COLUMNS)},
       ch.run_id
FROM stg s
JOIN chosen ch ON ch.batch_id = s.batch_id
JOIN fares f ON f.batch_id = s.batch_id AND f.raw_row_num = s.raw_row_num"""
