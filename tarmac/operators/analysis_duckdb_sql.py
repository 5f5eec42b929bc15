"""DuckDB statements for the analysts' reports, over the same input tables."""

from __future__ import annotations

from tarmac.operators.duckdb_sql import BUILD_STAGING_SQL, REJECT_RATE_GATE_SQL

# Every batch's baseline is looked up on its own: the latest 10 passed batches before it.
BATCH_REJECT_TREND_SQL = f"""
WITH gate AS ({REJECT_RATE_GATE_SQL}),
b AS (
  SELECT g.*, t.landed_at, row_number() OVER (ORDER BY t.landed_at, g.batch_id) AS n
  FROM gate g JOIN (SELECT batch_id, min(ingested_at) AS landed_at FROM fare_landing GROUP BY 1) t USING (batch_id)
),
pairs AS (
  SELECT b.n, p.rejected_rows AS r, p.ingested_rows AS i, row_number() OVER (PARTITION BY b.n ORDER BY p.n DESC) AS back
  FROM b JOIN b p ON p.n < b.n AND p.passed
),
base AS (SELECT n, sum(r)::BIGINT AS r, sum(i)::BIGINT AS i FROM pairs WHERE back <= 10 GROUP BY 1),
c AS (SELECT b.*, base.r, base.i, coalesce(b.rejected_rows * base.i > base.r * b.ingested_rows, false) AS above FROM b LEFT JOIN base USING (n))
SELECT batch_id, landed_at, ingested_rows, rejected_rows, reject_rate, round(r / i, 6) AS baseline_rate, passed,
       n - coalesce((SELECT max(d.n) FROM c d WHERE d.n <= c.n AND NOT d.above), 0) AS batches_above_baseline
FROM c
"""

ROUTE_LEAD_TIME_PROFILE_SQL = f"""
WITH f AS (SELECT *, days_before_departure AS d, total_fare_reported_bdt AS t FROM ({BUILD_STAGING_SQL}))
SELECT source_code, destination_code, count(*) AS bookings,
       quantile_disc(d, 0.25) AS lead_days_p25, quantile_disc(d, 0.5) AS lead_days_p50,
       quantile_disc(d, 0.75) AS lead_days_p75, quantile_disc(d, 0.9) AS lead_days_p90,
       (((2 * sum(t * 100) FILTER (d BETWEEN 0 AND 6) + count(t) FILTER (d BETWEEN 0 AND 6))::HUGEINT // (2 * count(t) FILTER (d BETWEEN 0 AND 6))) * 0.01)::DECIMAL(12, 2) AS avg_fare_0_6,
       (((2 * sum(t * 100) FILTER (d BETWEEN 7 AND 13) + count(t) FILTER (d BETWEEN 7 AND 13))::HUGEINT // (2 * count(t) FILTER (d BETWEEN 7 AND 13))) * 0.01)::DECIMAL(12, 2) AS avg_fare_7_13,
       (((2 * sum(t * 100) FILTER (d BETWEEN 14 AND 29) + count(t) FILTER (d BETWEEN 14 AND 29))::HUGEINT // (2 * count(t) FILTER (d BETWEEN 14 AND 29))) * 0.01)::DECIMAL(12, 2) AS avg_fare_14_29,
       (((2 * sum(t * 100) FILTER (d >= 30) + count(t) FILTER (d >= 30))::HUGEINT // (2 * count(t) FILTER (d >= 30))) * 0.01)::DECIMAL(12, 2) AS avg_fare_30_up
FROM f GROUP BY source_code, destination_code
"""

# Every row meets the market's rows of other airlines, as totals per airline.
AIRLINE_PRICE_INDEX_SQL = f"""
WITH f AS (
  SELECT airline, source_code || '>' || destination_code || '>' || upper(travel_class) || '>' || upper(seasonality) AS market, total_fare_reported_bdt::DOUBLE AS t
  FROM ({BUILD_STAGING_SQL}) WHERE total_fare_reported_bdt IS NOT NULL
),
a AS (SELECT market, airline, count(*) AS n, sum(t) AS s FROM f GROUP BY 1, 2),
r AS (SELECT x.market, x.airline, sum(y.s) / sum(y.n) AS rival_mean FROM a x JOIN a y ON x.market = y.market AND x.airline <> y.airline GROUP BY 1, 2)
SELECT airline, count(*) AS bookings, count(rival_mean) AS compared_bookings,
       100 * sum(t) FILTER (rival_mean IS NOT NULL) / nullif(sum(rival_mean), 0) AS price_index
FROM f LEFT JOIN r USING (market, airline) GROUP BY airline
"""
