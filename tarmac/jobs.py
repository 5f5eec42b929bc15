"""Ready-to-run jobs over a folder of fare tables.

Each job takes a `SparkSession` and the folder holding the input Parquet
tables (`fare_landing`, `fare_extracts`, `fare_runs`, `airports`,
`allowed_values`) and returns a lazy DataFrame with the job's result. Nothing
runs until the caller acts on it, except where a job must decide something
first (seed validation, publishing), which is said in its docstring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import settings
from tarmac.operators import (
    analysis, connections, fare_levels, fare_model, gates, lookup_matching, marts, resends, rules, staging, value_patterns,
)
from tarmac.plans import end_to_end, gated_load, replay, runs
from tarmac.sinks import fact as fact_sink
from tarmac.sinks import publish as pub
from tarmac.sources import extracts, seeds
from tarmac.sources.tables import FareTables


def _tables(spark: SparkSession, folder: str) -> FareTables:
    return FareTables.read(spark, folder)


def _rejects(t: FareTables) -> DataFrame:
    return rules.quarantine(t.landing, t.airports, t.allowed_values)


def _fact(t: FareTables) -> DataFrame:
    return staging.build_staging(t.landing, t.airports, t.allowed_values)


def _published(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Publish a table whole in a new workspace and read it back."""
    root = pub.new_run_dir(spark, name)
    pub.publish(spark, root, {name: rows}, group=name)
    return pub.read_published(spark, root, name, name)


# ------------------------------------------------------------------ rules


def rule_missing_required(spark: SparkSession, folder: str) -> DataFrame:
    """Reject records of the missing required rule over every landed batch."""
    t = _tables(spark, folder)
    return rules.apply_rule(t.landing, rules.missing_required_rule(), t.airports, t.allowed_values)


def rule_non_numeric_fare(spark: SparkSession, folder: str) -> DataFrame:
    """Reject records of the non numeric fare rule over every landed batch."""
    t = _tables(spark, folder)
    return rules.apply_rule(t.landing, rules.non_numeric_fare_rule(), t.airports, t.allowed_values)


def rule_negative_fare(spark: SparkSession, folder: str) -> DataFrame:
    """Reject records of the negative fare rule over every landed batch."""
    t = _tables(spark, folder)
    return rules.apply_rule(t.landing, rules.negative_fare_rule(), t.airports, t.allowed_values)


def rule_unparseable_date(spark: SparkSession, folder: str) -> DataFrame:
    """Reject records of the unparseable date rule over every landed batch."""
    t = _tables(spark, folder)
    return rules.apply_rule(t.landing, rules.unparseable_date_rule(), t.airports, t.allowed_values)


def rule_arrival_before_departure(spark: SparkSession, folder: str) -> DataFrame:
    """Reject records of the arrival before departure rule over every landed batch."""
    t = _tables(spark, folder)
    return rules.apply_rule(t.landing, rules.arrival_before_departure_rule(), t.airports, t.allowed_values)


def rule_self_route(spark: SparkSession, folder: str) -> DataFrame:
    """Reject records of the self route rule over every landed batch."""
    t = _tables(spark, folder)
    return rules.apply_rule(t.landing, rules.self_route_rule(), t.airports, t.allowed_values)


def rule_unknown_category(spark: SparkSession, folder: str) -> DataFrame:
    """Reject records of the unknown category rule over every landed batch."""
    t = _tables(spark, folder)
    return rules.apply_rule(t.landing, rules.unknown_category_rule(), t.airports, t.allowed_values)


def rule_negative_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Reject records of the negative lead time rule over every landed batch."""
    t = _tables(spark, folder)
    return rules.apply_rule(t.landing, rules.negative_lead_time_rule(), t.airports, t.allowed_values)


def rule_unknown_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Reject records of the unknown airport rule over every landed batch."""
    t = _tables(spark, folder)
    return rules.apply_rule(t.landing, rules.unknown_airport_rule(), t.airports, t.allowed_values)


def rule_non_numeric_measure(spark: SparkSession, folder: str) -> DataFrame:
    """Reject records of the non numeric measure rule over every landed batch."""
    t = _tables(spark, folder)
    return rules.apply_rule(t.landing, rules.non_numeric_measure_rule(), t.airports, t.allowed_values)


def rule_implausible_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Reject records of the implausible duration rule over every landed batch."""
    t = _tables(spark, folder)
    return rules.apply_rule(t.landing, rules.implausible_duration_rule(settings.MAX_DURATION_HRS), t.airports, t.allowed_values)


def rule_duplicate_row(spark: SparkSession, folder: str) -> DataFrame:
    """Every later copy of a record within its batch, with its occurrence number."""
    return rules.duplicate_rejects(_tables(spark, folder).landing)


def quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Store the reject records of every landed batch, one per record and rule broken, and return them."""
    t = _tables(spark, folder)
    return replay.store_rejects(spark, pub.new_run_dir(spark, "quarantine"), t.landing, t.airports, t.allowed_values)


def reject_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Reject records per reason code, largest first."""
    return gates.reject_breakdown(_rejects(_tables(spark, folder)))


def reject_breakdown_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Reject records per batch and reason code."""
    return gates.reject_breakdown_by_batch(_rejects(_tables(spark, folder)))


def reject_rate_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Each batch's reject rate and its pass/fail decision at the default threshold.

    Stores all rejects and stages only the batches that pass (runs the writes when called).
    """
    t = _tables(spark, folder)
    return gated_load.stage_passing(spark, pub.new_run_dir(spark, "reject_rate_gate"), t.landing, t.airports, t.allowed_values)


def batch_row_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: landed, rejected, reject records and clean rows."""
    t = _tables(spark, folder)
    return gates.batch_row_accounting(t.landing, _rejects(t))


# ------------------------------------------------------------------ staging


def exclude_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Landed records with no reject record, values exactly as landed."""
    t = _tables(spark, folder)
    return staging.clean_records(t.landing, t.airports, t.allowed_values)


def _clean_select(spark: SparkSession, folder: str, exprs: dict) -> DataFrame:
    t = _tables(spark, folder)
    clean = staging.with_parsed_fares(staging.clean_records(t.landing, t.airports, t.allowed_values))
    return clean.select("batch_id", "raw_row_num", *[e.alias(n) for n, e in exprs.items()])


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed record's ten text columns trimmed, airport codes upper-cased."""
    landing = _tables(spark, folder).landing
    return landing.select("batch_id", "raw_row_num", *[e.alias(n) for n, e in staging.normalized_text().items()])


def cast_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Typed times, duration and lead days of the clean records."""
    return _clean_select(spark, folder, staging.cast_measures())


def round_money(spark: SparkSession, folder: str) -> DataFrame:
    """Base, tax and total of the clean records, rounded to cents."""
    return _clean_select(spark, folder, staging.round_money())


def fare_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Computed total and variance of the clean records, from rounded parts."""
    return _clean_select(spark, folder, staging.fare_reconciliation())


def fare_discrepancy(spark: SparkSession, folder: str) -> DataFrame:
    """Discrepancy flag and percent gap of the clean records at the default tolerance."""
    return _clean_select(spark, folder, staging.fare_discrepancy(settings.FARE_TOLERANCE))


def peak_season_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed season label and peak flag of the clean records."""
    return _clean_select(spark, folder, staging.peak_season(settings.REGULAR_SEASON_LABEL))


def stopover_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed stopover label and stop count of the clean records."""
    t = _tables(spark, folder)
    clean = staging.clean_records(t.landing, t.airports, t.allowed_values)
    return staging.with_stopover_count(clean, t.allowed_values).select(
        "batch_id", "raw_row_num", staging.ascii_trim("stopovers").alias("stopovers"),
        F.col("stopover_count"),
    )


def build_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Write the staging table, 25 typed columns for every clean landed record, and return it."""
    return _published(spark, "stg_flights", _fact(_tables(spark, folder)))


def fare_discrepancy_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Staged records flagged as fare discrepancies."""
    return _fact(_tables(spark, folder)).where(F.col("has_fare_discrepancy")).select(
        "batch_id", "raw_row_num", "airline", "base_fare_bdt", "tax_surcharge_bdt",
        "total_fare_reported_bdt", "fare_variance_bdt", "fare_variance_pct",
    )


def column_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 typed-column checks of every batch with staged rows.

    Writes staging and loads only the batches that pass into the fact (runs the writes when called).
    """
    staged = _published(spark, "stg_flights", _fact(_tables(spark, folder)))
    return gated_load.load_passing(spark, pub.new_run_dir(spark, "column_checks"), staged)


def batch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per fact batch: rows, and rows whose computed total is not base plus tax."""
    return gates.batch_audit(_fact(_tables(spark, folder)))


# ------------------------------------------------------------------ marts


def kpi_fare_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the fare summary per airline over all staged records and return it."""
    return _published(spark, "kpi_fare_by_airline", marts.kpi_fare_by_airline(_fact(_tables(spark, folder))))


def kpi_seasonal_variation(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings, mean fare and premium over the regular season, per season label."""
    return marts.kpi_seasonal_variation(_fact(_tables(spark, folder)))


def kpi_bookings_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings, share, routes served and fare sum per airline."""
    return marts.kpi_bookings_by_airline(_fact(_tables(spark, folder)))


def kpi_popular_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Every directed route ranked by bookings."""
    return marts.kpi_popular_routes(_fact(_tables(spark, folder)))


def top_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The published top 8 routes."""
    return marts.top_routes(marts.kpi_popular_routes(_fact(_tables(spark, folder))), settings.TOP_ROUTES_N)


def approx_kpi_bookings_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings per airline with an estimated count of routes served."""
    return marts.approx_kpi_bookings_by_airline(_fact(_tables(spark, folder)))


def approx_kpi_popular_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Route ranking with an estimated count of airlines per route."""
    return marts.approx_kpi_popular_routes(_fact(_tables(spark, folder)))


def kpi_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """The six fact and mart population checks against the rows staged; raises if one fails.

    Staging is written, loaded into the fact and counted on its own, so a fact
    that lost rows on the way is found. Runs the writes when called.
    """
    t = _tables(spark, folder)
    root = pub.new_run_dir(spark, "kpi_reconciliation")
    pub.publish(spark, root, {"stg_flights": staging.build_staging(t.landing, t.airports, t.allowed_values)}, group="staging")
    staged = pub.read_published(spark, root, "staging", "stg_flights")
    fact_sink.load_fact(spark, root, staged)
    return end_to_end.publish_marts(spark, root, fact_sink.read_fact(spark, root), staged.count())


# ------------------------------------------------------------------ extracts


def header_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Header check of every CSV extract: passed, failure and the names at fault."""
    return extracts.header_contract(_tables(spark, folder).extracts)


def csv_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the extracts whose header passes, as 17 verbatim text columns."""
    return extracts.csv_landing(_tables(spark, folder).extracts)


def row_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Gapless record numbers of every extract, tied to their source lines."""
    return extracts.row_lineage(_tables(spark, folder).extracts)


def land_fare_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the landing table from the extracts with a valid header, list the others, and return the table."""
    return replay.land_extracts(spark, pub.new_run_dir(spark, "landing"), _tables(spark, folder).extracts)


def quarantine_new_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve rules over the records landed from the CSV extracts."""
    t = _tables(spark, folder)
    return rules.quarantine(extracts.csv_landing(t.extracts), t.airports, t.allowed_values)


# ------------------------------------------------------------------ runs


def validate_run_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Each run request's resolved tolerance and threshold, and what stops it, if anything."""
    t = _tables(spark, folder)
    return runs.validate_run_requests(t.runs, t.landing, t.extracts).select(
        "run_id", "batch_id", "fare_tolerance", "reject_rate_threshold", "problem"
    )


def run_fare_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every run request and return each run's outcome, judged as if it were the only run.

    Rejects are stored per batch, loaded batches replace their fact rows and the
    marts are rebuilt and reconciled. Runs these writes when called.
    """
    root = pub.new_run_dir(spark, "run_fare_batch")
    replay.apply_runs(spark, root, _tables(spark, folder))
    return replay.run_log(spark, root).select("run_id", "batch_id", "status", "landed_rows", "rejected_rows", "reject_rate", "loaded_rows")


def replay_fare_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every run request in order and return the fact table (runs the writes when called)."""
    root = pub.new_run_dir(spark, "replay_fare_runs")
    replay.apply_runs(spark, root, _tables(spark, folder))
    return replay.current_fact(spark, root)


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every run request and return what the fact held after each (runs the writes when called)."""
    t = _tables(spark, folder)
    root = pub.new_run_dir(spark, "load_history")
    records, rejects = replay.apply_runs(spark, root, t)
    return replay.load_history(replay.run_log(spark, root), records, rejects, t.allowed_values)


def pending_reruns(spark: SparkSession, folder: str) -> DataFrame:
    """Batches whose latest run request did not load (lands the extracts first)."""
    t = _tables(spark, folder)
    records, rejects = replay.landed_and_judged(spark, pub.new_run_dir(spark, "pending_reruns"), t)
    return runs.pending_reruns(t.runs, t.landing, t.extracts, t.airports, t.allowed_values, records, rejects)


# ------------------------------------------------------------------ seeds


def _published_lookup(spark: SparkSession, folder: str, name: str) -> DataFrame:
    t = _tables(spark, folder)
    root = pub.new_run_dir(spark, "lookups")
    seeds.publish_lookups(spark, root, t.airports, t.allowed_values)
    return pub.read_published(spark, root, "lookups", name)


def seed_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and publish both lookups together and return the airports (raises if either seed is empty or repeats a key)."""
    return _published_lookup(spark, folder, "ref_airports")


def seed_allowed_values(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and publish both lookups together and return the category domains (raises if either seed is empty or repeats a key)."""
    return _published_lookup(spark, folder, "ref_allowed_values")


# ------------------------------------------------------------------ publishing


def fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staging rows into a fact table under the workspace and return the loaded fact.

    Runs the load (a write) when called; the returned DataFrame reads the
    published version.
    """
    t = _tables(spark, folder)
    root = pub.new_run_dir(spark, "fact_load")
    fact_sink.load_fact(spark, root, _published(spark, "stg_flights", _fact(t)))
    return fact_sink.read_fact(spark, root)


def full_refresh_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the staging table twice (a rerun) and return the published contents.

    The rerun replaces the first version instead of adding to it, so the
    result holds each staged record once. Staging is derived once and published
    again from the first version. Runs the writes when called.
    """
    t = _tables(spark, folder)
    root = pub.new_run_dir(spark, "full_refresh_publish")
    staged = _fact(t)
    for _ in range(2):
        pub.publish(spark, root, {"stg_flights": staged}, group="staging", audit_column="loaded_at")
        staged = pub.read_published(spark, root, "staging", "stg_flights").drop("loaded_at")
    return staged


def build_kpi_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Build, reconcile and publish the four marts over the replayed fact; returns the checks.

    Runs the writes when called; raises if a reconciliation check fails.
    """
    root = pub.new_run_dir(spark, "build_kpi_marts")
    replay.apply_runs(spark, root, _tables(spark, folder))
    return replay.rebuild_marts(spark, root)


ANALYST_QUERY = """
SELECT f.airline,
       f.bookings,
       b.share_pct,
       f.avg_total_fare_bdt,
       f.discrepancy_row_count,
       round(100 * f.discrepancy_row_count / f.bookings, 2) AS discrepancy_pct,
       b.routes_served
FROM kpi_fare_by_airline f
JOIN kpi_bookings_by_airline b USING (airline)
ORDER BY f.bookings DESC, f.airline
"""


def adhoc_sql_over_marts(spark: SparkSession, folder: str, query: str = ANALYST_QUERY) -> DataFrame:
    """Publish the fact and marts, register them as views and run an analyst's SQL over them.

    The views are `stg_flights`, `fct_flights`, `rejects_flight_prices` and the four marts;
    the default query ranks airlines by bookings with their discrepancy share.
    """
    t = _tables(spark, folder)
    root = pub.new_run_dir(spark, "adhoc")
    fact = staging.build_staging(t.landing, t.airports, t.allowed_values)
    pub.publish(
        spark,
        root,
        {"stg_flights": fact, "rejects_flight_prices": rules.quarantine(t.landing, t.airports, t.allowed_values)},
        group="staging",
    )
    staged = pub.read_published(spark, root, "staging", "stg_flights")
    fact_sink.load_fact(spark, root, staged)
    end_to_end.publish_marts(spark, root, fact_sink.read_fact(spark, root), staged.count())
    pub.register_views(spark, root, "staging")
    pub.register_views(spark, root, fact_sink.FACT_GROUP)
    pub.register_views(spark, root, end_to_end.MART_GROUP)
    return spark.sql(query)


def discrepancy_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per airline and departure month: bookings, flagged discrepancies and their mean percent gap."""
    return marts.discrepancy_trend(_fact(_tables(spark, folder)))


# ------------------------------------------------------------------ reports


def batch_reject_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each batch's reject rate against a rolling baseline of the batches that passed before it."""
    t = _tables(spark, folder)
    return analysis.batch_reject_trend(t.landing, _rejects(t))


def lookup_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Unknown airport codes and labels, and how many records adding each would release."""
    t = _tables(spark, folder)
    return analysis.lookup_gaps(t.landing, t.airports, t.allowed_values)


def route_lead_time_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per directed route: when bookings are made and what fares cost by lead time."""
    return analysis.route_lead_time_profile(_fact(_tables(spark, folder)))


def airline_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Each airline's fares in percent of its rivals' in the same markets."""
    return analysis.airline_price_index(_fact(_tables(spark, folder)))


def lookup_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest known code or label for every unknown one."""
    t = _tables(spark, folder)
    return lookup_matching.lookup_suggestions(analysis.lookup_gaps(t.landing, t.airports, t.allowed_values), t.airports, t.allowed_values)


def near_duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records that repeat an earlier one of their batch except for one or two values (writes when called)."""
    hashed = resends.hashed_records(_tables(spark, folder).landing)
    return resends.near_duplicate_records(hashed, _published(spark, "record_fingerprints", resends.fingerprints(hashed)))


def reject_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Combinations of values that are far more common among rejected records (writes when called)."""
    t = _tables(spark, folder)
    return value_patterns.reject_patterns(_published(spark, "combination_counts", value_patterns.combination_counts(t.landing, _rejects(t))))


def name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """For every pair of text columns, how often equal left values come with different right values."""
    return value_patterns.name_conflicts(_tables(spark, folder).landing)


def fare_quantile_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily fare sketches and answer months and the whole period from them (writes when called)."""
    sketches = _published(spark, "daily_fare_sketches", fare_levels.daily_fare_sketches(_fact(_tables(spark, folder))))
    return fare_levels.fares_by_period(sketches)


def fare_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings and fares at every level of airline, route, class and season."""
    return fare_levels.fare_cube(_fact(_tables(spark, folder)))


def fare_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """The day on which each route and class most clearly moved to a new fare level."""
    return fare_levels.fare_level_shifts(_fact(_tables(spark, folder)))


def fare_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Clean records whose fare is far from their route's and class's median."""
    return fare_levels.fare_outliers(_published(spark, "stg_flights", _fact(_tables(spark, folder))))


def connecting_flights(spark: SparkSession, folder: str) -> DataFrame:
    """The cheapest one-stop connection per route and departure date."""
    return connections.connecting_flights(_published(spark, "stg_flights", _fact(_tables(spark, folder))))


def cheapest_connections(spark: SparkSession, folder: str) -> DataFrame:
    """The lowest fare between any two airports with at most two changes."""
    return connections.cheapest_connections(_published(spark, "stg_flights", _fact(_tables(spark, folder))))


def predict_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted fares of every fifth record, learned from the others (trains when called)."""
    fact = _published(spark, "stg_flights", _fact(_tables(spark, folder)))
    held_out = F.col("raw_row_num") % 5 == 0
    return fare_model.predict_fares(fact.where(~held_out), fact.where(held_out)).select(
        "batch_id", "raw_row_num", "total_fare_reported_bdt", "predicted_fare_bdt"
    )
