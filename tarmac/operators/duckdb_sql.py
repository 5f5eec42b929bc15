"""The same results written as plain DuckDB SQL over the input tables.

These statements restate what each operator returns in a second engine, with
a deliberately naive plan (row_number over whole groups, EXISTS subqueries,
integer arithmetic for exact rounding). Tests run them next to the Spark
operators and compare results row for row.

Each constant is one SELECT over the tables `fare_landing`, `airports`,
`allowed_values` (and, in `tarmac.sources.duckdb_sql`, `fare_extracts` and
`fare_runs`), registered under those names.
"""

from __future__ import annotations

from tarmac.schemas import RECORD_COLUMNS, STAGING_COLUMNS

COLS = ", ".join(RECORD_COLUMNS)


def num(c: str) -> str:
    return rf"coalesce(regexp_full_match({c}, '[+-]?[0-9]+(\.[0-9]+)?'), false)"


def blank(c: str) -> str:
    return f"coalesce(trim({c}, ' ') = '', true)"


def dec(c: str, t: str = "decimal(38,10)") -> str:
    return f"(CASE WHEN {num(c)} THEN try_cast({c} AS {t}) END)"


def ts(c: str) -> str:
    guard = f"coalesce(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}'), false)"
    return f"(CASE WHEN {guard} THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END)"


def rdiv(a: str, b: str) -> str:
    """Integer a / b (b > 0) rounded half away from zero."""
    return f"(sign({a}) * ((2 * abs({a}) + ({b})) // (2 * ({b}))))"


def scaled(q: str, places: int, precision: int) -> str:
    """An integer count of 10^-places units as decimal(precision, places); NULL if it does not fit."""
    unit = "0." + "0" * (places - 1) + "1"
    return f"try_cast(CAST({q} AS DECIMAL(38,0)) * CAST({unit} AS DECIMAL({places + 1},{places})) AS DECIMAL({precision},{places}))"


LOOKUPS = """
codes AS (
  SELECT DISTINCT upper(trim(airport_code, ' ')) AS code FROM airports
  WHERE NOT coalesce(trim(airport_code, ' ') = '', true)
),
dom AS (
  SELECT trim(field_name, ' ') AS field, upper(trim(allowed_value, ' ')) AS key,
         min(try_cast(nullif(trim(numeric_equivalent, ' '), '') AS DECIMAL(38,10))) AS num
  FROM allowed_values
  WHERE NOT coalesce(trim(allowed_value, ' ') = '', true)
  GROUP BY 1, 2
)"""


def _in_dom(field: str, c: str) -> str:
    return f"coalesce(upper(trim({c}, ' ')) IN (SELECT key FROM dom WHERE field = '{field}'), false)"


def _known(c: str) -> str:
    return f"coalesce(upper(trim({c}, ' ')) IN (SELECT code FROM codes), false)"


FLAGGED = f"""
flagged AS (
  SELECT batch_id, raw_row_num, {COLS},
    {_in_dom('travel_class', 'travel_class')} AS class_ok,
    {_in_dom('stopovers', 'stopovers')} AS stop_ok,
    {_in_dom('seasonality', 'seasonality')} AS season_ok,
    {_known('source_code')} AS src_ok,
    {_known('destination_code')} AS dst_ok
  FROM fare_landing
)"""


def _json(pairs: list[tuple[str, str]]) -> str:
    return "json_object(" + ", ".join(f"'{k}', {c}" for k, c in pairs) + ")"


FARES = [("base", "base_fare_bdt"), ("tax", "tax_surcharge_bdt"), ("total", "total_fare_bdt")]


def _parts(items: list[tuple[str, str]]) -> str:
    """concat_ws(',', CASE WHEN cond THEN text END, ...) skipping NULL parts."""
    return "concat_ws(','" + "".join(f", CASE WHEN {cond} THEN {text} END" for cond, text in items) + ")"


# (name, code, fires, detail, payload)
ROW_RULES = [
    (
        "rule_missing_required",
        "MISSING_REQUIRED",
        "(" + " OR ".join(blank(c) for c in RECORD_COLUMNS) + ")",
        _parts([(blank(c), f"'{c}'") for c in RECORD_COLUMNS]),
        _json([("airline", "airline"), ("source", "source_code"), ("destination", "destination_code")] + FARES),
    ),
    (
        "rule_non_numeric_fare",
        "NON_NUMERIC_FARE",
        "NOT (" + " AND ".join(num(c) for _, c in FARES) + ")",
        _parts([(f"NOT {num(c)}", f"'{c}'") for _, c in FARES]),
        _json(FARES),
    ),
    (
        "rule_negative_fare",
        "NEGATIVE_FARE",
        "(" + " AND ".join(num(c) for _, c in FARES) + ") AND ("
        + " OR ".join(f"coalesce({dec(c)} < 0, false)" for _, c in FARES) + ")",
        "'base=' || base_fare_bdt || ' tax=' || tax_surcharge_bdt || ' total=' || total_fare_bdt",
        _json(FARES),
    ),
    (
        "rule_unparseable_date",
        "UNPARSEABLE_DATE",
        f"({ts('departure_datetime')} IS NULL OR {ts('arrival_datetime')} IS NULL)",
        "'departure=' || coalesce(departure_datetime, '<null>') || ' arrival=' || coalesce(arrival_datetime, '<null>')",
        _json([("departure", "departure_datetime"), ("arrival", "arrival_datetime")]),
    ),
    (
        "rule_arrival_before_departure",
        "ARRIVAL_BEFORE_DEPARTURE",
        f"coalesce({ts('arrival_datetime')} <= {ts('departure_datetime')}, false)",
        "departure_datetime || ' -> ' || arrival_datetime",
        _json([("departure", "departure_datetime"), ("arrival", "arrival_datetime")]),
    ),
    (
        "rule_self_route",
        "SELF_ROUTE",
        f"NOT {blank('source_code')} AND coalesce(upper(trim(source_code, ' ')) = upper(trim(destination_code, ' ')), false)",
        "source_code || ' -> ' || destination_code",
        _json([("source", "source_code"), ("destination", "destination_code")]),
    ),
    (
        "rule_unknown_category",
        "UNKNOWN_CATEGORY",
        "NOT (class_ok AND stop_ok AND season_ok)",
        _parts(
            [
                ("NOT class_ok", "'class=' || travel_class"),
                ("NOT stop_ok", "'stopovers=' || stopovers"),
                ("NOT season_ok", "'seasonality=' || seasonality"),
            ]
        ),
        _json([("class", "travel_class"), ("stopovers", "stopovers"), ("seasonality", "seasonality")]),
    ),
    (
        "rule_negative_lead_time",
        "NEGATIVE_LEAD_TIME",
        f"coalesce({dec('days_before_departure')} < 0, false)",
        "'days_before_departure=' || days_before_departure",
        _json([("days_before_departure", "days_before_departure")]),
    ),
    (
        "rule_unknown_airport",
        "UNKNOWN_AIRPORT",
        f"NOT {blank('source_code')} AND NOT {blank('destination_code')} AND NOT (src_ok AND dst_ok)",
        _parts([("NOT src_ok", "'source=' || source_code"), ("NOT dst_ok", "'destination=' || destination_code")]),
        _json([("source", "source_code"), ("destination", "destination_code")]),
    ),
    (
        "rule_non_numeric_measure",
        "NON_NUMERIC_MEASURE",
        f"NOT ({num('duration_hrs')} AND {num('days_before_departure')})",
        _parts(
            [
                (f"NOT {num('duration_hrs')}", "'duration_hrs=' || duration_hrs"),
                (f"NOT {num('days_before_departure')}", "'days_before_departure=' || days_before_departure"),
            ]
        ),
        _json([("duration_hrs", "duration_hrs"), ("days_before_departure", "days_before_departure")]),
    ),
    (
        "rule_implausible_duration",
        "IMPLAUSIBLE_DURATION",
        f"coalesce({dec('duration_hrs')} <= 0 OR {dec('duration_hrs')} > 48, false)",
        "'duration_hrs=' || duration_hrs || ' (expected > 0 and <= 48.0)'",
        _json([("duration_hrs", "duration_hrs")]),
    ),
]


def _rule_select(code: str, fires: str, detail: str, payload: str) -> str:
    return (
        f"SELECT batch_id, raw_row_num, '{code}' AS reason_code, {detail} AS reason_detail, "
        f"CAST({payload} AS VARCHAR) AS payload FROM flagged WHERE {fires}"
    )


DUPLICATE_SELECT = f"""
SELECT batch_id, raw_row_num, 'DUPLICATE_ROW' AS reason_code,
       'occurrence #' || n || ' of an identical row' AS reason_detail, CAST(NULL AS VARCHAR) AS payload
FROM (SELECT batch_id, raw_row_num,
             row_number() OVER (PARTITION BY batch_id, {COLS} ORDER BY raw_row_num) AS n
      FROM fare_landing)
WHERE n > 1"""

RULE_SQL = {
    name: f"WITH {LOOKUPS},{FLAGGED}\n{_rule_select(code, fires, detail, payload)}"
    for name, code, fires, detail, payload in ROW_RULES
}
RULE_SQL["rule_duplicate_row"] = DUPLICATE_SELECT

# Every reject record of the twelve rules, as a CTE named `rejects`.
REJECTS_CTE = (
    f"{LOOKUPS},{FLAGGED},\nrejects AS (\n"
    + "\nUNION ALL\n".join(_rule_select(code, f, d, p) for _, code, f, d, p in ROW_RULES)
    + f"\nUNION ALL\n{DUPLICATE_SELECT}\n)"
)

QUARANTINE_SQL = f"WITH {REJECTS_CTE}\nSELECT * FROM rejects"

CLEAN_CTE = f"""{REJECTS_CTE},
clean AS (
  SELECT l.batch_id, l.raw_row_num, {", ".join("l." + c for c in RECORD_COLUMNS)}
  FROM fare_landing l
  WHERE NOT EXISTS (SELECT 1 FROM rejects r WHERE r.batch_id = l.batch_id AND r.raw_row_num = l.raw_row_num)
)"""

CLEAN_RECORDS_SQL = f"WITH {CLEAN_CTE}\nSELECT * FROM clean"


def _cents(c: str) -> str:
    return f"try_cast(round({dec(c, 'decimal(20,10)')}, 2) AS DECIMAL(12,2))"


def _units10(c: str) -> str:
    return f"CAST({dec(c, 'decimal(20,10)')} * 10000000000 AS HUGEINT)"


_B10, _X10, _T10 = _units10("base_fare_bdt"), _units10("tax_surcharge_bdt"), _units10("total_fare_bdt")
_S10 = f"({_B10} + {_X10})"
_PCT = (
    f"CASE WHEN {_S10} > 0 THEN {scaled(rdiv(f'(100000 * ({_T10} - {_S10}))', _S10), 3, 7)} "
    f"ELSE CAST(0 AS DECIMAL(7,3)) END"
)
_LEAD = dec("days_before_departure")

STAGING_EXPRS = {
    "batch_id": "batch_id",
    "raw_row_num": "raw_row_num",
    "airline": "trim(airline, ' ')",
    "source_code": "upper(trim(source_code, ' '))",
    "source_name": "trim(source_name, ' ')",
    "destination_code": "upper(trim(destination_code, ' '))",
    "destination_name": "trim(destination_name, ' ')",
    "departure_at": ts("departure_datetime"),
    "arrival_at": ts("arrival_datetime"),
    "duration_hrs": f"try_cast(round({dec('duration_hrs', 'decimal(20,10)')}, 4) AS DECIMAL(8,4))",
    "stopovers": "trim(stopovers, ' ')",
    "stopover_count": (
        "(SELECT CASE WHEN num = floor(num) THEN try_cast(num AS SMALLINT) END FROM dom "
        "WHERE field = 'stopovers' AND key = upper(trim(clean.stopovers, ' ')))"
    ),
    "aircraft_type": "trim(aircraft_type, ' ')",
    "travel_class": "trim(travel_class, ' ')",
    "booking_source": "trim(booking_source, ' ')",
    "base_fare_bdt": _cents("base_fare_bdt"),
    "tax_surcharge_bdt": _cents("tax_surcharge_bdt"),
    "total_fare_reported_bdt": _cents("total_fare_bdt"),
    "total_fare_computed_bdt": f"try_cast({_cents('base_fare_bdt')} + {_cents('tax_surcharge_bdt')} AS DECIMAL(12,2))",
    "fare_variance_bdt": (
        f"try_cast({_cents('total_fare_bdt')} - ({_cents('base_fare_bdt')} + {_cents('tax_surcharge_bdt')}) "
        "AS DECIMAL(12,2))"
    ),
    "has_fare_discrepancy": f"abs({_T10} - {_S10}) > 100000000",
    "fare_variance_pct": _PCT,
    "seasonality": "trim(seasonality, ' ')",
    "is_peak_season": "NOT coalesce(upper(trim(seasonality, ' ')) = 'REGULAR', false)",
    "days_before_departure": f"CASE WHEN {_LEAD} = floor({_LEAD}) THEN try_cast({_LEAD} AS SMALLINT) END",
}

STAGING_CTE = f"""{CLEAN_CTE},
stg AS (
  SELECT {", ".join(f"{STAGING_EXPRS[c]} AS {c}" for c in STAGING_COLUMNS)}
  FROM clean
)"""


def _from_staging(select: str) -> str:
    return f"WITH {STAGING_CTE}\n{select}"


def _from_clean(cols: list[str]) -> str:
    return f"WITH {STAGING_CTE}\nSELECT batch_id, raw_row_num, {', '.join(cols)} FROM stg"


BUILD_STAGING_SQL = _from_staging("SELECT * FROM stg")

NORMALIZE_TEXT_SQL = (
    "SELECT batch_id, raw_row_num, "
    + ", ".join(
        f"{STAGING_EXPRS[c]} AS {c}"
        for c in [
            "airline", "source_code", "source_name", "destination_code", "destination_name",
            "stopovers", "aircraft_type", "travel_class", "booking_source", "seasonality",
        ]
    )
    + " FROM fare_landing"
)

CAST_MEASURES_SQL = _from_clean(["departure_at", "arrival_at", "duration_hrs", "days_before_departure"])
STOPOVER_LOOKUP_SQL = _from_clean(["stopovers", "stopover_count"])
ROUND_MONEY_SQL = _from_clean(["base_fare_bdt", "tax_surcharge_bdt", "total_fare_reported_bdt"])
FARE_RECONCILIATION_SQL = _from_clean(["total_fare_computed_bdt", "fare_variance_bdt"])
FARE_DISCREPANCY_SQL = _from_clean(["has_fare_discrepancy", "fare_variance_pct"])
PEAK_SEASON_FLAG_SQL = _from_clean(["seasonality", "is_peak_season"])
FARE_DISCREPANCY_ROWS_SQL = _from_staging(
    "SELECT batch_id, raw_row_num, airline, base_fare_bdt, tax_surcharge_bdt, total_fare_reported_bdt, "
    "fare_variance_bdt, fare_variance_pct FROM stg WHERE has_fare_discrepancy"
)

REJECT_BREAKDOWN_SQL = (
    f"WITH {REJECTS_CTE}\nSELECT reason_code, CAST(count(*) AS BIGINT) AS reject_records "
    "FROM rejects GROUP BY 1 ORDER BY 2 DESC"
)
REJECT_BREAKDOWN_BY_BATCH_SQL = (
    f"WITH {REJECTS_CTE}\nSELECT batch_id, reason_code, CAST(count(*) AS BIGINT) AS reject_records "
    "FROM rejects GROUP BY 1, 2"
)

_ACCOUNTING = f"""WITH {REJECTS_CTE},
acc AS (
  SELECT l.batch_id, CAST(count(*) AS BIGINT) AS landed_rows,
         CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM rejects r
              WHERE r.batch_id = l.batch_id AND r.raw_row_num = l.raw_row_num)) AS BIGINT) AS rejected_rows
  FROM fare_landing l GROUP BY 1
),
recs AS (SELECT batch_id, CAST(count(*) AS BIGINT) AS reject_records FROM rejects GROUP BY 1)
"""

BATCH_ROW_ACCOUNTING_SQL = (
    _ACCOUNTING
    + "SELECT a.batch_id, landed_rows, rejected_rows, CAST(coalesce(reject_records, 0) AS BIGINT) AS reject_records, "
    "landed_rows - rejected_rows AS clean_rows FROM acc a LEFT JOIN recs USING (batch_id)"
)

REJECT_RATE_GATE_SQL = (
    _ACCOUNTING
    + "SELECT batch_id, landed_rows AS ingested_rows, rejected_rows, "
    "round(rejected_rows / landed_rows, 6) AS reject_rate, "
    "rejected_rows * 100 <= landed_rows * 5 AS passed FROM acc"
)

_CHECK_BOUNDS = [
    ("min_base_fare_bdt", "min(base_fare_bdt)", ">= 0"),
    ("min_tax_surcharge_bdt", "min(tax_surcharge_bdt)", ">= 0"),
    ("min_days_before_departure", "min(days_before_departure)", ">= 0"),
    ("min_stopover_count", "min(stopover_count)", ">= 0"),
    ("min_total_fare_reported_bdt", "min(total_fare_reported_bdt)", "> 0"),
    ("min_duration_hrs", "min(duration_hrs)", "> 0"),
    ("max_stopover_count", "max(stopover_count)", "<= 2"),
] + [(f"null_{c}", f"count(*) FILTER (WHERE {c} IS NULL)", "= 0") for c in STAGING_COLUMNS]

COLUMN_CHECKS_SQL = _from_staging(
    "\nUNION ALL\n".join(
        f"SELECT batch_id, '{name}' AS check_name, CAST({agg} AS DOUBLE) AS observed, "
        f"coalesce(CAST({agg} AS DOUBLE) {cmp}, false) AS passed FROM stg GROUP BY batch_id"
        for name, agg, cmp in _CHECK_BOUNDS
    )
)

BATCH_AUDIT_SQL = _from_staging(
    "SELECT batch_id, CAST(count(*) AS BIGINT) AS fact_rows, "
    "CAST(count(*) FILTER (WHERE total_fare_computed_bdt IS DISTINCT FROM base_fare_bdt + tax_surcharge_bdt) "
    "AS BIGINT) AS inconsistent_rows FROM stg GROUP BY 1"
)


def _cents_col(c: str) -> str:
    return f"CAST({c} * 100 AS HUGEINT)"


def _mean(c: str) -> str:
    return scaled(rdiv(f"sum({_cents_col(c)})", "count(*)"), 2, 12)


KPI_FARE_BY_AIRLINE_SQL = _from_staging(
    f"""SELECT airline, CAST(count(*) AS BIGINT) AS bookings,
  {_mean('total_fare_reported_bdt')} AS avg_total_fare_bdt,
  min(total_fare_reported_bdt) AS min_total_fare_bdt, max(total_fare_reported_bdt) AS max_total_fare_bdt,
  {_mean('base_fare_bdt')} AS avg_base_fare_bdt, {_mean('tax_surcharge_bdt')} AS avg_tax_bdt,
  CAST(count(*) FILTER (WHERE has_fare_discrepancy) AS BIGINT) AS discrepancy_row_count
FROM stg GROUP BY airline"""
)

def _with_staging(ctes: str, select: str) -> str:
    """A statement over the staging rows with extra CTEs after `stg`."""
    return f"WITH {STAGING_CTE},\n{ctes}\n{select}"


KPI_SEASONAL_VARIATION_SQL = _with_staging(
    f"""g AS (
  SELECT seasonality, bool_or(is_peak_season) AS is_peak_season, CAST(count(*) AS BIGINT) AS bookings,
         sum({_cents_col('total_fare_reported_bdt')}) AS s_c
  FROM stg GROUP BY 1
), base AS (
  SELECT sum({_cents_col('total_fare_reported_bdt')}) AS bs, count(*) AS bn FROM stg WHERE NOT is_peak_season
)""",
    f"""SELECT seasonality, is_peak_season, bookings, {scaled(rdiv('s_c', 'bookings'), 2, 12)} AS avg_total_fare_bdt,
  CASE WHEN bn > 0 AND bs > 0
       THEN {scaled(rdiv('(100000 * (s_c * bn - bs * bookings))', '(bookings * bs)'), 3, 8)}
       ELSE CAST(0 AS DECIMAL(8,3)) END AS vs_regular_pct
FROM g CROSS JOIN base""",
)

KPI_BOOKINGS_BY_AIRLINE_SQL = _with_staging(
    """g AS (
  SELECT airline, CAST(count(*) AS BIGINT) AS bookings,
         CAST(count(DISTINCT (source_code, destination_code)) AS INTEGER) AS routes_served,
         CAST(sum(total_fare_reported_bdt) AS DECIMAL(18,2)) AS total_fare_bdt
  FROM stg GROUP BY 1
), t AS (SELECT sum(bookings) AS total FROM g)""",
    f"""SELECT airline, bookings,
  coalesce(CASE WHEN total > 0 THEN {scaled(rdiv('(100000 * bookings)', 'total'), 3, 8)} END,
           CAST(0 AS DECIMAL(8,3))) AS share_pct,
  routes_served, total_fare_bdt
FROM g CROSS JOIN t""",
)

_ROUTES_CTE = f"""g AS (
  SELECT source_code, destination_code, min(source_name) AS source_name,
         min(destination_name) AS destination_name, CAST(count(*) AS BIGINT) AS bookings,
         {_mean('total_fare_reported_bdt')} AS avg_total_fare_bdt,
         CAST(count(DISTINCT airline) AS INTEGER) AS airlines_serving
  FROM stg GROUP BY 1, 2
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY bookings DESC, source_code,
                                 destination_code) AS INTEGER) AS rank_position,
         source_code, source_name, destination_code, destination_name, bookings, avg_total_fare_bdt,
         airlines_serving
  FROM g
)"""

KPI_POPULAR_ROUTES_SQL = _with_staging(_ROUTES_CTE, "SELECT * FROM ranked")
TOP_ROUTES_SQL = _with_staging(_ROUTES_CTE, "SELECT * FROM ranked WHERE rank_position <= 8")

KPI_RECONCILIATION_SQL = _with_staging(
    """fare AS (SELECT airline FROM stg GROUP BY airline),
seas AS (SELECT seasonality FROM stg GROUP BY seasonality),
book AS (SELECT airline, count(*) AS bookings FROM stg GROUP BY airline),
rts AS (SELECT source_code, destination_code FROM stg GROUP BY 1, 2),
n AS (SELECT CAST(count(*) AS BIGINT) AS fact_rows FROM stg)""",
    """SELECT 'fact_rows' AS check_name, fact_rows AS observed, fact_rows AS expected, fact_rows > 0 AS passed FROM n
UNION ALL SELECT 'kpi_fare_by_airline_rows', (SELECT count(*) FROM fare), NULL, (SELECT count(*) FROM fare) > 0
UNION ALL SELECT 'kpi_seasonal_variation_rows', (SELECT count(*) FROM seas), NULL, (SELECT count(*) FROM seas) > 0
UNION ALL SELECT 'kpi_bookings_by_airline_rows', (SELECT count(*) FROM book), NULL, (SELECT count(*) FROM book) > 0
UNION ALL SELECT 'kpi_popular_routes_rows', (SELECT count(*) FROM rts), NULL, (SELECT count(*) FROM rts) > 0
UNION ALL SELECT 'bookings_sum', CAST((SELECT coalesce(sum(bookings), 0) FROM book) AS BIGINT), fact_rows,
  (SELECT coalesce(sum(bookings), 0) FROM book) = fact_rows FROM n""",
)

DISCREPANCY_TREND_SQL = _with_staging(
    """g AS (
  SELECT airline, strftime(departure_at, '%Y-%m') AS departure_month, CAST(count(*) AS BIGINT) AS bookings,
         CAST(count(*) FILTER (WHERE has_fare_discrepancy) AS BIGINT) AS flagged_rows,
         sum(CAST(fare_variance_pct * 1000 AS HUGEINT)) FILTER (WHERE has_fare_discrepancy) AS pct_units,
         count(fare_variance_pct) FILTER (WHERE has_fare_discrepancy) AS pct_rows
  FROM stg GROUP BY 1, 2
)""",
    f"""SELECT airline, departure_month, bookings, flagged_rows,
  CASE WHEN pct_rows > 0 THEN {scaled(rdiv('pct_units', 'pct_rows'), 3, 8)} END AS avg_flagged_variance_pct
FROM g""",
)
