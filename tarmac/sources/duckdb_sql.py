"""DuckDB statements for the extract-side results, over `fare_extracts`.

The same results as `tarmac.sources.extracts`, restated in a second engine
for tests: fields are pulled out with a regular expression over ',' + line,
records are numbered with a plain row_number per file.
"""

from __future__ import annotations

from tarmac.schemas import HEADER_TO_COLUMN, RECORD_COLUMNS, REQUIRED_HEADERS


def _fields(line: str) -> str:
    raw = f"""regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*"|[^,]*)', 1)"""
    return (
        f"list_transform({raw}, lambda f: CASE WHEN regexp_full_match(f, '\".*\"') "
        "THEN replace(f[2:length(f) - 1], '\"\"', '\"') ELSE f END)"
    )


_KNOWN = ", ".join(f"'{h}'" for h in HEADER_TO_COLUMN)
_REQUIRED = ", ".join(f"'{h}'" for h in REQUIRED_HEADERS)

HEADERS_CTE = f"""
hdr AS (SELECT batch_id, {_fields('line')} AS header FROM fare_extracts WHERE line_no = 1),
chk AS (
  SELECT batch_id, header,
         list_filter([{_REQUIRED}], lambda r: NOT list_contains(header, r)) AS missing,
         list_filter(header, lambda h: NOT list_contains([{_KNOWN}], h)) AS unknown
  FROM hdr
),
contract AS (
  SELECT batch_id, header,
         len(missing) = 0 AND len(unknown) = 0 AS passed,
         CASE WHEN len(missing) > 0 THEN 'missing_required' WHEN len(unknown) > 0 THEN 'unknown_column' END AS failure,
         CASE WHEN len(missing) > 0 THEN missing WHEN len(unknown) > 0 THEN unknown ELSE CAST([] AS VARCHAR[]) END
           AS names
  FROM chk
)"""

HEADER_CONTRACT_SQL = f"WITH {HEADERS_CTE}\nSELECT batch_id, passed, failure, names FROM contract"

RECORDS_CTE = """
recs AS (
  SELECT batch_id, line_no, line,
         row_number() OVER (PARTITION BY batch_id ORDER BY line_no) AS raw_row_num
  FROM fare_extracts WHERE line_no > 1 AND length(line) > 0
)"""

ROW_LINEAGE_SQL = f"WITH {RECORDS_CTE}\nSELECT batch_id, CAST(raw_row_num AS BIGINT) AS raw_row_num, line_no FROM recs"


def _value(name: str) -> str:
    pos = f"list_position(c.header, '{name}')"
    return f"CASE WHEN {pos} IS NOT NULL THEN {_fields('r.line')}[{pos}] END"


LANDING_CTE = f"""{HEADERS_CTE},{RECORDS_CTE},
landed AS (
  SELECT r.batch_id, CAST(r.raw_row_num AS BIGINT) AS raw_row_num,
         {", ".join(f"{_value(h)} AS {c}" for h, c in HEADER_TO_COLUMN.items())}
  FROM recs r JOIN contract c ON c.batch_id = r.batch_id AND c.passed
)"""

CSV_LANDING_SQL = f"WITH {LANDING_CTE}\nSELECT batch_id, raw_row_num, {', '.join(RECORD_COLUMNS)} FROM landed"


def _over_landed(statement_ctes: str) -> str:
    return statement_ctes.replace("FROM fare_landing", "FROM landed")


def quarantine_new_extracts_sql() -> str:
    """Reject records of the twelve rules over the records landed from extracts."""
    from tarmac.operators.duckdb_sql import REJECTS_CTE

    return f"WITH {LANDING_CTE},{_over_landed(REJECTS_CTE)}\nSELECT * FROM rejects"


QUARANTINE_NEW_EXTRACTS_SQL = quarantine_new_extracts_sql()


# The lookups as loaded: trimmed (ASCII spaces), codes upper-cased, 0/1 flags
# as booleans, a blank stop count as NULL.
SEED_AIRPORTS_SQL = """
SELECT upper(trim(airport_code, ' ')) AS airport_code, trim(airport_name, ' ') AS airport_name,
       CASE trim(is_origin, ' ') WHEN '1' THEN true WHEN '0' THEN false END AS is_origin,
       CASE trim(is_destination, ' ') WHEN '1' THEN true WHEN '0' THEN false END AS is_destination
FROM airports"""

SEED_ALLOWED_VALUES_SQL = r"""
SELECT trim(field_name, ' ') AS field_name, trim(allowed_value, ' ') AS allowed_value,
       CASE WHEN coalesce(regexp_full_match(nullif(trim(numeric_equivalent, ' '), ''), '[+-]?[0-9]+(\.[0-9]+)?'), false)
                 AND try_cast(nullif(trim(numeric_equivalent, ' '), '') AS DECIMAL(38,10))
                     = floor(try_cast(nullif(trim(numeric_equivalent, ' '), '') AS DECIMAL(38,10)))
            THEN try_cast(try_cast(nullif(trim(numeric_equivalent, ' '), '') AS DECIMAL(38,10)) AS SMALLINT) END
         AS numeric_equivalent
FROM allowed_values"""
