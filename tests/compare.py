"""Row-for-row comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["fare_landing", "fare_extracts", "fare_runs", "airports", "allowed_values"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, str) and v[:1] == "{":
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df, folder: str, sql: str, ordered_by: list[str] | None = None) -> None:
    """The Spark DataFrame and the DuckDB statement give the same multiset of rows.

    Columns are compared by name, in the Spark result's order.
    """
    cols, rows = duckdb_rows(folder, sql)
    spark_cols = df.columns
    assert sorted(spark_cols) == sorted(cols), (spark_cols, cols)
    idx = [cols.index(c) for c in spark_cols]
    expected = normalized([tuple(r[i] for i in idx) for r in rows])
    got = normalized([tuple(r) for r in df.collect()])
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
