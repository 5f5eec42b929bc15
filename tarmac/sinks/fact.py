"""Loading the fact table from staging, guarded by a schema-drift check.

The fact table keeps the 25 staging columns in contract order. Before a load
the live table's columns are compared with the contract by name: missing and
extra columns are named, and order is reported only when the names match.
Types are not compared. The load then publishes a complete new version and
switches to it only when its row count equals the staging row count, so a
failed load leaves the previous fact readable.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.schemas import FACT_COLUMNS, MONEY
from tarmac.sinks import publish as pub

FACT_GROUP = "fact"
FACT_TABLE = "fct_flights"


class SchemaDrift(RuntimeError):
    """The live fact table's columns differ from the contract."""


def schema_drift(spark: SparkSession, actual_columns: list[str], expected: list[str] = FACT_COLUMNS) -> DataFrame:
    """One row per column of either side: its status against the contract.

    Status is 'ok', 'missing' (in the contract, not live), 'extra' (live, not
    in the contract) or 'moved' (both have it, at another position). Order is
    only judged when the two sides have the same names.
    """
    same_names = sorted(actual_columns) == sorted(expected)
    rows = []
    for i, c in enumerate(expected):
        if c not in actual_columns:
            rows.append((c, "missing", i + 1, None))
        else:
            j = actual_columns.index(c) + 1
            status = "moved" if same_names and j != i + 1 else "ok"
            rows.append((c, status, i + 1, j))
    for j, c in enumerate(actual_columns):
        if c not in expected:
            rows.append((c, "extra", None, j + 1))
    return spark.createDataFrame(
        rows, "column_name string, status string, expected_position int, actual_position int"
    )


def assert_no_drift(spark: SparkSession, actual_columns: list[str], expected: list[str] = FACT_COLUMNS) -> None:
    """Raise `SchemaDrift` naming every column that `schema_drift` finds at fault."""
    faults = schema_drift(spark, actual_columns, expected).where("status <> 'ok'").collect()
    if faults:
        raise SchemaDrift("the fact table differs from its contract: " + ", ".join(f"{r['column_name']} {r['status']}" for r in faults))


def live_fact_columns(spark: SparkSession, root: str) -> list[str] | None:
    """Columns of the current fact version (without audit columns), or None before the first load."""
    if not pub.current_versions(spark, root, FACT_GROUP):
        return None
    return [c for c in pub.read_published(spark, root, FACT_GROUP, FACT_TABLE).columns if c != "loaded_at"]


def load_fact(spark: SparkSession, root: str, staging: DataFrame, batch_id: str | None = None) -> int:
    """Replace the fact table, or one batch's rows of it, with the staging rows; returns the rows moved.

    The target's schema is checked first; the new version is switched in only
    when it holds exactly as many rows as staging.
    """
    live = live_fact_columns(spark, root)
    if live is not None:
        assert_no_drift(spark, live)
    rows = staging.select(*FACT_COLUMNS)
    expected = rows.count()

    name = pub.part_name(FACT_TABLE, batch_id)

    def same_count(written: dict[str, DataFrame]) -> None:
        moved = written[name].count()
        if moved != expected:
            raise RuntimeError(f"fact load wrote {moved} rows, staging has {expected}")

    pub.publish(spark, root, {name: rows}, group=FACT_GROUP, audit_column="loaded_at", check=same_count)
    return expected


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    """The current fact table in contract order (audit column left out)."""
    return pub.read_published(spark, root, FACT_GROUP, FACT_TABLE).select(*FACT_COLUMNS)


# Columns that follow from others, each from those before it.
DERIVED = {
    "total_fare_computed_bdt": "base_fare_bdt + tax_surcharge_bdt",
    "fare_variance_bdt": "total_fare_reported_bdt - total_fare_computed_bdt",
}


def in_contract_layout(stored: DataFrame) -> DataFrame:
    """A drifted fact table's rows with the contract's columns in order.

    Extra columns go, and missing ones are restored if they follow from others;
    `SchemaDrift` names those that can't be.
    """
    for name, expression in DERIVED.items():
        if name not in stored.columns:
            stored = stored.withColumn(name, F.expr(expression).try_cast(MONEY))
    if lost := [c for c in FACT_COLUMNS if c not in stored.columns]:
        raise SchemaDrift("these columns can't be restored: " + ", ".join(lost))
    return stored.select(*FACT_COLUMNS)


def migrate_tables(spark: SparkSession, root: str, stored: dict[str, str]) -> DataFrame:
    """Bring stored fact tables (name -> path) into one new fact and report how each had drifted.

    The new fact is published whole and only if it holds all their rows; the
    stored tables are only read. Per table: `missing_columns`, `extra_columns`,
    `order_differs` (judged if the names agree), and `migrated_rows` with the
    sums of three fares.
    """
    tables = {name: spark.read.parquet(path) for name, path in stored.items()}
    rows = functools.reduce(DataFrame.unionByName, [in_contract_layout(table).withColumn("table_name", F.lit(name)) for name, table in tables.items()])
    fares = ["base_fare_bdt", "tax_surcharge_bdt", "total_fare_computed_bdt"]
    found = rows.groupBy("table_name").agg(F.count(F.lit(1)).alias("migrated_rows"), *[F.sum(c).alias(c) for c in fares])
    load_fact(spark, root, rows.drop("table_name"))
    drift = []
    for name, table in tables.items():
        missing, extra = [c for c in FACT_COLUMNS if c not in table.columns], [c for c in table.columns if c not in FACT_COLUMNS]
        drift.append((name, missing, extra, not missing and not extra and table.columns != FACT_COLUMNS))
    report = spark.createDataFrame(drift, "table_name string, missing_columns array<string>, extra_columns array<string>, order_differs boolean")
    return report.join(found, "table_name", "left").select(
        *report.columns, F.coalesce("migrated_rows", F.lit(0)).cast("long").alias("migrated_rows"),
        *[F.coalesce(c, F.lit(0)).cast("decimal(22,2)").alias(c) for c in fares],
    )
