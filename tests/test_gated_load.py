"""Gates that stop batches, files taken to the marts, and drifted fact tables, on small tables made up for the tests."""

from __future__ import annotations

import os

import builders as b
import pytest
from pyspark.sql import functions as F

from tarmac.operators import staging
from tarmac.schemas import FACT_COLUMNS
from tarmac.sinks import batches, fact


def good(n, **fields):
    return [{"days_before_departure": str(i), **fields} for i in range(n)]


def batch_ids(rows):
    return sorted({r["batch_id"] for r in rows.select("batch_id").collect()})


def csv_file(folder, batch, text):
    os.makedirs(f"{folder}/batch_id={batch}")
    with open(f"{folder}/batch_id={batch}/part.csv", "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_drifted_tables_come_back_in_contract_layout(spark, scratch_dir):
    rows = staging.build_staging(b.landing(spark, good(6)), b.airports(spark), b.allowed_values(spark))
    swapped = [*FACT_COLUMNS[1::-1], *FACT_COLUMNS[2:]]
    tables = {"same": rows.where("raw_row_num < 3"), "moved": rows.where("raw_row_num = 3").select(*swapped), "empty": rows.where("false")}
    tables["other"] = rows.where("raw_row_num > 3").drop("total_fare_computed_bdt", "fare_variance_bdt").withColumn("note", F.lit("x"))
    paths = {name: f"{scratch_dir}/stored/{name}" for name in tables}
    for name, table in tables.items():
        table.write.parquet(paths[name])
    got = {r["table_name"]: tuple(r)[1:5] for r in fact.migrate_tables(spark, scratch_dir, paths).collect()}
    assert got == {
        "same": ([], [], False, 2), "moved": ([], [], True, 1), "empty": ([], [], False, 0),
        "other": (["total_fare_computed_bdt", "fare_variance_bdt"], ["note"], False, 3),
    }
    order = lambda table: sorted(map(tuple, table.collect()), key=str)
    assert order(fact.read_fact(spark, scratch_dir)) == order(rows)
    rows.drop("airline").write.parquet(f"{scratch_dir}/stored/lost")
    with pytest.raises(fact.SchemaDrift, match="airline"):
        fact.migrate_tables(spark, scratch_dir, {"lost": f"{scratch_dir}/stored/lost"})
    assert fact.read_fact(spark, scratch_dir).count() == 6
