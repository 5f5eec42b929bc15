"""Helpers that the text operators share: tables in the shared folder, Arrow loops."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

GROUP_LENGTH = 4_000_000


@functools.cache
def _local_folder(application: str) -> str:
    return tempfile.mkdtemp(prefix="tarmac-llm-")


def shared_folder(spark: SparkSession) -> str:
    """The folder that all machines share, from `spark.checkpoint.dir`.

    Where the setting is missing, a local session gets a temporary folder; a
    cluster gets an error, since its machines could not read each other's files.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that every machine of the cluster can read")
    return _local_folder(spark.sparkContext.applicationId)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to a new table in the shared folder and read it back.

    This cuts the lineage: a lost executor costs the tasks that it ran, not the
    steps before them, and later steps can read the rows more than once.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_rows(df: DataFrame, schema: str | StructType, new_function: Callable[[], Callable[..., tuple]]) -> DataFrame:
    """Apply a function to every row and return a row of `schema` for each.

    `new_function` runs once per task and returns the function that gets the
    values of a row in column order. Rows travel in Arrow batches and are
    handled one at a time, so memory holds one batch and one row's work.
    """

    def new_group_function():
        function = new_function()
        return lambda rows: [function(*row) for row in rows]

    return map_row_groups(df, schema, new_group_function)


def map_row_groups(df: DataFrame, schema: str | StructType, new_function: Callable[[], Callable[[list[tuple]], list[tuple]]]) -> DataFrame:
    """Like `map_rows` for a function that takes a list of rows and returns as many.

    A group ends once the first column's texts exceed `GROUP_LENGTH` together.
    """
    arrow = _arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = new_function()
        for batch in batches:
            group, length = [], 0
            for row in zip(*batch.columns):
                group.append(tuple(value.as_py() for value in row))
                length += len(group[-1][0]) if isinstance(group[-1][0], (str, bytes)) else GROUP_LENGTH // 100
                if length > GROUP_LENGTH:
                    yield _batch(function(group), arrow)
                    group, length = [], 0
            yield _batch(function(group), arrow)

    return df.mapInArrow(run, schema)


def _batch(rows: list[tuple], arrow: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in arrow]
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)


def _arrow_schema(schema: str | StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)
