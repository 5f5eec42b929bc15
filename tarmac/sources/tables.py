"""Reading the input tables of a fare workload from a folder of Parquet files.

Each table is one `<name>.parquet` under the folder. Only the columns a query
uses are read: Spark prunes the scan to them and pushes filters into it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

LANDING = "fare_landing"
EXTRACTS = "fare_extracts"
RUNS = "fare_runs"
AIRPORTS = "airports"
ALLOWED_VALUES = "allowed_values"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class FareTables:
    """The five input tables of a fare workload."""

    landing: DataFrame
    extracts: DataFrame
    runs: DataFrame
    airports: DataFrame
    allowed_values: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "FareTables":
        return cls(
            landing=read_table(spark, folder, LANDING),
            extracts=read_table(spark, folder, EXTRACTS),
            runs=read_table(spark, folder, RUNS),
            airports=read_table(spark, folder, AIRPORTS),
            allowed_values=read_table(spark, folder, ALLOWED_VALUES),
        )
