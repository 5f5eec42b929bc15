"""Tables whose rows are replaced batch by batch.

A load writes only the rows of its own batches, and beside them a small list of
the batches that it covers. Of each batch, readers see the rows of the latest
load that covered it. So a load moves no other batch's rows, a batch can become
empty, and a repeated load doubles nothing. All tables of a load become current
together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sinks import publish as pub

COVERED = "covered_batches"


def replace_batches(spark: SparkSession, root: str, group: str, tables: dict[str, DataFrame], batches: DataFrame, log: dict[str, DataFrame] | None = None) -> None:
    """Replace the rows of `batches` (by `batch_id`) in every table of the group.

    Rows of `log` tables are added to what they hold, together with the load.
    """
    load = pub.new_version()
    covered = batches.select("batch_id").distinct()
    rows = {name: df.withColumn("load_id", F.lit(load)) for name, df in {**tables, f"{group}_{COVERED}": covered}.items()}
    pub.publish(spark, root, {f"{name}/load={load}": df for name, df in {**rows, **(log or {})}.items()}, group=group)


def read_batches(spark: SparkSession, root: str, group: str, name: str) -> DataFrame:
    """The current rows of a table: for each batch those of its latest load.

    The list of batches is small and sent to the rows, which stay where they are.
    """
    latest = pub.read_published(spark, root, group, f"{group}_{COVERED}").groupBy("batch_id").agg(F.max("load_id").alias("load_id"))
    return pub.read_published(spark, root, group, name).join(F.broadcast(latest), ["batch_id", "load_id"], "left_semi").drop("load_id")
