"""Results per batch, kept exact while a batch's records stream in.

Fare records arrive as a stream, but most results are properties of a whole
batch (duplicate occurrence numbers, reject rates, staged rows), and a batch's
records may span micro-batches and arrive out of row order. `BatchUpsert` is a
`foreachBatch` sink that makes those results exact:

1. Each micro-batch's rows are published as the part of the arrivals table that
   belongs to its epoch.
2. The batches that it touched are rebuilt from all their rows with the ordinary
   batch operators, and replace what was loaded for them before. Of earlier
   epochs only those are read that hold rows of these batches.

An epoch that Spark replays after a restart replaces its own part and loads the
same rows again, so nothing counts twice. Every micro-batch adds a folder to each
table; triggers of minutes rather than seconds keep their number small.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.sinks import batches, publish

BUCKETS = 64
ARRIVED = "arrived"
RESULTS = "results"

# rebuild(all rows of the touched batches, the buckets they are in) -> outputs
Rebuild = Callable[[DataFrame, list[int]], dict[str, DataFrame]]


def bucket_of(key: str, buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def by_bucket(df: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """The rows with their batch's `_bucket`, gathered so that a reader of a few buckets skips most row groups."""
    return df.withColumn("_bucket", bucket_of("batch_id", buckets)).hint("rebalance", F.col("_bucket")).sortWithinPartitions("_bucket")


class BatchUpsert:
    """A `foreachBatch` function that stores input and replaces the results of the batches it touches."""

    def __init__(self, spark: SparkSession, root: str, rebuild: Rebuild, schema: StructType, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rebuild = rebuild
        self.schema = schema
        self.buckets = buckets

    def __call__(self, micro: DataFrame, epoch: int) -> None:
        written = publish.publish(self.spark, self.root, {f"{ARRIVED}/epoch={epoch}": by_bucket(micro, self.buckets)}, group=ARRIVED)
        new = self.spark.read.parquet(*written.values())
        # One row per batch is small enough to send to every task; the arrivals then stay where they are.
        touched = F.broadcast(new.select("batch_id").distinct())
        buckets = [r["_bucket"] for r in new.select("_bucket").distinct().collect()]
        stored = self.spark.read.parquet(*self._epochs_with(touched, buckets)).where(F.col("_bucket").isin(buckets))
        records = stored.join(touched, "batch_id", "left_semi").select(self.schema.names)
        batches.replace_batches(self.spark, self.root, RESULTS, self.rebuild(records, buckets), touched)

    def _epochs_with(self, touched: DataFrame, buckets: list[int]) -> list[str]:
        """The folders of the epochs in which rows of the touched batches arrived."""
        epoch = F.regexp_extract("_metadata.file_path", r"/epoch=(\d+)/v=[^/]*/[^/]*$", 1)
        arrived = publish.read_published(self.spark, self.root, ARRIVED, ARRIVED).where(F.col("_bucket").isin(buckets)).select("batch_id", epoch.alias("epoch"))
        found = arrived.join(touched, "batch_id", "left_semi").select("epoch").distinct().collect()
        folders = publish.current_versions(self.spark, self.root, ARRIVED)
        return [folders[f"{ARRIVED}/epoch={r['epoch']}"] for r in found]

    def current(self, name: str) -> DataFrame:
        """The rows of each batch's latest rebuild."""
        return batches.read_batches(self.spark, self.root, RESULTS, name)
