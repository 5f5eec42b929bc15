"""Gapless 1-based numbering of rows inside groups, safe for very large groups.

`row_number()` over a window partitioned by the group puts a whole group in one
task. When one group may hold a large share of all rows, that task is the job.
Here the ordering value is cut into fixed-width buckets: rows are numbered
within (group, bucket), and each bucket adds the row count of the group's
earlier buckets. The counts table has one row per (group, bucket), so it is
small next to the rows, and no task ever holds more than one bucket of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_within(
    rows: DataFrame,
    group_cols: list[str],
    order_col: str,
    out_col: str,
    bucket_width: int,
) -> DataFrame:
    """Add `out_col` = 1, 2, ... within each group in `order_col` order.

    `order_col` must be a non-negative integer that is unique within a group;
    group columns must not be NULL. `bucket_width` bounds the rows one task
    numbers for a group (for dense ordering values).
    """
    bucket = "_bucket"
    keyed = rows.withColumn(bucket, F.floor(F.col(order_col) / F.lit(bucket_width)))
    counts = keyed.groupBy(*group_cols, bucket).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group_cols).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, bucket, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*group_cols, bucket).orderBy(order_col)
    return (
        keyed.join(offsets, [*group_cols, bucket])
        .withColumn(out_col, (F.row_number().over(within) + F.col("_before")).cast("long"))
        .drop(bucket, "_before")
    )
