"""Exact duplicate detection within a batch, robust to huge groups of copies.

Two records are copies when they are in the same batch and all 17 raw values
are equal (case and padding count, NULL equals NULL, NULL differs from '').
The first copy in `raw_row_num` order is kept; the n-th (n >= 2) is flagged.

Plan, in three steps:

1. Hash every record once, deal the narrow (batch, row, copy key) tuples out
   evenly and count copies per (batch, copy key) with a hash aggregate. The
   partial aggregate runs before the groups are shuffled, so even a group
   holding a third of all rows leaves each task as a single row.
2. Join the tuples back to the groups with two or more copies, which also
   gives each its group's first row number (adaptive execution broadcasts the
   groups when their measured size allows, and splits a skewed partition
   otherwise).
3. Number the later copies within their group in row order with the bucketed
   numbering of `tarmac.operators.numbering`, so no task holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac import settings
from tarmac.operators.numbering import number_within
from tarmac.schemas import RECORD_COLUMNS

_GROUP = "_copy_group"


def copy_key() -> Column:
    """One non-null key of 32 bytes per set of identical records.

    The SHA-256 digest of the 17 raw values as a JSON array, in which NULL
    stays apart from ''. Only the digest moves between machines, not the values.
    """
    digest = F.unhex(F.sha2(F.to_json(F.array(*[F.col(c) for c in RECORD_COLUMNS])), 256))
    # A digest is never NULL. Spark can't tell, and would hash every record twice to make sure.
    return F.coalesce(digest, F.lit(b""))


def later_copies(landing: DataFrame) -> DataFrame:
    """(batch_id, _first_row, raw_row_num) of every record that repeats an earlier one.

    Within a batch a group of copies is identified by its first row number, so
    after the grouping only narrow (batch, first row, row) tuples move. This
    is all that excluding duplicates needs; occurrence numbers are extra.
    """
    # Counting and joining share this exchange, so records are read and hashed once. It deals
    # by row, not by copy group, and its filter is what the join would else add on one side only.
    numbered = landing.where(F.col("batch_id").isNotNull() & F.col("raw_row_num").isNotNull())
    keyed = numbered.select("batch_id", "raw_row_num", copy_key().alias(_GROUP)).repartition("batch_id", "raw_row_num")
    groups = (
        keyed.groupBy("batch_id", _GROUP)
        .agg(F.count(F.lit(1)).alias("_copies"), F.min("raw_row_num").alias("_first_row"))
        .where(F.col("_copies") > 1)
        .select("batch_id", _GROUP, "_first_row")
    )
    return (
        keyed.join(groups, ["batch_id", _GROUP])
        .where(F.col("raw_row_num") != F.col("_first_row"))
        .select("batch_id", "_first_row", "raw_row_num")
    )


def duplicate_occurrences(landing: DataFrame, bucket_rows: int = settings.NUMBERING_BUCKET_ROWS) -> DataFrame:
    """(batch_id, raw_row_num, occurrence) for every record that repeats an earlier one.

    `occurrence` is 2 for the second copy, 3 for the third, and so on.
    """
    later = later_copies(landing)
    numbered = number_within(later, ["batch_id", "_first_row"], "raw_row_num", "_later", bucket_rows)
    return numbered.select("batch_id", "raw_row_num", (F.col("_later") + F.lit(1)).alias("occurrence"))
