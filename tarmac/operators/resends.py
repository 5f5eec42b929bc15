"""Records that repeat an earlier record of their batch except for one or two values.

Two records that differ in at most two columns agree in all the others. So each
distinct record gets one fingerprint for every choice of one or two columns to
leave out, and near duplicates are records that share a fingerprint. Grouping by
fingerprint finds them all without listing a single pair, so many records that
are all alike cost no more than others.

Only records that could have a partner get fingerprints: the columns form three
groups, and two differences leave at least one group whole. A record that shares
no whole group with another one is dropped before. That search moves one number
per record and group; the hashes of all columns follow only once, to the records
that are left.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.schemas import RECORD_COLUMNS, ROW_KEY

GROUPS = 3
BUCKET = ["batch_id", "left_out", "print_a", "print_b"]


def _value_hashes() -> Column:
    """One hash per column, telling NULL from an empty text."""
    return F.array(*[F.xxhash64(F.lit(i), F.col(c).isNull(), F.col(c)) for i, c in enumerate(RECORD_COLUMNS)])


def _second_hashes(hashes: str) -> Column:
    """A further hash of each column, made from the first, so that combinations of columns get 128 bits."""
    return F.transform(hashes, lambda h: F.xxhash64(F.lit(1000), h))


def _xor(values: list[Column]) -> Column:
    return reduce(lambda a, b: a.bitwiseXOR(b), values)


def _whole(hashes: str) -> Column:
    return _xor([F.col(hashes)[i] for i in range(len(RECORD_COLUMNS))])


def _choices(group: int) -> list[tuple[int, int]]:
    """The choices of one column (named twice) or two to leave out for which `group` is the first whole group."""
    first_whole = lambda pair: min(set(range(GROUPS)) - {i % GROUPS for i in pair})
    return [p for p in combinations_with_replacement(range(len(RECORD_COLUMNS)), 2) if first_whole(p) == group]


def hashed_records(landing: DataFrame) -> DataFrame:
    """Every record's key, the hashes of its values, and two hashes of the whole record."""
    hashes = landing.select(*ROW_KEY, _value_hashes().alias("a")).withColumn("b", _second_hashes("a"))
    return hashes.select(*ROW_KEY, "a", _whole("a").alias("text_a"), _whole("b").alias("text_b"))


def sharing_a_group(hashed: DataFrame) -> DataFrame:
    """(batch_id, raw_row_num, group_no) of the records that share a whole group of columns with a different record."""
    group_hash = lambda g: F.xxhash64("batch_id", F.lit(g), *[F.col("a")[i] for i in range(g, len(RECORD_COLUMNS), GROUPS)])
    parts = F.array(*[F.struct(F.lit(g).alias("group_no"), group_hash(g).alias("group_hash")) for g in range(GROUPS)])
    grouped = hashed.select(*ROW_KEY, "text_a", F.inline(parts))
    shared = grouped.groupBy("group_hash").agg(F.min("text_a").alias("lowest"), F.max("text_a").alias("highest")).where("lowest <> highest")
    return grouped.join(shared, "group_hash", "left_semi").select(*ROW_KEY, "group_no")


def fingerprints(hashed: DataFrame) -> DataFrame:
    """For each distinct record that may have a near duplicate, a fingerprint per choice of columns left out."""
    grouped = hashed.join(sharing_a_group(hashed), ROW_KEY).groupBy("batch_id", "text_a", "text_b", "group_no").agg(
        F.min("raw_row_num").alias("first_row"), F.any_value("a").alias("a")
    ).withColumn("b", _second_hashes("a"))
    choices = F.array(*[F.array(*[F.array(F.lit(i), F.lit(j)) for i, j in _choices(g)]) for g in range(GROUPS)])
    rest = lambda text, hashes: F.when(
        F.col("left_out")[0] == F.col("left_out")[1], F.col(text).bitwiseXOR(F.col(hashes)[F.col("left_out")[0]])
    ).otherwise(_xor([F.col(text), F.col(hashes)[F.col("left_out")[0]], F.col(hashes)[F.col("left_out")[1]]]))
    return grouped.withColumn("left_out", F.explode(choices[F.col("group_no")])).select(
        "batch_id", "text_a", "text_b", "first_row", "left_out", rest("text_a", "a").alias("print_a"), rest("text_b", "b").alias("print_b")
    )


def near_duplicate_records(hashed: DataFrame, prints: DataFrame) -> DataFrame:
    """Each record with an earlier near duplicate, the nearest and earliest such record, and the columns that differ.

    `prints` are the `fingerprints` of the same records; it is read several
    times, so pass a written table. Equal records aren't near duplicates of each
    other, but each is judged against the rest. Values are compared as raw text.
    """
    text = ["batch_id", "text_a", "text_b"]
    lowest = prints.groupBy(*BUCKET).agg(F.min("first_row").alias("lowest"), F.count(F.lit(1)).alias("texts")).where("texts > 1")
    others = prints.join(lowest, BUCKET).where("first_row > lowest")
    # The earliest partner is the bucket's first record; for that one itself it is the second.
    seconds = others.groupBy(*BUCKET, "lowest").agg(F.min("first_row").alias("partner"))
    first_texts = prints.join(seconds.withColumnRenamed("lowest", "first_row"), [*BUCKET, "first_row"])
    partners = others.withColumnRenamed("lowest", "partner").select(*text, "left_out", "partner").unionByName(
        first_texts.select(*text, "left_out", "partner")
    )
    found = F.struct("partner", "left_out")
    one_column = F.col("left_out")[0] == F.col("left_out")[1]
    nearest = partners.groupBy(*text).agg(F.min(F.when(one_column, found)).alias("one"), F.min(F.when(~one_column, found)).alias("two"))
    # With no earlier partner at one difference, the earliest one at two columns differs in both.
    earlier = lambda c: F.when(F.col(f"{c}.partner") < F.col("raw_row_num"), F.col(c))
    judged = hashed.select(*ROW_KEY, "text_a", "text_b").join(nearest, text).withColumn("best", F.coalesce(earlier("one"), earlier("two")))
    names = F.array(*[F.lit(c) for c in RECORD_COLUMNS])
    return judged.where("best is not null").select(
        *ROW_KEY,
        F.col("best.partner").alias("original_row_num"),
        F.transform(F.array_distinct("best.left_out"), lambda i: names[i]).alias("differing_columns"),
    )
