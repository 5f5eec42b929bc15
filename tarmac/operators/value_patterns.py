"""What values of text columns have in common: patterns among rejects, and names that conflict.

Both reports count combinations of values once, with partial aggregation, and
work on those counts from then on.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.staging import TEXT_COLUMNS, normalized_text
from tarmac.schemas import ROW_KEY

ATTRIBUTES = ["airline", "booking_source", "source_code", "destination_code", "travel_class"]
ANY = "*"


def combination_counts(landing: DataFrame, rejects: DataFrame) -> DataFrame:
    """Records and rejected records of every combination of the five attributes, NULL counting as empty text."""
    rejected = rejects.select(*ROW_KEY).distinct().withColumn("_rejected", F.lit(True))
    text = normalized_text()
    values = landing.join(rejected, ROW_KEY, "left").select(*[F.coalesce(text[a], F.lit("")).alias(a) for a in ATTRIBUTES], "_rejected")
    return values.groupBy(*ATTRIBUTES).agg(F.count(F.lit(1)).alias("records"), F.count("_rejected").alias("rejected_records"))


def reject_patterns(counts: DataFrame, min_share: str = "0.01", min_lift: str = "2") -> DataFrame:
    """Combinations of values that are far more common among rejected records than among all.

    `counts` are `combination_counts`; pass a written table, it is read several
    times. A pattern fixes one to five attributes and shows `*` for the others.
    It is listed if it holds `min_share` of the rejected records, if its reject
    rate is `min_lift` times the overall rate, and if no pattern with fewer fixed
    attributes has the same rate or a higher one. Two totals are fetched first.

    A value that is rarer among rejects than `min_share` can't be part of a
    pattern. Such values are merged before patterns are counted, which leaves at
    most 1 / `min_share` values per attribute however many the table has.
    """
    total = counts.agg(F.sum("records").alias("records"), F.sum("rejected_records").alias("rejected")).first()
    records, rejected = total["records"] or 0, total["rejected"] or 0
    needed = max(1, math.ceil(Decimal(min_share) * rejected))

    merged = counts
    for a in ATTRIBUTES:
        common = counts.groupBy(a).agg(F.sum("rejected_records").alias("_n")).where(F.col("_n") >= needed).select(a, F.lit(True).alias(f"_{a}"))
        merged = merged.join(common, a, "left").withColumn(a, F.when(F.col(f"_{a}"), F.col(a))).drop(f"_{a}")
    sums = [F.sum(c).alias(c) for c in ("records", "rejected_records")]
    open_bits = {a: 1 << (len(ATTRIBUTES) - 1 - i) for i, a in enumerate(ATTRIBUTES)}
    is_open = lambda a, mask="open": F.col(mask).bitwiseAND(F.lit(open_bits[a])) != 0
    cube = merged.groupBy(*ATTRIBUTES).agg(*sums).cube(*ATTRIBUTES).agg(*sums, F.grouping_id().cast("int").alias("open"))
    patterns = cube.where(F.col("rejected_records") >= needed).where(F.col("open") < 2 ** len(ATTRIBUTES) - 1)
    for a in ATTRIBUTES:
        patterns = patterns.where(is_open(a) | F.col(a).isNotNull())
    patterns = patterns.withColumns({a: F.when(is_open(a), F.lit(ANY)).otherwise(F.col(a)) for a in ATTRIBUTES})

    # Each pattern with all those that fix only some of its values.
    whole = lambda c: F.col(c).cast("decimal(18,0)")
    key = ["open", *ATTRIBUTES]
    wider = patterns.withColumn("wider", F.explode(F.sequence(F.lit(1), F.lit(2 ** len(ATTRIBUTES) - 2)))).where(
        (F.col("wider").bitwiseAND(F.col("open")) == F.col("open")) & (F.col("wider") != F.col("open"))
    )
    wider = wider.select(
        F.struct(*key).alias("pattern"), whole("records").alias("own"), whole("rejected_records").alias("own_rejected"),
        F.col("wider").alias("open"), *[F.when(is_open(a, "wider"), F.lit(ANY)).otherwise(F.col(a)).alias(a) for a in ATTRIBUTES],
    )
    explained = wider.join(patterns, key).where(whole("rejected_records") * F.col("own") >= F.col("own_rejected") * whole("records"))
    own = patterns.withColumn("pattern", F.struct(*key)).join(explained.select("pattern").distinct(), "pattern", "left_anti")
    overall = F.lit(rejected / records if records else 0.0)
    lifted = F.col("rejected_records").cast("decimal(38,0)") * F.lit(records) >= (
        F.col("records").cast("decimal(18,0)") * F.lit(rejected).cast("decimal(18,0)") * F.lit(Decimal(min_lift))
    )
    return own.where(lifted).select(
        *ATTRIBUTES, "records", "rejected_records", (F.col("rejected_records") / F.col("records") / overall).alias("lift")
    )


def name_conflicts(landing: DataFrame) -> DataFrame:
    """For every ordered pair of text columns, how far the left value settles the right one.

    `conflicting_records` is the fewest records to take away until each left
    value has one right value. Records with an empty or NULL value on either side
    don't count for that pair. Each pair of columns is counted once and read in
    both directions.
    """
    count = len(TEXT_COLUMNS)
    values = landing.select(*[e.alias(c) for c, e in normalized_text().items()])
    pair = lambda i, j: F.struct(
        F.lit(i).alias("i"), F.lit(j).alias("j"), F.col(TEXT_COLUMNS[i]).alias("left"), F.col(TEXT_COLUMNS[j]).alias("right")
    )
    pairs = values.select(F.inline(F.array(*[pair(i, j) for i in range(count) for j in range(i + 1, count)])))
    met = pairs.where("left <> '' and right <> ''").groupBy("i", "j", "left", "right").agg(F.count(F.lit(1)).alias("n"))
    reading = lambda i, j, value: F.struct(F.col(i).alias("i"), F.col(j).alias("j"), F.col(value).alias("value"), F.col("n"))
    both = met.select(F.inline(F.array(reading("i", "j", "left"), reading("j", "i", "right"))))
    by_value = both.groupBy("i", "j", "value").agg(F.sum("n").alias("n"), F.max("n").alias("most"), F.count(F.lit(1)).alias("partners"))
    found = by_value.groupBy("i", "j").agg(
        F.sum("n").alias("compared_records"), F.count(F.lit(1)).alias("left_values"),
        F.count_if(F.col("partners") > 1).alias("ambiguous_values"), F.sum(F.col("n") - F.col("most")).alias("conflicting_records"),
    )
    names = [(i, j, TEXT_COLUMNS[i], TEXT_COLUMNS[j]) for i in range(count) for j in range(count) if i != j]
    measures = ["compared_records", "left_values", "ambiguous_values", "conflicting_records"]
    return landing.sparkSession.createDataFrame(names, "i int, j int, left_column string, right_column string").join(found, ["i", "j"], "left").select(
        "left_column", "right_column", *[F.coalesce(m, F.lit(0)).cast("long").alias(m) for m in measures],
        (F.col("conflicting_records") / F.col("compared_records")).alias("conflict_share"),
    )
