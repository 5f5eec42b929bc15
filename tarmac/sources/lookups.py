"""Lookup domains used by the record rules and the staging build.

Lookups are small by nature (tens of rows). Whether they are broadcast is left
to Spark, which checks their size against `spark.sql.autoBroadcastJoinThreshold`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.text import ascii_trim, is_blank


def airport_codes(airports: DataFrame) -> DataFrame:
    """Known airport codes: trimmed, upper-cased, distinct, blanks left out."""
    return (
        airports.select(F.upper(ascii_trim("airport_code")).alias("code"))
        .where(~is_blank("code"))
        .distinct()
    )


def domain(allowed_values: DataFrame, field_name: str) -> DataFrame:
    """Match keys of one field's allowed labels: trimmed and upper-cased, distinct.

    `numeric_equivalent` is the label's number (blank means NULL); when two
    labels differ only in case the smallest number is kept.
    """
    return (
        allowed_values.where(ascii_trim("field_name") == F.lit(field_name))
        .select(
            F.upper(ascii_trim("allowed_value")).alias("key"),
            F.nullif(ascii_trim("numeric_equivalent"), F.lit("")).alias("num"),
        )
        .where(~is_blank("key"))
        .groupBy("key")
        .agg(F.min(F.col("num").try_cast("decimal(38,10)")).alias("num"))
        .select(
            "key",
            F.when(F.col("num") == F.floor("num"), F.col("num").try_cast("smallint")).alias(
                "numeric_equivalent"
            ),
        )
    )
