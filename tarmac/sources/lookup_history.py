"""The airport lookup through time: which codes were in force when a record landed.

Every delivery of the lookup is complete: it puts its codes in force and takes
all others out. `code_periods` turns dated deliveries into the periods in which
each code counts, and `judge_by_version` judges each record by the codes of its
own landing time and by those in force now. A code that is added later never
changes what was said about older records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.text import ascii_trim, is_blank
from tarmac.schemas import ROW_KEY
from tarmac.sinks import publish as pub

GROUP = "lookup_history"
PERIODS = "airport_code_periods"


def code_periods(deliveries: DataFrame) -> DataFrame:
    """Per code the periods `[valid_from, valid_to)` in which it is in force; NULL is an open end.

    `deliveries` holds `delivered_at` and `airport_code`. Codes are trimmed and
    upper-cased, blank ones left out. Neighbouring deliveries of a code make one
    period. The window over all deliveries sees one row for each of them.
    """
    in_order = Window.orderBy("delivered_at")
    times = deliveries.select("delivered_at").distinct().select(
        "delivered_at", F.row_number().over(in_order).alias("no"), F.lead("delivered_at").over(in_order).alias("replaced_at")
    )
    codes = deliveries.select("delivered_at", F.upper(ascii_trim("airport_code")).alias("airport_code")).where(~is_blank("airport_code")).distinct()
    # Within a run of neighbouring deliveries, both numbers grow in step.
    own_no = F.row_number().over(Window.partitionBy("airport_code").orderBy("no"))
    runs = codes.join(times, "delivered_at").withColumn("run", F.col("no") - own_no)
    return runs.groupBy("airport_code", "run").agg(
        F.min("delivered_at").alias("valid_from"), F.max_by("replaced_at", "no").alias("valid_to")
    ).drop("run")


def store_periods(spark: SparkSession, root: str, deliveries: DataFrame) -> DataFrame:
    """Publish the periods of all deliveries as one table and read it back."""
    pub.publish(spark, root, {PERIODS: code_periods(deliveries)}, group=GROUP)
    return pub.read_published(spark, root, GROUP, PERIODS)


def judge_by_version(landing: DataFrame, periods: DataFrame) -> DataFrame:
    """Records with an airport code that was unknown when they landed, or is unknown now.

    Records in which a code is blank are left to the rule for missing values.
    """
    history = periods.groupBy("airport_code").agg(F.collect_list(F.struct("valid_from", "valid_to")).alias("periods"))
    records = landing.where(~is_blank("source_code") & ~is_blank("destination_code")).select(*ROW_KEY, "ingested_at", "source_code", "destination_code")
    sides = ["source", "destination"]
    for side in sides:
        own = history.select(F.col("airport_code").alias(f"_{side}"), F.col("periods").alias(f"{side}_periods"))
        records = records.join(own, F.upper(ascii_trim(f"{side}_code")) == F.col(f"_{side}"), "left")
    then = lambda p: (p["valid_from"] <= F.col("ingested_at")) & (p["valid_to"].isNull() | (F.col("ingested_at") < p["valid_to"]))
    now = lambda p: p["valid_to"].isNull()
    known = lambda test: F.least(*[F.coalesce(F.exists(f"{side}_periods", test), F.lit(False)) for side in sides])
    return records.select(*ROW_KEY, (~known(then)).alias("unknown_when_landed"), (~known(now)).alias("unknown_now")).where(
        "unknown_when_landed or unknown_now"
    )
