"""The known code or label nearest to each unknown one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.text import ascii_trim, is_blank

MAX_DISTANCE = 2


def _shortened(text: Column, characters: int) -> Column:
    """The text and all texts that are left when up to `characters` characters are taken out."""
    found = latest = F.array(text)
    for _ in range(characters):
        without_one = lambda t: F.transform(F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))), lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))
        latest = F.array_distinct(F.flatten(F.transform(latest, without_one)))
        found = F.array_union(found, latest)
    return found


def lookup_suggestions(gaps: DataFrame, airports: DataFrame, allowed_values: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """For every row of `lookup_gaps`: the known value fewest edits away, its distance, and how many are as near.

    Two texts within a number of edits become equal by taking out at most so many
    characters from each, so they are found by an equality join on shortened
    texts. Texts too long for any known value are not shortened.
    """
    known = (
        airports.select(F.lit("airport_code").alias("lookup_field"), F.upper(ascii_trim("airport_code")).alias("known"))
        .unionByName(allowed_values.select(ascii_trim("field_name").alias("lookup_field"), F.upper(ascii_trim("allowed_value")).alias("known")))
        .where(~is_blank("known")).distinct()
    )
    missing = gaps.select("lookup_field", "missing_value").distinct()
    longest = known.groupBy("lookup_field").agg(F.max(F.length("known")).alias("longest"))
    near = missing.join(longest, "lookup_field").where(F.length("missing_value") <= F.col("longest") + max_distance)
    pairs = (
        near.select("lookup_field", "missing_value", F.explode(_shortened(F.col("missing_value"), max_distance)).alias("short"))
        .join(known.select("lookup_field", "known", F.explode(_shortened(F.col("known"), max_distance)).alias("short")), ["lookup_field", "short"])
        .select("lookup_field", "missing_value", "known", F.levenshtein("missing_value", "known").alias("distance")).where(F.col("distance") <= max_distance).distinct()
    )
    ranked = pairs.groupBy("lookup_field", "missing_value", "distance").agg(F.min("known").alias("suggestion"), F.count(F.lit(1)).alias("candidates"))
    best = ranked.groupBy("lookup_field", "missing_value").agg(F.min(F.struct("distance", "suggestion", "candidates")).alias("b"))
    return missing.join(best, ["lookup_field", "missing_value"], "left").select(
        "lookup_field", "missing_value", "b.suggestion", "b.distance", F.coalesce("b.candidates", F.lit(0)).cast("long").alias("candidates")
    )
