"""Journeys with changes, put together from single flights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FARE = "total_fare_reported_bdt"
MIN_CHANGE_HOURS = 1
MAX_CHANGE_HOURS = 6
MAX_CHANGES = 2


def _cheapest_so_far(fare: str, group: list[str], order: Column) -> Column:
    """True if a flight costs less than every one before it in its group."""
    before = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.col(fare) < F.min(fare).over(before), F.lit(True))


def possible_connections(flights: DataFrame, min_hours: int, max_hours: int) -> DataFrame:
    """Pairs of flights with a change of `min_hours` to `max_hours`, among them the cheapest of each route and date.

    Time is cut into periods as long as the hours that a passenger may wait. They
    take a flight later in the period in which they are ready to leave, or one
    early in the next. In either case a flight is left out if a cheaper one of its
    route fits all the same partners. So few flights of each route and period are
    joined, however many there are.
    """
    seconds = lambda c: F.unix_seconds(F.col(c).cast("timestamp"))
    first = flights.groupBy("source_code", F.col("destination_code").alias("via_code"), F.to_date("departure_at").alias("departure_date"), (seconds("arrival_at") + min_hours * 3600).alias("ready")).agg(F.min(FARE).alias("first_fare"))
    second = flights.groupBy(F.col("source_code").alias("via_code"), "destination_code", seconds("departure_at").alias("departure")).agg(F.min(FARE).alias("second_fare"))
    longest_wait = (max_hours - min_hours) * 3600
    period = lambda time: F.floor(F.col(time) / (longest_wait + 1))
    meets = lambda same, following: F.explode(F.array_compact(F.array(F.when(same, F.struct("period", F.lit(False).alias("next"))), F.when(following, F.struct("period", F.lit(True).alias("next"))))))
    by_first, by_second = ["source_code", "via_code", "departure_date", "period"], ["via_code", "destination_code", "period"]
    waiting = (
        first.withColumn("period", period("ready"))
        .withColumn("same", _cheapest_so_far("first_fare", by_first, F.asc("ready")))
        .withColumn("following", _cheapest_so_far("first_fare", by_first, F.desc("ready")))
        .select("source_code", "via_code", "departure_date", "ready", "first_fare", meets(F.col("same"), F.col("following")).alias("meet"))
        .select("*", (F.col("meet.period") + F.col("meet.next").cast("int")).alias("period"), "meet.next").drop("meet")
    )
    leaving = (
        second.withColumn("period", period("departure"))
        .withColumn("same", _cheapest_so_far("second_fare", by_second, F.desc("departure")))
        .withColumn("following", _cheapest_so_far("second_fare", by_second, F.asc("departure")))
        .select("via_code", "destination_code", "departure", "second_fare", meets(F.col("same"), F.col("following")).alias("meet"))
        .select("*", "meet.period", "meet.next").drop("meet")
    )
    return waiting.join(leaving, ["via_code", "period", "next"]).where(
        (F.col("departure") - F.col("ready")).between(0, longest_wait) & (F.col("source_code") != F.col("destination_code"))
    )


def connecting_flights(fact: DataFrame, min_hours: int = MIN_CHANGE_HOURS, max_hours: int = MAX_CHANGE_HOURS) -> DataFrame:
    """Per route and departure date the cheapest journey with one change, beside the cheapest single fare.

    The second flight leaves from where the first arrives, `min_hours` to
    `max_hours` later, for a third airport.
    """
    flights = fact.where(F.col(FARE).isNotNull())
    met = possible_connections(flights, min_hours, max_hours)
    route = ["source_code", "destination_code", "departure_date"]
    best = met.groupBy(*route).agg(F.min(F.struct((F.col("first_fare") + F.col("second_fare")).alias("fare"), "via_code")).alias("best"))
    direct = flights.groupBy("source_code", "destination_code", F.to_date("departure_at").alias("departure_date")).agg(F.min(FARE).alias("direct_fare_bdt"))
    return best.join(direct, route, "left").select(*route, "best.via_code", F.col("best.fare").alias("connection_fare_bdt"), "direct_fare_bdt")


def cheapest_connections(fact: DataFrame, max_changes: int = MAX_CHANGES) -> DataFrame:
    """The lowest fare between any two airports with at most `max_changes` changes, and its path.

    Each step adds a leg to the best paths found so far and keeps one path for
    each pair of airports. Fares are never negative, so a path that visits an
    airport twice never beats the same path without the detour.
    """
    legs = fact.where(F.col(FARE).isNotNull()).groupBy("source_code", "destination_code").agg(F.min(FARE).cast("decimal(14,2)").alias("price")).where("source_code <> destination_code")
    paths = legs.select("source_code", "destination_code", F.col("price").alias("fare"), F.array("source_code", "destination_code").alias("path"))
    found, onward = paths, legs.select(F.col("source_code").alias("change_code"), F.col("destination_code").alias("next_code"), "price")
    for _ in range(max_changes):
        longer = paths.join(onward, (F.col("destination_code") == F.col("change_code")) & (F.col("next_code") != F.col("source_code")))
        best = F.min(F.struct((F.col("fare") + F.col("price")).cast("decimal(14,2)").alias("fare"), F.concat("path", F.array("next_code")).alias("path")))
        paths = longer.groupBy("source_code", "next_code").agg(best.alias("b")).select("source_code", F.col("next_code").alias("destination_code"), "b.fare", "b.path")
        found = found.unionByName(paths)
    best = F.min(F.struct("fare", F.size("path").alias("stops"), "path"))
    return found.groupBy("source_code", "destination_code").agg(best.alias("b")).select(
        "source_code", "destination_code", F.col("b.fare").alias("lowest_fare_bdt"), (F.col("b.stops") - 2).alias("changes"), "b.path"
    )
