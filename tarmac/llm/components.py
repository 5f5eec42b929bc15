"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.shared import written


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of `links` (long columns `a` and `b`) the smallest node it reaches.

    Returns `node` and `component`. Rounds of star contraction: each node hands
    its larger neighbours, then its smaller ones, to the smallest of them, until
    every component is one star. The number of rounds grows with the logarithm
    of the component's size. Neighbours are only ever aggregated or joined,
    never gathered, so a hub's links stay spread over tasks. Loops and repeated
    links are ignored.
    """
    links = written(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("to").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("to"))
        small = (
            large.join(smallest, "a").where("b <> to").select(F.col("b").alias("a"), F.col("to").alias("b"))
            .unionByName(smallest.select("a", F.col("to").alias("b"))).distinct()
        )
        links = written(small, "links")
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
