"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterstream.llm.tables import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it can reach, ``component``, for every node of the links (``a``, ``b``).

    Each pass hangs every node's larger neighbours, then its smaller ones,
    under the smallest node around it, until each component is one star.
    A hub's links are only ever grouped by a minimum or joined, never
    gathered. Nodes without a link to another node don't appear.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a")
        links = stored(
            smaller.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(lowest.select("a", F.col("low").alias("b")))
            .distinct()
        )
        before, state = state, _state(links)
        if state == before:
            break
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def chain_ends(links: DataFrame) -> DataFrame:
    """``node`` and the ``end`` of its chain, for every node with a link to one ``next`` node; chains must not form a ring.

    Each pass doubles how many links a node looks ahead, so a chain of a
    million links takes 20 passes. Nodes that reached their end are not
    joined again.
    """
    ahead = stored(links.select("node", F.col("next").alias("end"), F.lit(True).alias("open")))
    while not ahead.where("open").isEmpty():
        further = ahead.select(F.col("node").alias("end"), F.col("end").alias("next"), F.col("open").alias("next_open"))
        moved = ahead.where("open").join(further, "end", "left")
        moved = moved.select("node", F.coalesce("next", "end").alias("end"), F.coalesce("next_open", F.lit(False)).alias("open"))
        ahead = stored(ahead.where("not open").unionByName(moved))
    return ahead.select("node", "end")
