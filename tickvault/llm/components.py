"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.common import stored


def _summary(links: DataFrame) -> tuple:
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), digest).first())


def components(links: DataFrame) -> DataFrame:
    """For links ``(a, b)`` between different ids: each linked ``id`` and the smallest id, ``root``, it reaches.

    Alternates two steps until nothing changes: every id hands its larger neighbours to its smallest
    one, then its smaller neighbours.  That takes about the logarithm of the longest chain in
    rounds, and never gathers the neighbours of an id in one place.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (now := _summary(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        links = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        smallest = links.groupBy("a").agg(F.min("b").alias("low"))
        down = links.join(smallest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(down.union(smallest.select("a", "low")).distinct(), "links")
    return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
