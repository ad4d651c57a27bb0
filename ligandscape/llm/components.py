"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ligandscape.llm.text import checkpointed

def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) to (id, component): the smallest id reachable from every id that has a link.

    Each round hangs the neighbours of every id on the smallest of them, first
    the larger neighbours, then the smaller ones, until nothing changes; the number of rounds grows with the
    logarithm of the longest chain. Minima are combined before the shuffle, so an id with very many links is no hot spot.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().transform(checkpointed)
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            lowest.where("m < a").select("a", F.col("m").alias("b"))
        ).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(lowest).where("a <> b").distinct().transform(checkpointed)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        state = now
