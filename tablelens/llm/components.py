"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.staging import staged


def _to_smallest(links: DataFrame) -> DataFrame:
    """For each node ``a``, its smallest neighbour or itself as ``low``."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def components(links: DataFrame) -> DataFrame:
    """The smallest node (``root``) reachable from each linked node (``node``).

    ``links`` has columns ``a`` and ``b`` in any direction. Large-star and small-star
    steps alternate: each hangs a node's neighbours below its smallest one, so long chains
    shorten by half and no node's neighbours are gathered in one task. The links are
    written to the shared folder after each round.
    """
    edges = staged(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_to_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lows = _to_smallest(large)
        small = (
            large.join(lows, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(lows.select("a", F.col("low").alias("b"))).distinct()
        )
        after = staged(small, "links")
        if after.exceptAll(edges).isEmpty() and edges.exceptAll(after).isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("root"))
        edges = after
