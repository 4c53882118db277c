"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import saved


def _attached(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link nodes to the smallest node that their common neighbour can see."""
    if not larger_only:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = links.join(least, "a")
    if larger_only:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
    else:
        moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.filter("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for
    each node of ``links`` (columns ``a`` and ``b``) that isn't the smallest.

    Two steps alternate until nothing changes: every node sends its larger
    neighbours, then its smaller ones, to the smallest node it knows. Each
    table has at most as many rows as the links, and the number of rounds grows
    with the logarithm of the graph, also for long chains.
    """
    now = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "links")
    state = None
    while True:
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = mark
        now = saved(_attached(_attached(now, False), True), "links")
