"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.llm.text import stored


def _towards_smallest(edges: DataFrame, smaller_side: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among them and itself.

    With ``smaller_side`` only smaller neighbours take part, else only larger
    ones are moved.  Both steps keep the components and shorten the paths.
    """
    if smaller_side:
        around = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    else:
        around = edges.select(F.col("a").alias("node"), F.col("b").alias("near")).union(edges.select("b", "a"))
    hubs = around.groupBy("node").agg(F.min("near").alias("least"))
    hubs = hubs.select("node", F.least("node", "least").alias("hub"))
    linked = around.join(hubs.hint("merge"), "node")
    if smaller_side:
        moved = linked.select(F.col("near").alias("a"), F.col("hub").alias("b")).union(hubs.select("node", "hub"))
    else:
        moved = linked.where("near > node").select(F.col("near").alias("a"), F.col("hub").alias("b"))
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node with an edge.

    ``edges`` has two bigint columns ``a`` and ``b``.  The edges are rewritten
    until every component is a star around its smallest node, which takes a
    number of rounds that grows with the logarithm of the longest path.  Each
    round is stored, and only a count and a checksum come to the driver.
    """
    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    seen = None
    while True:
        mark = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if mark == seen or mark[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b").distinct())
        seen = mark
        now = stored(_towards_smallest(_towards_smallest(now, False), True), "edges")
