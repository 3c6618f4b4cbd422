"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (columns ``a`` and ``b``, both long).

    All nodes of a component share one root, which is one of them. Each pass
    merges every node into whichever of itself and its neighbours comes first in a fresh
    pseudo-random order; the links between merged nodes go on to the next pass.
    The order makes long chains shrink by a constant share a pass. A node with many
    neighbours only takes part in minima and joins, never in a list.
    """
    links = stored(links.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    roots, turn = None, 0
    while not links.isEmpty():
        order = lambda node, turn=turn: F.struct(F.xxhash64(F.lit(turn), node).alias("order"), F.col(node).alias("node"))
        both = links.select("a", "b").union(links.select("b", "a")).toDF("a", "b")
        merged = both.groupBy("a").agg(F.least(F.min(order("b")), F.first(order("a")))["node"].alias("into"))
        merged = stored(merged, "merged")
        if roots is None:
            roots = merged.select(F.col("a").alias("node"), F.col("into").alias("root"))
        else:
            moved = merged.select(F.col("a").alias("root"), "into")
            roots = roots.join(moved, "root", "left").select("node", F.coalesce("into", "root").alias("root"))
        roots = stored(roots, "roots")
        ends = merged.toDF("a", "x").join(links, "a").select("b", "x")
        ends = merged.toDF("b", "y").join(ends, "b").filter("x != y")
        links = stored(ends.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
        turn += 1
    return roots if roots is not None else links.toDF("node", "root")
