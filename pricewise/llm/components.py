"""Connected components of a graph of links, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.storage import stored


def _to_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link every node's neighbours to the smallest of them.

    ``both_ways`` looks at all neighbours of a node and moves the larger ones; otherwise
    at the smaller neighbours only. Each step keeps what is connected connected. The
    smallest neighbour comes from a partial aggregate joined back, so that the many
    neighbours of one node may lie in many tasks.
    """
    if both_ways:
        ends = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ends.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        moved = (ends.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        joined = edges.join(least, "a")
        moved = (joined.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", F.col("least").alias("b"))))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``edges`` has integer columns ``a`` and ``b``, in any direction and with repeats.
    Returns ``node`` and ``component`` for every node that has a link to another; a table
    without links gives no rows. Alternates links over all and over the smaller
    neighbours until every node points at its component's smallest one, which takes a
    number of passes that grows with the logarithm of the longest path.
    """
    current = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .where("a <> b").distinct(), "links")
    while True:
        following = stored(_to_smallest(_to_smallest(current, True), False), "links")
        # A star of stars is reached when no node is both a child and a parent, and no child has two parents.
        state = following.groupBy("a").agg(F.count("*").alias("parents")).join(
            following.select(F.col("b").alias("a"), F.lit(True).alias("parent")).distinct(), "a", "left")
        if not state.where("parents > 1 or parent").limit(1).count():
            return following.select(F.col("a").alias("node"), F.col("b").alias("component"))
        current = following
