"""Connected components of very large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.llm.stored import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node of each node's component, for edges (a, b) in any direction.

    Each pass ties the larger neighbours of every node to its least neighbour, then every
    node's smaller neighbours to the least of them, until each node hangs on the least node
    alone; that takes a few passes, growing with the logarithm of the component's size. All
    steps are joins and aggregates, and each pass is written out, so nothing is gathered in
    one place and a lost executor costs one pass at most. Returns (node, root) for all nodes
    of some edge between different nodes, roots included.
    """
    ties = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a != b").distinct(), "components")
    seen = None
    while True:
        state = ties.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
        both = ties.union(ties.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.where("m < a")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(lowest, "a").where("b != m")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).union(lowest).distinct())
        ties = stored(small, "components")
    roots = ties.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return ties.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
