"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logcounts.llm.work import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``.

    The component is the smallest node reachable. Nodes are long integers. Each
    turn links every node to the smallest one among its neighbours, first from
    the larger side and then from the smaller side, until all hang on their
    component's smallest node; the number of turns grows with the logarithm of
    the longest path. No edges give no rows.
    """
    pairs = (edges.where("a <> b")
             .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("hub")).distinct())
    pairs, state = stored(pairs, "links"), None
    while True:
        found = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "hub").cast("decimal(38,0)"))).first()
        if tuple(found) == state or not found[0]:
            break
        state = tuple(found)
        both = pairs.union(pairs.select("hub", "node"))
        lowest = both.groupBy("node").agg(F.min("hub").alias("low")).select(
            "node", F.least("node", "low").alias("low"))
        larger = (both.join(lowest, "node").where("hub > node")
                  .select(F.col("hub").alias("node"), F.col("low").alias("hub")).distinct())
        lowest = larger.groupBy("node").agg(F.min("hub").alias("low"))
        smaller = (larger.join(lowest, "node").where("hub <> low")
                   .select(F.col("hub").alias("node"), F.col("low").alias("hub")))
        pairs = stored(smaller.union(lowest.select("node", F.col("low").alias("hub"))).distinct(), "links")
    hubs = pairs.select("hub").distinct()
    return (pairs.select("node", F.col("hub").alias("component"))
            .union(hubs.select(F.col("hub").alias("node"), F.col("hub").alias("component"))))
