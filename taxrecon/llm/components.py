"""Connected components of a graph that no machine could hold, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxrecon.llm.frames import written


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` for every node that an edge touches.

    In each round every node merges into the one that comes first, in a new random
    order, among all within two edges of it, and edges inside merged nodes vanish.
    The number of nodes with edges falls by a constant factor a round whatever the
    graph's shape; stars take one.  ``component`` is one of the component's nodes.
    Each round ends in written tables, so a lost executor costs one round at most.
    """
    both = lambda rows: rows.select("a", "b").union(rows.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = written(both(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a != b")).distinct(), "component-edges")
    labels, turn = None, 0
    while not links.isEmpty():
        rank = lambda name: F.struct(F.xxhash64(F.col(name), F.lit(turn)).alias("hash"), F.col(name).alias("node"))
        nearest = links.groupBy("a").agg(F.min(rank("b")).alias("first")).select(F.col("a").alias("b"), F.least("first", rank("a")).alias("first"))
        merged = written(links.join(nearest, "b").groupBy("a").agg(F.min("first")["node"].alias("into")), "component-merges")
        renamed = (links.join(merged, "a").select(F.col("into").alias("from"), "b")
                   .join(merged.withColumnRenamed("a", "b"), "b").select(F.col("from").alias("a"), F.col("into").alias("b")))
        links = written(renamed.filter("a != b").distinct(), "component-edges")
        if labels is None:
            labels = merged.select(F.col("a").alias("node"), F.col("into").alias("component"))
        else:
            labels = written(labels.join(merged.withColumnRenamed("a", "component"), "component", "left")
                             .select("node", F.coalesce("into", "component").alias("component")), "component-labels")
        turn += 1
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
