"""Connected components of a graph whose links are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for each node of ``links`` (a, b) that is linked to another; root is the least node reached.

    Each pass joins every node to its least neighbour and shrinks the graph to the nodes that are left.  Nodes
    should be numbered at random, as hashes are, so that a pass removes a fixed share of any chain.
    """
    shared_dir(links.sparkSession)
    left = links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    passes: list[DataFrame] = []
    while not left.isEmpty():
        parents = left.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("parent")).checkpoint()
        passes.append(parents)
        moved = left
        for end in ("a", "b"):
            moved = (moved.join(parents.withColumnRenamed("node", end), end, "left")
                     .withColumn(end, F.coalesce("parent", end)).drop("parent"))
        left = (moved.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                .distinct().checkpoint())
    if not passes:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    # From the last pass back: where a node's parent was itself joined to another later on.
    roots = passes.pop().withColumnRenamed("parent", "root")
    while passes:
        earlier = passes.pop()
        later = roots.select(F.col("node").alias("parent"), "root")
        moved = earlier.join(later, "parent", "left").select("node", F.coalesce("root", "parent").alias("root"))
        roots = moved.unionByName(roots.join(earlier, "node", "left_anti")).checkpoint()
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
