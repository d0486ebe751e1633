"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.storage import written


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for the nodes of ``edges`` (a, b); a component is named by its least node.

    Each pass takes the least name among neighbours and then the name of that name, so long chains
    need few passes. Names are written after each pass, and only a count reaches the driver.
    """
    both = written(edges.select("a", "b").union(edges.select("b", "a")), "edges")
    named = written(both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.first("a")).alias("component")), "components")
    while True:
        near = both.join(named.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("component").alias("near"))
        least = named.join(near, "node").select("node", F.col("component").alias("was"),
                                                F.least("component", "near").alias("component"))
        jump = named.select(F.col("node").alias("component"), F.col("component").alias("further"))
        step = written(least.join(jump, "component").select(
            "node", "was", F.least("component", "further").alias("component")), "components")
        named = step.select("node", "component")
        if step.where("was <> component").isEmpty():
            return named
