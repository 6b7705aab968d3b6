"""Connected components of a graph, by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.session import saved_table


def connected_components(edges: DataFrame) -> DataFrame:
    """For edges (a, b) between numbered nodes: (node, component), the smallest number that each node is linked to.

    Every round takes the smallest label among a node's neighbours and then the
    label of that label, so that long chains need few rounds.
    """
    both = saved_table(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(), "links")
    labels = saved_table(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "components")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", F.least("component", "near").alias("via"), F.col("component").alias("was"))
        target = labels.select(F.col("node").alias("via"), F.col("component").alias("next"))
        found = saved_table(lower.join(target, "via").select("node", F.least("via", "next").alias("component"), "was"), "components")
        labels = found.select("node", "component")
        if not found.where("component <> was").limit(1).count():
            return labels
