"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdsense.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` (its smallest node) for every node of ``links`` (a, b).

    Every step takes the smallest label among a node and its neighbours, then
    the label of that label, so the steps grow with the logarithm of a
    component's width.  Links and labels stay in tables.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    both = stored(both, "component-links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component")), "component-labels")
    while True:
        seen = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        nearest = labels.join(seen, "node").select("node", "component", F.least("component", "near").alias("near"))
        target = labels.select(F.col("node").alias("near"), F.col("component").alias("further"))
        step = stored(nearest.join(target, "near").select("node", F.least("near", "further").alias("new"), "component"), "component-labels")
        changed = step.filter(F.col("new") != F.col("component")).limit(1).count()
        labels = step.select("node", F.col("new").alias("component"))
        if not changed:
            return labels
