"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogflow.workspace import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its lowest connected node, for every node of ``edges`` (a, b).

    Each round every node takes the lowest label around it and then that label's own label, so
    labels travel exponentially further. Only counts come to the driver.
    """
    both = written(edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "components")
    while True:
        around = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("lowest"))
        nearer = labels.join(around, F.col("node") == F.col("a")).select("node", F.least("component", "lowest").alias("via"), F.col("component").alias("old"))
        further = labels.select(F.col("node").alias("via"), F.col("component").alias("next"))
        step = written(nearer.join(further, "via").select("node", F.least("via", "next").alias("component"), "old"), "components")
        labels = step.select("node", "component")
        if step.where("component != old").isEmpty():
            return labels
