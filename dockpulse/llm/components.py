"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for all nodes of ``links`` (columns ``a``, ``b``).

    The component is its smallest node.  Each round, nodes take the smallest
    label among their neighbours, then the label of that label, so the rounds
    grow with the logarithm of a component's width.  Labels lie in stored
    tables; nothing is collected but a count.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = stored(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("component")),
        "labels",
    )
    while True:
        near = (
            both.join(labels, both["b"] == labels["node"])
            .groupBy("a")
            .agg(F.min("component").alias("near"))
        )
        closer = stored(
            labels.join(near, F.col("node") == F.col("a")).select("node", "component", F.least("component", "near").alias("next")),
            "labels",
        )
        upper = closer.select(F.col("node").alias("next"), F.col("next").alias("top"))
        moved = stored(closer.join(upper, "next").select("node", F.least("next", "top").alias("new"), "component"), "labels")
        labels = moved.select("node", F.col("new").alias("component"))
        if moved.where("new <> component").isEmpty():
            return labels
