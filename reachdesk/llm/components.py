"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachdesk.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest node of every node's component: ``node`` and ``component``.

    ``links`` has ``a`` and ``b``; direction and repeats don't matter.  In each
    round a node takes the smallest label among its own and its neighbours',
    then the label of that label, which halves long chains.  Every round is
    written to the shared folder, so lineage stays short.
    """
    both = saved(
        links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links"
    )
    nearest = F.least(F.min("b"), F.col("node")).alias("component")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(nearest), "labels")
    while True:
        near = (
            both.join(labels, both["b"] == labels["node"])
            .groupBy("a")
            .agg(F.min("component").alias("near"))
        )
        closer = labels.join(near, labels["node"] == near["a"], "left").select(
            "node",
            F.col("component").alias("before"),
            F.least("component", "near").alias("component"),
        )
        target = closer.select(F.col("node").alias("target"), F.col("component").alias("further"))
        moved = saved(
            closer.join(target, closer["component"] == target["target"], "left").select(
                "node", "before", F.least("component", "further").alias("component")
            ),
            "labels",
        )
        labels = moved.select("node", "component")
        if moved.where("component != before").isEmpty():
            return labels
