"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableworks.llm.batches import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``node`` and ``component``.

    ``links`` has the columns ``a`` and ``b``. Every round, a node takes the
    smallest label among its neighbours and then the label of that label, so
    long chains shrink by half or more each time. Each round's labels are stored,
    and nothing but the number of changes comes back from the cluster.
    """
    edges = stored(links.selectExpr("a AS node", "b AS other").union(links.selectExpr("b", "a")).distinct(), "edges")
    labels = stored(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "labels")
    while True:
        near = (edges.join(labels.selectExpr("node AS other", "component"), "other")
                .groupBy("node").agg(F.min("component").alias("near")))
        lower = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("low"))
        jumped = (lower.join(labels.selectExpr("node AS low", "component AS lowest"), "low", "left")
                  .select("node", F.least("low", "lowest").alias("component"),
                          (F.least("low", "lowest") < F.col("component")).alias("changed")))
        found = stored(jumped, "labels")
        labels = found.select("node", "component")
        if found.filter("changed").isEmpty():
            return labels
