"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chipreg.sources.warehouse import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of one type. The result has ``node`` and
    ``component``, one row per node that has a link to another node.

    Every node hands its smallest neighbour on to all neighbours until nothing
    changes. In each round, a node also takes over what its label has learned,
    which doubles the distance that labels travel. Only one label per node and
    round is shuffled, so a node with very many links is no hot key.
    """
    checkpoint_root(links.sparkSession)
    a, b = (F.col(c) for c in links.columns[:2])
    pairs = links.where(a != b).select(a.alias("node"), b.alias("other"))
    pairs = pairs.unionByName(pairs.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct().checkpoint()
    labels = pairs.groupBy("node").agg(F.min("other").alias("_o")).select("node", F.least("node", "_o").alias("component")).checkpoint()
    while True:
        near = pairs.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("component").alias("_near"))
        far = labels.select(F.col("node").alias("component"), F.col("component").alias("_far"))
        joined = labels.join(near, "node").join(far, "component")
        changed = joined.select("node", "component", F.least("component", "_near", "_far").alias("_new")).checkpoint()
        labels = changed.select("node", F.col("_new").alias("component"))
        if changed.where("_new != component").isEmpty():
            return labels
