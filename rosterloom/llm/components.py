"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterloom.session import materialize

MAX_ROUNDS = 100


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node reachable by the links.

    Each round gives every node the smallest label among its neighbours and then
    its label's own label, so long chains settle in few rounds. Links and
    labels stay in Spark and are written to the checkpoint folder every round,
    which keeps plans short and outlives lost executors.
    """
    links = links.select(F.col(a).alias("node"), F.col(b).alias("other"))
    links = materialize(links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other"))))
    labels = materialize(links.groupBy("node").agg(F.min("other").alias("least"))
                         .select("node", F.least("node", "least").alias("component")))
    for _ in range(MAX_ROUNDS):
        near = links.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node") \
            .agg(F.min("component").alias("near"))
        hop = labels.select(F.col("node").alias("component"), F.col("component").alias("hop"))
        new = labels.join(hop, "component").join(near, "node").select(
            "node", F.least("hop", "near").alias("component"), (F.least("hop", "near") < F.col("component")).alias("changed"))
        new = materialize(new)
        labels = new.drop("changed")
        if new.where("changed").isEmpty():
            return labels
    raise RuntimeError(f"the components did not settle within {MAX_ROUNDS} rounds")
