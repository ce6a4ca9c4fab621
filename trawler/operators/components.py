"""Connected components of records that share a key, by label propagation.

Records and keys form a bipartite graph. Every record starts labelled with
its own id; each round, a key takes the least label among its records and a
record the least label among its keys. Both steps are aggregations (with
map-side partial aggregation, so a key shared by a large share of records
is no hot spot). Rounds repeat until no label changes; the fixed point
labels every record with the least id of its component. The lineage is cut
with ``checkpoint()`` every few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, nodes: DataFrame, checkpoint_every: int = 3) -> DataFrame:
    """``node, component`` for every node.

    ``edges``: ``node, key`` (a node may have several keys); ``nodes``: ``node``.
    ``component`` is the least node id of the component; a node without
    edges is its own component.
    """
    spark = edges.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        from trawler.session import shared_dir
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/rdd-checkpoints")
    edges = edges.select("node", "key").filter(F.col("key").isNotNull()).distinct()
    labels = nodes.select("node").distinct().withColumn("label", F.col("node"))
    round_no = 0
    previous = None  # the last round's cached labels, released once the next round exists
    while True:
        round_no += 1
        key_label = (edges.join(labels, "node").groupBy("key").agg(F.min("label").alias("key_label")))
        offered = (edges.join(key_label, "key").groupBy("node").agg(F.min("key_label").alias("offered")))
        updated = (labels.join(offered, "node", "left")
                   .select("node", F.least(F.col("label"), F.coalesce(F.col("offered"), F.col("label")))
                           .alias("label"), (F.col("offered") < F.col("label")).alias("changed")))
        if round_no % checkpoint_every == 0:
            updated = updated.checkpoint(eager=True)
        else:
            updated = updated.cache()
        n_changed = updated.filter(F.col("changed")).count()
        if previous is not None:
            previous.unpersist()
        previous = updated
        labels = updated.select("node", "label")
        if n_changed == 0:
            return labels.withColumnRenamed("label", "component")
