"""Connected components of link tables, computed by Spark with a lineage cut each round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """``node, label``: the smallest node of each node's component, for nodes of ``links`` (a, b).

    Each round takes the smallest label of the neighbours and then the label of that label, which
    shortens long chains; rounds end when no label changes.
    """
    checkpoint_root(links.sparkSession)
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")).withColumn("label", F.least("node", "label")).checkpoint()
    while True:
        lowest = both.join(labels.select(F.col("node").alias("b"), "label"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("_near"))
        near = labels.join(lowest, "node").select("node", F.col("label").alias("_old"), F.least("label", "_near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("_next"))
        after = near.join(jump, "label").select("node", "_old", F.least("label", "_next").alias("label")).checkpoint()
        labels = after.select("node", "label")
        if after.where("_old != label").isEmpty():
            return labels
