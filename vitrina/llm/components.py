"""Connected components of a graph of links, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node that it is connected to, as ``root``, for
    every node of the links (a, b).

    Each round takes the smallest label among the neighbours and then the label
    of that label, so that long chains shrink by more than half."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(both.dropDuplicates(), "links")
    labels = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root")), "labels")
    while True:
        known = labels.select(F.col("node").alias("b"), F.col("root").alias("near"))
        near = both.join(known, "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        lower = labels.join(near, "node").select("node", F.least("root", "near").alias("step"), F.col("root").alias("old"))
        jump = labels.select(F.col("node").alias("step"), F.col("root").alias("far"))
        new = stored(lower.join(jump, "step").select("node", F.least("step", "far").alias("root"), "old"), "labels")
        changed = new.where("root < old").limit(1).count()
        labels = new.drop("old")
        if not changed:
            return labels
