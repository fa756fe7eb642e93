"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from detectable.llm.storage import stored


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours to the smallest node around each node: its larger neighbours, or the smaller ones.

    The links of a node are brought together once, and that is all a star
    exchanges. It makes at most two links of each; repeated ones may remain.
    """
    around = links.select("a", "b")
    if larger:
        around = around.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    moved = around.withColumn("least", F.least(F.min("b").over(Window.partitionBy("a")), F.col("a")))
    if larger:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
    return moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a <> b")


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node with a link; a component is named for its smallest node.

    ``links`` has numbers ``a`` and ``b``. Large and small stars alternate
    until every node is linked to the smallest of its component and nothing
    else; that takes a few rounds, about the logarithm of the longest path.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now, before = stored(ordered, "links"), None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        now = stored(_stars(_stars(now, True), False).distinct(), "links")
    smallest = now.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(smallest)
