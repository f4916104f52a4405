"""Connected components of a table of links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.config import materialize


def connected(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a, b``): the smallest node it can reach.

    Every pass takes the smallest root among a node's neighbours and then
    that root's own root, so the passes grow with the logarithm of a chain's
    length.  Each pass is written to the shared folder.  Links between a node
    and itself change nothing.
    """
    edges = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = materialize(edges.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("root")), "roots")
    while True:
        near = (edges.join(roots.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near")))
        lower = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("next"))
        onward = roots.select(F.col("node").alias("next"), F.col("root").alias("beyond"))
        moved = materialize(lower.join(onward, "next").select(
            "node", F.least("next", "beyond").alias("root"), (F.col("root") > F.least("next", "beyond")).alias("moved")),
            "roots")
        roots = moved.select("node", "root")
        if moved.where("moved").isEmpty():
            return roots
