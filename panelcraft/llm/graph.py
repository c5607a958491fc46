"""Connected components of a large graph, by repeated joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.session import cut_lineage


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node reachable from each node of ``edges``: columns node, component.

    Every round hangs each node's larger neighbours on its smallest one, then each node and
    its smaller neighbours on the smallest of them, until nothing changes; the number of
    rounds grows with the logarithm of the longest path. A node with many neighbours is
    reduced by a partial minimum, never gathered. Each round is written to the shared
    checkpoint folder, so a lost executor repeats one round at most.
    """
    links = cut_lineage(
        edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct()
    )
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            links.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        smallest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        hung = both.where("other > node").join(smallest, "node").select(F.col("other").alias("high"), F.col("root").alias("low")).distinct()
        hung = cut_lineage(hung)
        roots = hung.groupBy("high").agg(F.min("low").alias("root"))
        links = cut_lineage(
            hung.join(roots, "high")
            .select(F.explode(F.array(F.struct("high", F.col("root").alias("low")), F.struct(F.col("low").alias("high"), F.col("root").alias("low")))).alias("e"))
            .select("e.*")
            .where("high > low")
            .distinct()
        )
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
