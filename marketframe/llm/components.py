"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.session import materialize


def components(links: DataFrame, most_rounds: int = 60) -> DataFrame:
    """``node, component`` of every linked node; a component is named by its smallest node.

    ``links`` holds pairs ``a, b`` in any direction, repeats and loops included; rows with a
    null are no links. Each round ties every node's larger neighbours to the smallest of
    its neighbourhood, then its smaller ones, until all that is left are stars (Kiveris et
    al., "Connected Components in MapReduce and Beyond", 2014). The number of rounds grows
    with the logarithm of the longest path. Every round is written as a table, which cuts
    the lineage; links never pass through the driver.
    """
    edges = _directed(links.select(F.col("a").alias("u"), F.col("b").alias("v")))
    edges, mark = _written(edges)
    for _ in range(most_rounds):
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = _directed(both.join(least, "u").where("v > u").select("v", F.least("u", "m")))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")).select("e.*")
        edges, now = _written(_directed(small))
        if now == mark:
            roots = edges.select(F.col("v").alias("node")).distinct()
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots.select("node", "node"))
        mark = now
    raise RuntimeError(f"components still change after {most_rounds} rounds")


def _directed(pairs: DataFrame) -> DataFrame:
    """Each link once, from its larger node ``u`` to its smaller one ``v``."""
    u, v = (F.col(c) for c in pairs.columns)
    return pairs.where(u != v).select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).distinct()


def _written(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The links as a stored table, and a mark that changes when they do."""
    stored = materialize(edges)
    return stored, tuple(stored.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
