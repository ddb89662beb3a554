"""Connected components of a large graph of links, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrid.plans.storage import keep


def _stars(edges: DataFrame) -> DataFrame:
    """Join every node's larger neighbours, then its smaller ones, to the smallest node next to it."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    linked = both.join(least, "a").where("b > a").select(F.least("a", "m").alias("a"), "b").distinct()
    small = linked.groupBy("b").agg(F.min("a").alias("m"))
    joined = linked.join(small, "b")
    return joined.select(F.col("m").alias("a"), "b").union(
        joined.where("a > m").select(F.col("m").alias("a"), F.col("a").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Each linked node and the smallest node it can reach.

    ``links`` has two columns of nodes, in any order and with repeats.
    Returns (node, root), without nodes that have no link to another node.
    Every round replaces links by links to smaller neighbours and ends when
    nothing changes; the number of rounds grows with the logarithm of the
    longest path.  Between rounds the links lie in the shared folder.
    """
    a, b = links.columns
    edges = keep(links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where("a < b").distinct())
    summary = None
    while True:
        # the number of links and a sum over them change whenever a link does
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == summary or now[0] == 0:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("root")).union(
                edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())
        summary = now
        edges = keep(_stars(edges))
