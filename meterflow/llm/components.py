"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.sources.store import discard, stage


def _stars(edges: DataFrame) -> DataFrame:
    """One contraction: every node moves closer to the smallest node it can reach.

    ``edges`` link a node ``u`` to a smaller one, ``v``.  First each node's
    larger neighbours are linked to the smallest node around it, then its
    smaller ones.  Minima are aggregated before the shuffle, so a node with
    very many links costs no more than the links themselves.
    """
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("low"))
    large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
    lowest = large.groupBy("u").agg(F.min("v").alias("low"))
    small = large.join(lowest, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return small.unionByName(lowest.select("u", F.col("low").alias("v"))).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``root`` of every linked node that isn't the smallest of its component.

    The number of rounds grows with the logarithm of the longest chain.
    Each round's links are written to the shared checkpoint folder.
    """
    ends = F.greatest(left, right).alias("u"), F.least(left, right).alias("v")
    edges, before = stage(links.select(*ends).where("u <> v").distinct(), "links"), None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before, last = now, edges
        edges = stage(_stars(last), "links")
        discard(last)
