"""Shards of near equal bytes, by a k-d tree over document metadata.

The tree starts as one node with all documents.  A node that is to become
``n`` shards is cut along its widest metadata dimension, at the weighted
quantile that leaves each side bytes in proportion to its shards, until every
leaf is one shard of the target size.

Cuts come from byte histograms that Spark aggregates for all nodes of a level
at once; only those histograms, a few thousand rows each, reach the driver.
Positions along a dimension end in bits of the text's hash, so that a value
shared by many documents can be cut as finely as any other, and equal texts
with equal metadata lie next to each other.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.numbering import numbered
from meterflow.sources.store import stage

DIMENSIONS = ("size_at", "source_at", "lang_at")
# Bits of a position that tell the metadata value, and those that tell documents apart.
VALUE_BITS, TIE_BITS, BIN_BITS = 12, 48, 11


@dataclass
class Node:
    """Documents that are to become ``shards`` shards, from number ``first`` on."""

    first: int
    shards: int
    dimension: str = ""
    cut: int = 0
    sides: tuple[Node, ...] = ()

    def leaf(self, ready: bool = True) -> Column:
        """The first shard number of the leaf that a document falls into."""
        if not self.sides:
            return F.lit(self.first)
        low, high = self.sides
        return F.when(F.col(self.dimension) < self.cut, low.leaf()).otherwise(high.leaf())

    def leaves(self) -> list[Node]:
        return [leaf for side in self.sides for leaf in side.leaves()] if self.sides else [self]


def _points(docs: DataFrame) -> DataFrame:
    """Size, checksum and position in each dimension; nulls have a place of their own."""
    tie = F.shiftleft(F.xxhash64("text").bitwiseAND(2**36 - 1), 12) + F.xxhash64("doc_id").bitwiseAND(2**12 - 1)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8

    def at(value: Column) -> Column:
        return F.shiftleft(value.cast("long"), TIE_BITS) + tie

    def named(column: str) -> Column:
        return F.xxhash64(column).bitwiseAND(2**VALUE_BITS - 1) if column in docs.columns else F.lit(0)

    return docs.select(
        "doc_id",
        size.alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        at(F.least(F.lit(2**VALUE_BITS - 1), F.floor(F.log2(size.cast("double")) * 100))).alias("size_at"),
        at(named("source")).alias("source_at"),
        at(named("lang")).alias("lang_at"),
    )


def _cut(points: DataFrame, root: Node, nodes: list[Node], slack: float) -> None:
    """Cut every given node in two."""
    leaf = root.leaf()
    spans = [F.struct(F.min(d).alias("low"), F.max(d).alias("high")).alias(d) for d in DIMENSIONS]
    found = {r["leaf"]: r for r in points.groupBy(leaf.alias("leaf")).agg(F.sum("size").alias("size"), *spans).collect()}
    search = {}
    for node in nodes:
        row = found.get(node.first)
        low_shards = node.shards // 2
        node.dimension = max(DIMENSIONS, key=lambda d: (row[d]["high"] >> TIE_BITS) - (row[d]["low"] >> TIE_BITS)) if row else DIMENSIONS[0]
        node.sides = Node(node.first, low_shards), Node(node.first + low_shards, node.shards - low_shards)
        if row:
            # low, high: where the cut may lie; missing: bytes still to go to the low side from there.
            search[node.first] = [node, row[node.dimension]["low"], row[node.dimension]["high"] + 1, row["size"] * low_shards / node.shards]
    while search:
        case, low, shift = F.when(F.lit(False), 0), F.when(F.lit(False), 0), F.when(F.lit(False), 0)
        for first, (node, start, end, _) in search.items():
            here = (leaf == first) & F.col(node.dimension).between(start, end - 1)
            case = case.when(here, F.col(node.dimension))
            low, shift = low.when(here, F.lit(start)), shift.when(here, F.lit(max(0, (end - start - 1).bit_length() - BIN_BITS)))
        bins = points.select(leaf.alias("leaf"), "size", case.alias("at"), low.alias("low"), shift.alias("shift")).where("at is not null")
        bins = bins.groupBy("leaf", F.expr("shiftright(at - low, shift)").alias("bin")).agg(F.sum("size").alias("size")).collect()
        weights = defaultdict(list)
        for row in sorted(bins):
            weights[row["leaf"]].append((row["bin"], row["size"]))
        for first, (node, start, end, missing) in list(search.items()):
            width = 1 << max(0, (end - start - 1).bit_length() - BIN_BITS)
            for number, size in weights[first]:
                if size >= missing:
                    break
                missing -= size
            node.cut = start + number * width + (width if size - missing < missing else 0)
            if width == 1 or min(missing, size - missing) <= slack:
                del search[first]
            else:
                search[first] = [node, start + number * width, min(end, start + (number + 1) * width), missing]


def shard(docs: DataFrame, shards: int = 24) -> DataFrame:
    """The shard of every document, with shards of near equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``,
    ``law`` ('bytes'), ``shard`` (0 to ``shards`` - 1), ``slot`` (0, 1, 2 and on
    within the shard) and ``grown_shard`` (null: shards change with the corpus),
    one row for each input row.  A null text has no bytes.  An empty table gives
    an empty result; with fewer documents than shards, some shards are empty.
    """
    points = stage(_points(docs), "points")
    root = Node(0, shards)
    slack = (points.agg(F.sum("size")).first()[0] or 0) / shards / 2000
    while nodes := [leaf for leaf in root.leaves() if leaf.shards > 1]:
        _cut(points, root, nodes, slack)
    placed = points.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), root.leaf().cast("int").alias("shard"))
    return numbered(placed, "shard", "slot").withColumn("grown_shard", F.lit(None).cast("int"))
