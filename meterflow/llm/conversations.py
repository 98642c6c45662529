"""The tree of shared openings of conversations.

A node stands for a sequence of turns with which conversations start; its members are
those conversations.  Each turn becomes an id of 16 bytes, and a conversation the string
of its ids.  The strings are dealt into ranges, and each task builds an adaptive radix
tree (``radixtree``) of its range, in which only depths of whole turns are nodes.

Two ranges can only share nodes on the way to their first or last string.  Those few are
merged in a second step, so a turn with which very many conversations open is still
divided among tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.radixtree import RadixTree
from meterflow.session import ship_package
from meterflow.sources.store import stage

ID_BYTES = 16
# Bytes of an id that hold the length of its text.
LENGTH_BYTES = 4

# Distinct conversations in a tree; a task holds one tree.
CONVERSATIONS_A_TREE = 50_000
# Conversation ids that are joined to one text before they reach the task that hashes them.
IDS_A_CHUNK = 8192

_NODE = "conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_bytes long, ends_sha256 string"
_PART = f"{_NODE}, parent_conv_id long, path binary, parent_path binary, n_bytes long"


def turn_ids(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 1) and ``turn_id`` of every turn.

    Turns are ordered by ``turn``, null first, then by role and text; a null role or text is
    empty.  Rows without a ``conv_id`` belong to no conversation and are left out.  An id starts
    with the text's length in UTF-8 bytes, as a big-endian number.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)), 1, 2 * (ID_BYTES - LENGTH_BYTES))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), role, text)
    placed = turns.where("conv_id is not null").withColumn("place", F.row_number().over(order))
    return placed.select("conv_id", "place", F.unhex(F.concat(F.lpad(F.hex(F.octet_length(text)), 2 * LENGTH_BYTES, "0"), digest)).alias("turn_id"))


def _hash_ids(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The SHA-256 of each code's chunks, joined by commas; the chunks of a code follow each other in order."""
    code, digest = None, None
    for frame in frames:
        done = []
        for now, chunk in zip(frame["code"], frame["ids"]):
            if now == code:
                digest.update(b"," + chunk.encode())
                continue
            if code is not None:
                done.append((code, digest.hexdigest()))
            code, digest = now, hashlib.sha256(chunk.encode())
        yield pd.DataFrame(done, columns=["code", "ends"])
    if code is not None:
        yield pd.DataFrame([(code, digest.hexdigest())], columns=["code", "ends"])


def distinct_conversations(ids: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Each sequence of turns once: ``key``, ``conv_id`` (the smallest), ``n_convs``, and ``ends``, the SHA-256 of all ids."""
    whole = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "turn_id"))), lambda x: F.hex(x.turn_id)), "")
    keys = ids.groupBy("conv_id").agg(F.unhex(whole).alias("key"))
    keys = conv_ids.where("conv_id is not null").select("conv_id").distinct().join(keys, "conv_id", "left")
    keys = keys.select("conv_id", F.coalesce("key", F.lit(b"")).alias("key"))
    keys = stage(keys.withColumn("code", F.md5("key")), "conversations")
    chunks = keys.groupBy("code", F.floor(F.col("conv_id") / IDS_A_CHUNK).alias("chunk")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",").alias("ids")
    )
    ends = chunks.repartition("code").sortWithinPartitions("code", "chunk").mapInPandas(_hash_ids, "code string, ends string")
    once = keys.groupBy("code", "key").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    return once.join(ends, "code").drop("code")


def tree_nodes(conversations: Iterable[tuple[bytes, int, int, str]]) -> Iterator[tuple]:
    """The nodes of one range of conversations, as rows of ``_PART``.

    A node on the way to the range's first or last string has a ``path``, a hash of its ids; its
    sums then leave out nodes that have a ``path`` themselves.  Other nodes are complete.
    """
    tree, low, high = RadixTree(), None, None
    for key, *value in conversations:
        tree.insert(key, (key, *value))
        low, high = key if low is None else min(low, key), key if high is None else max(high, key)
    # What is below a node: a string through it, members, smallest id, leaves, saved bytes, and the rows of its topmost nodes.
    sums: dict[int, tuple] = {}
    for node, start, end in tree.from_leaves():
        under = [sums.pop(id(child)) for child in node.children()]
        if node.value:
            under.append((node.value[0], node.value[2], node.value[1], 0, 0, []))
        key, members, first = under[0][0], sum(x[1] for x in under), min(x[2] for x in under)
        leaves, saved, tops = sum(x[3] for x in under), sum(x[4] for x in under), [row for x in under for row in x[5]]
        has_below = any(node.children())
        for depth in range(end - end % ID_BYTES, start, -ID_BYTES):
            ends = node.value[3] if node.value and depth == end else None
            length = int.from_bytes(key[depth - ID_BYTES : depth][:LENGTH_BYTES]) if depth else 0
            path = key[:depth]
            if low.startswith(path) or high.startswith(path):
                code = hashlib.md5(path).digest()
                above = hashlib.md5(key[: depth - ID_BYTES]).digest() if depth else None
                for row in tops:
                    yield (*row, None, None, code, None)
                yield first, depth // ID_BYTES, members, len(tops), leaves, saved, ends, None, code, above, length
                leaves, saved, tops = 0, 0, []
            else:
                for row in tops:
                    yield (*row, first, None, None, None)
                leaves, saved = leaves if has_below else 1, saved + (members - 1) * length
                tops = [(first, depth // ID_BYTES, members, len(tops), leaves, saved, ends)]
            has_below = True
        sums[id(node)] = key, members, first, leaves, saved, tops


def _trees(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [field.split()[0] for field in _PART.split(", ")]
    rows = (row for frame in frames for row in frame[["key", "conv_id", "n_convs", "ends"]].itertuples(index=False, name=None))
    out = []
    for node in tree_nodes(rows):
        out.append(node)
        if len(out) == 10_000:
            yield pd.DataFrame(out, columns=names, dtype=object)
            out = []
    yield pd.DataFrame(out, columns=names, dtype=object)


def _complete(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of merged nodes over all nodes below them, and their parents' ids.

    Their number follows that of the ranges and the depth of one conversation in each, not the conversations.
    """
    nodes = {row.path: row._asdict() | {"parent_conv_id": None} for frame in frames for row in frame.itertuples(index=False)}
    for node in sorted(nodes.values(), key=lambda x: -x["depth"]):
        node["n_leaves"] += node["n_children"] == 0
        node["saved_bytes"] += (node["n_convs"] - 1) * node["n_bytes"]
        if above := nodes.get(node["parent_path"]):
            node["parent_conv_id"] = above["conv_id"]
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_bytes"] += node["saved_bytes"]
    yield pd.DataFrame(nodes.values(), columns=[field.split()[0] for field in _PART.split(", ")], dtype=object)


def prefix_tree(ids: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """A row for each distinct sequence of turns with which conversations start, the empty one included.

    ``ids`` comes from ``turn_ids``; ``conv_ids`` names all conversations in ``conv_id``, also those
    without turns.  A task holds the ids of one conversation at a time, 16 bytes a turn, and those of
    ``CONVERSATIONS_A_TREE`` distinct conversations.  Returns

    * ``conv_id``: the smallest member; with ``depth``, the number of turns, it names the node
    * ``parent_conv_id``: that of the parent, null at the root
    * ``n_convs``, ``n_children``, ``n_leaves``: members, children, and nodes without children in the subtree
    * ``saved_bytes``: what storing each node's last text once saves in the subtree, in UTF-8 bytes
    * ``ends_sha256``: SHA-256 of the ids of members without further turns, ascending, joined by commas

    No conversations give no rows.  Copies of a conversation share all nodes.
    """
    spark = ids.sparkSession
    ship_package(spark)
    distinct = stage(distinct_conversations(ids, conv_ids), "distinct")
    ranges = max(spark.sparkContext.defaultParallelism, distinct.count() // CONVERSATIONS_A_TREE + 1)
    parts = stage(distinct.repartitionByRange(ranges, "key").mapInPandas(_trees, _PART), "trees")
    edges = parts.where("path is not null").groupBy("path").agg(
        *(F.min(c).alias(c) for c in ("conv_id", "depth", "parent_path", "n_bytes", "ends_sha256")),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")),
    )
    edges = stage(edges.repartition(1).mapInPandas(_complete, _PART), "edges")
    above = edges.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("above"))
    inner = parts.where("path is null").join(above, "parent_path", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    ends = F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")
    return edges.select(*columns, ends).unionByName(inner.select(*columns, ends))
