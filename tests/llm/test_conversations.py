"""The tree of shared openings against one built from plain tuples; the radix tree against a dict."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from meterflow.llm import conversations
from meterflow.llm.radixtree import INDEXED_LAYOUT, RadixTree

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def expected(rows, conv_ids):
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for conv in conv_ids:
        whole = tuple(x[2:] for x in sorted(turns[conv]))
        for depth in range(len(whole) + 1):
            members[whole[:depth]].append((conv, len(whole) == depth))
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def under(path):
        return [path] + [x for child in children[path] for x in under(child)]

    found = []
    for path, of in members.items():
        below = under(path)
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x)
        ends = ",".join(str(c) for c, end in sorted(of) if end)
        found.append(
            (min(of)[0], len(path), min(members[path[:-1]])[0] if path else None, len(of), len(children[path]))
            + (sum(not children[x] for x in below), saved, hashlib.sha256(ends.encode()).hexdigest())
        )
    return sorted(found, key=str)


def made_up_turns():
    """Made-up chats that share openings of any length, some of them whole."""
    rng = random.Random(4)
    rows = []
    for conv in range(400):
        for turn in range(rng.choice([0, 1, 2, 3, 5, 40])):
            text = rng.choice(["hello", "hello", "", None, "été"]) if turn % 7 else "hi"
            rows.append((conv, rng.choice([turn, turn, None]) if turn < 2 else turn, rng.choice(["user", "user", None]), text, "x"))
    return rows + rows[:30] + [(None, 1, "user", "nobody's", "x")]


def test_same_as_tree_of_tuples(spark):
    rows = made_up_turns()
    turns, conv_ids = spark.createDataFrame(rows, SCHEMA), spark.range(400).toDF("conv_id")
    found = conversations.prefix_tree(conversations.turn_ids(turns), conv_ids)
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows, range(400))


def test_copies_and_few_conversations(spark):
    """Made-up chats: one in many copies, one that continues it, and one without turns."""
    rows = [(c, t, "user", f"turn {t}", "") for c in range(50) for t in range(3)] + [(7, 3, "user", "more", "")]
    conv_ids = [*range(50), 99]
    found = conversations.prefix_tree(conversations.turn_ids(spark.createDataFrame(rows, SCHEMA)), spark.createDataFrame([(c,) for c in conv_ids], "conv_id long"))
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows, conv_ids)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert conversations.prefix_tree(conversations.turn_ids(turns), turns).count() == 0


@pytest.mark.parametrize("fanout", [3, 14, INDEXED_LAYOUT, 256])
def test_radix_tree_keeps_every_key(fanout):
    rng = random.Random(fanout)
    keys = {bytes(rng.randrange(fanout) for _ in range(rng.randrange(6))) for _ in range(3000)} | {b"", b"\0" * 500}
    tree = RadixTree()
    for n, key in enumerate(keys):
        tree.insert(key, (n, key))
    ends = {node.value: end for node, _, end in tree.from_leaves() if node.value}
    assert ends == {(n, key): len(key) for n, key in enumerate(keys)}
    for node, _, _ in tree.from_leaves():
        assert node.value or sum(1 for _ in node.children()) > 1
