"""Shards by a k-d tree: near equal bytes, gapless slots, and rows that are hard to split."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pytest

from meterflow.llm.sharding import shard


def rows():
    # Texts are made up.  One source holds most rows, and a third of them are copies of one text.
    rng = random.Random(8)
    out = []
    for doc_id in range(4000):
        text = "the same text" if doc_id % 3 == 0 else "é" * rng.randint(0, 60)
        out.append((doc_id, text, "hot" if doc_id % 10 else f"s{doc_id % 70}", "en", "x", doc_id))
    return out + [(5000, None, None, None, None, None), (5001, "", "s1", None, "", 1), out[5], out[5], (None, "no id", None, "nl", "x", 2)]


@pytest.mark.parametrize("shards", [1, 7, 24])
def test_shards_are_near_equal_and_whole(spark, shards):
    docs = spark.createDataFrame(rows(), "doc_id long, text string, source string, lang string, size string, shard long").repartition(5)
    found = shard(docs, shards).collect()
    expected = Counter((r[0], len((r[1] or "").encode()) + 8, zlib.crc32((r[1] or "").encode())) for r in rows())
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == expected
    sizes, slots = Counter(), defaultdict(list)
    for r in found:
        assert (r.law, r.grown_shard) == ("bytes", None)
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert sorted(sizes) == list(range(shards))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in found)
    assert all(sorted(numbers) == list(range(len(numbers))) for numbers in slots.values())


def test_few_or_no_documents(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    assert sorted(r.doc_id for r in shard(docs).collect()) == [1, 2]
    assert shard(docs.where("false")).count() == 0
