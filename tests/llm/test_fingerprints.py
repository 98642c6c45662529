"""Rare-window fingerprints: entropy against a plain count, likeness against known overlap."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from meterflow.llm import fingerprints as fp


def test_entropy_of_every_window():
    data = random.Random(1).choices(b"aabcdefgh \n", k=700) + [7] * 300 + list(range(256))
    levels = fp.entropy_levels(np.array(data, np.uint8))
    assert len(levels) == len(data) - fp.WINDOW + 1
    for at, level in enumerate(levels):
        counts = Counter(data[at : at + fp.WINDOW]).values()
        entropy = -sum(c / fp.WINDOW * math.log2(c / fp.WINDOW) for c in counts)
        assert abs(level - entropy / math.log2(fp.WINDOW) * fp.LEVELS) <= 1


def test_likeness_follows_shared_text(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(3000)]

    def text(n):
        return " ".join(rng.choices(words, k=n))

    rows = [(None, ""), ("", None), ("short", "short"), ("short", "other"), ("x" * 5000, "x" * 5000), ("é", "è"), ("a" * 31, "a" * 32)]
    expected = [1.0, 1.0, 1.0, 0.0, 1.0, 0.0, None]
    for n in (100, 1000, 9000):
        a, b = text(n), text(n)
        rows += [(a, a), (a, b), (a, a[: len(a) // 2] + b[len(b) // 2 :])]
        expected += [1.0, 0.0, 0.5]
    docs = spark.createDataFrame([(i, *r, 0) for i, r in enumerate(rows)], "doc_id long, text string, other string, fingerprint int")
    ranks = fp.rarity(docs)
    assert sorted(ranks) == list(range(fp.LEVELS + 1))
    prints = docs.select("doc_id", fp.fingerprint(F.col("text"), ranks).alias("a"), fp.fingerprint(F.col("other"), ranks).alias("b"))
    for row in prints.withColumn("near", fp.likeness("a", "b")).collect():
        assert 0 <= row.near <= 1
        if expected[row.doc_id] is not None:
            assert abs(row.near - expected[row.doc_id]) < 0.15, row.doc_id
    assert fp.rarity(docs.where("false")) == list(range(fp.LEVELS + 1))
