"""Benchmark leaks: exact edit distances, and recall on passages edited on purpose."""

from __future__ import annotations

import random
import time

import numpy as np

from meterflow.llm import decontamination as dc


def slow_distance(item, text) -> int:
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        last, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(last[j - 1] + (word != other), last[j] + 1, row[-1] + 1))
    return min(row)


def test_exact_distance_and_place():
    rng = random.Random(1)
    for _ in range(200):
        item = np.array(rng.choices(range(1, 6), k=rng.randint(1, 12)), np.uint64)
        text = np.array(rng.choices(range(1, 6), k=rng.randint(1, 25)), np.uint64)
        edits, start, end = dc._best_place(item, text)
        assert edits == slow_distance(item.tolist(), text.tolist())
        assert slow_distance(text[start:end].tolist(), item.tolist()) <= edits or start == end


def edited(words: list[str], edits: int, rng: random.Random) -> list[str]:
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        change = rng.choice(["swap", "add", "drop"])
        if change == "drop":
            words.pop(at)
        else:
            words[at : at + (change == "swap")] = [f"new{rng.random()}"]
    return words


def test_finds_edited_items_and_nothing_else(spark):
    # Items, documents and leaks are made up for the test.
    rng = random.Random(4)
    words = [f"w{i}" for i in range(200)]
    items = {i: rng.choices(words, k=rng.randint(15, 60)) for i in range(60)}
    docs, leaked = [(0, None), (1, ""), (2, " "), (3, " ".join(rng.choices(words, k=40_000)))], set()
    for doc_id in range(10, 310):
        parts = rng.choices(words, k=rng.randint(0, 80))
        if doc_id % 3:
            item = rng.randrange(60)
            parts += edited(items[item], rng.randint(0, len(items[item]) // 5), rng) + rng.choices(words, k=rng.randint(0, 80))
            leaked.add((doc_id, item))
        docs.append((doc_id, " ".join(parts).replace("w1 ", "W1\n")))
    docs.append(docs[-1])
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(99, None), (98, "w1"), (None, "w2")], "item_id long, text string")
    found = dc.find_leaks(table, benchmark).collect()
    texts = {d: (t or "").lower().split() for d, t in docs}
    pairs = {(r.doc_id, r.item_id) for r in found}
    assert len(leaked & pairs) >= 0.98 * len(leaked)
    items |= {98: ["w1"], None: ["w2"]}
    assert pairs >= {(d, i) for d, words in texts.items() for i in (98, None) if items[i][0] in words}
    assert all(slow_distance(items[i], texts[d]) <= len(items[i]) // 5 for d, i in pairs)
    clean = {r.doc_id for r in dc.without_leaks(table, benchmark).collect()}
    assert clean == set(texts) - {d for d, _ in pairs}
    assert dc.find_leaks(table, benchmark.where("false")).count() == 0
    assert dc.without_leaks(table, benchmark.where("false")).count() == len(docs)


def test_every_copy_in_a_row_is_found(spark):
    # Items and documents are made up for the test.
    item = [f"w{i}" for i in range(20)]
    docs = spark.createDataFrame([(1, " ".join(["a", *item, *item, "b", *item[:9], "new", *item[10:]]))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, " ".join(item))], "item_id long, text string")
    found = sorted((r.start, r.n_words, r.edits) for r in dc.find_leaks(docs, benchmark).collect())
    assert found == [(1, 20, 0), (21, 20, 0), (42, 20, 1)]


def test_items_without_id_with_the_same_id_and_short_ones(spark):
    # Items and documents are made up for the test.
    some, other, short = ([f"{name}{i}" for i in range(n)] for name, n in (("a", 12), ("b", 12), ("c", 4)))
    docs = spark.createDataFrame(
        [(1, " ".join(["x", *some])), (2, " ".join(other)), (3, " ".join(["x", "y", *short])), (4, "c0 c1 c3")], "doc_id long, text string"
    )
    rows = [(7, " ".join(some)), (7, " ".join(other)), (None, " ".join(other)), (8, " ".join(short)), (9, " ")]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    found = {tuple(r) for r in dc.find_leaks(docs, benchmark).collect()}
    assert found == {(1, 7, 1, 12, 0), (2, 7, 0, 12, 0), (2, None, 0, 12, 0), (3, 8, 2, 4, 0)}
    assert [r.doc_id for r in dc.without_leaks(docs, benchmark.where("item_id = 8")).collect()] == [1, 2, 4]


def test_short_items_with_one_edit(spark):
    # Items and documents are made up for the test.
    rng = random.Random(8)
    words = [f"w{i}" for i in range(12)]
    items = {n: rng.choices(words, k=n) for n in (3, 4, 5, 6, 7)}
    texts = {d: rng.choices(words, k=rng.randint(0, 30)) for d in range(150)}
    texts |= {200 + d: ["x", *edited(items[5 + d % 3], 1, rng), "y"] for d in range(60)}
    docs = spark.createDataFrame([(d, " ".join(t)) for d, t in texts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in dc.find_leaks(docs, benchmark).collect()}
    assert found == {(d, i) for d, text in texts.items() for i, item in items.items() if slow_distance(item, text) <= (i > 4)}


def test_very_many_repeats_take_seconds(spark):
    # A made-up item repeated 100,000 times, and one with an edit in every copy.
    item = [f"w{i}" for i in range(20)]
    docs = spark.createDataFrame([(1, " ".join(item * 100_000)), (2, " ".join([*item[:9], "new", *item[10:]] * 2_000))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, " ".join(item))], "item_id long, text string")
    started = time.monotonic()
    counts = dc.find_leaks(docs, benchmark).groupBy("doc_id").count().collect()
    assert dict(map(tuple, counts)) == {1: 100_000, 2: 2_000}
    assert time.monotonic() - started < 60
