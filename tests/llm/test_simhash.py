"""SimHash groups against all pairs of fingerprints."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from meterflow.llm import simhash


def slow_fingerprint(text: str | None, length: int = 4) -> int:
    found = (text or "").encode().lower().split()
    shingles = [b" ".join(found[i : i + length]) for i in range(max(1, len(found) - length + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints: list[int], radius: int) -> list[int]:
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= radius and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("text", [None, "", " \n", "One", "A b c", "a a a a a a", "É é\x0bx\x1cy B", "w " * 70000])
def test_fingerprint(text):
    expected = slow_fingerprint(text)
    assert simhash.fingerprint(None if text is None else text.encode()) == expected


def test_links_connect_all_near_fingerprints(spark, monkeypatch):
    # Few variants at once, so that tasks halve their work too.
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(150)}
    for center in list(prints)[:12]:
        at = center
        for _ in range(20):
            at ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
            prints.add(at)
    prints = sorted(prints)
    as_long = [int(np.uint64(p).view(np.int64)) for p in prints]
    for limit in (simhash.MAX_VARIANTS, 3000):
        monkeypatch.setattr(simhash, "MAX_VARIANTS", limit)
        pairs = [[], []]
        for a, b in simhash._meet(np.array(prints, np.uint64), np.full(len(prints), 2), 64):
            near = np.bitwise_count(a ^ b) <= 4
            assert near.all()
            pairs[0] += a.tolist()
            pairs[1] += b.tolist()
        assert components(prints, zip(*pairs)) == slow_groups(prints, 4)
    links = simhash.near_links(spark.createDataFrame([(p,) for p in as_long], "fingerprint long"), 4, 6).collect()
    assert components(as_long, [(r.a, r.b) for r in links]) == slow_groups(prints, 4)


def components(nodes, links) -> list[int]:
    at = {n: i for i, n in enumerate(nodes)}
    group = list(range(len(nodes)))
    for a, b in links:
        low, high = sorted((group[at[a]], group[at[b]]))
        group = [low if g == high else g for g in group]
    return group


def rows():
    rng = random.Random(5)
    long = " ".join(f"w{rng.randrange(500)}" for _ in range(400))
    edited = long.replace("w7 ", "w8 ", 1)
    texts = [None, "", " ", "one two three four five", "ONE two  three four\nfive", long, edited, long, "other words here " * 9]
    return [(i, t, "x", i) for i, t in enumerate(texts)] + [(3, texts[3], "x", 3), (None, long, None, None), (None, "alone with no id", None, 1)]


def test_groups_and_survivors(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, text string, component_id string, root int")
    found = simhash.near_duplicates(docs).collect()
    data = rows()
    assert len(found) == len(data)
    prints = [slow_fingerprint(r[1]) for r in data]
    groups = slow_groups(prints, 4)
    lowest = {g: min((r[0] for r, h in zip(data, groups) if h == g and r[0] is not None), default=None) for g in groups}
    expected = sorted(((r[0], f"{p:016x}", lowest[g]) for r, p, g in zip(data, prints, groups)), key=str)
    assert sorted(((r.doc_id, r.fingerprint, r.component_id) for r in found), key=str) == expected
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted(set(lowest.values()), key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
    assert simhash.keep_one_of_each(docs).count() == 0
