"""Temperature mixing: exponents against a fine grid, schedules against their own promises."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from meterflow.llm import mixing

SHARES = [0.6, 0.25, 0.1, 0.04, 0.01]


def weights(exponent: float) -> list[float]:
    powers = [s**exponent for s in SHARES]
    return [p / sum(powers) for p in powers]


@pytest.mark.parametrize("limit", [1.0, 1.5, 4.0, 1000.0])
def test_lowest_exponent_within_the_repeats(spark, limit):
    sources = spark.createDataFrame([(s,) for s in SHARES], "share double")

    def most(exponent):
        repeats = [w / s for w, s in zip(weights(exponent), SHARES)]
        return max(repeats) / min(repeats)

    expected = min(e for e in (n / 10_000 for n in range(10_001)) if most(e) <= limit + 1e-9)
    assert mixing.exponent_for(sources, limit) == pytest.approx(expected, abs=2e-4)


def test_highest_exponent_with_the_entropy(spark):
    sources = spark.createDataFrame([(s,) for s in SHARES], "share double")
    found = weights(mixing.exponent_for(sources, 2.0, min_entropy=1.4))
    assert -sum(w * math.log(w) for w in found) == pytest.approx(1.4, abs=1e-4)


def rows():
    sizes = {"web": 600, "books": 90, "code": 40, None: 15, "": 5}
    out, doc_id = [], 0
    for source, count in sizes.items():
        for _ in range(count):
            out.append((doc_id, "some words of text " * (1 + doc_id % 7), source, 1.0, "x"))
            doc_id += 1
    # Blank and missing texts, a very long one, repeated rows and rows without an id.
    out += [(9000, None, "web", None, None), (9001, " \n", "web", 1.0, ""), (9002, "w " * 3000, "web", 2.0, "x")]
    return out + [out[0], out[0], (None, "no id", "code", 1.0, "x"), (None, None, None, None, None)]


def test_schedule(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, text string, source string, weight double, block string")
    read = mixing.mix_schedule(docs, max_repeats=2.0, block_tokens=2000).collect()
    times, tokens, blocks, share = Counter(), Counter(), defaultdict(list), {}
    for r in read:
        times[r.doc_id, r["pass"]] += 1
        tokens[r.source] += r.tokens
        blocks[r.block].append(r.position)
        share[r.source] = r.weight
    given = Counter(r[0] for r in rows())
    assert all(times[doc_id, 0] == count for doc_id, count in given.items())
    assert max(number for _, number in times) <= 1
    assert all(sorted(places) == list(range(len(places))) for places in blocks.values())
    assert sum(share.values()) == pytest.approx(1)
    total = sum(tokens.values())
    assert all(tokens[s] / total == pytest.approx(w, abs=0.02) for s, w in share.items())


def test_mixed_documents_keep_their_columns(spark):
    schema = "doc_id long, text string, source string, repeats double, start string"
    docs = spark.createDataFrame(rows(), schema)
    mixed = mixing.mix_documents(docs, max_repeats=2.0)
    assert mixed.schema.simpleString() == docs.schema.simpleString()
    found, given = Counter(map(tuple, mixed.collect())), Counter(rows())
    assert found.keys() == given.keys()
    assert all(given[row] <= found[row] <= 2 * given[row] for row in given)
    assert mixing.mix_documents(docs.where("false")).count() == 0
    assert mixing.mix_schedule(docs.where("false")).count() == 0


def test_last_place_of_a_source_is_used(spark):
    drawn = spark.createDataFrame([("=web", 0, 1 - 2.0**-40)], "mix_source string, mix_slice long, mix_place double")
    tokens = drawn.selectExpr("mix_source", "mix_slice", "5L as tokens")
    plan = mixing.mixing_plan(tokens, 2.0, None, None)
    assert [r.mix_pass for r in mixing._repeated(drawn, plan).collect()] == [0]
