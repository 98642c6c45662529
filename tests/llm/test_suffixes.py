"""Repeated passages against a comparison of all windows."""

from __future__ import annotations

import random

import pytest

from meterflow.llm.suffixes import repeated_passages


@pytest.mark.parametrize("length", [6, 50])
def test_matches_are_exact_and_complete(spark, length):
    rng = random.Random(length)
    words = [f"w{i}" for i in range(400)]
    passages = [" ".join(rng.choices(words, k=rng.randint(length - 1, 3 * length))) for _ in range(8)]
    texts = {1: None, 2: "", 3: "one two", 4: "again " * 500, 5: passages[0], 6: "a b " * 40}
    for i in range(20, 90):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 70))) for _ in range(3)]
        texts[i] = " ".join(x for p in parts for x in (p, rng.choice(passages)))
    texts |= {200: texts[30], 201: texts[30]}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, start int")
    split = {i: (t or "").split() for i, t in texts.items()}
    covered = set()
    for m in repeated_passages(docs, length).collect():
        assert m.n_words >= length and (m.match_id, m.match_start) < (m.doc_id, m.start)
        here, there = split[m.doc_id][m.start :], split[m.match_id][m.match_start :]
        assert here[: m.n_words] == there[: m.n_words]
        assert here[m.n_words : m.n_words + 1] != there[m.n_words : m.n_words + 1] or len(here) == m.n_words
        assert 0 in (m.start, m.match_start) or split[m.doc_id][m.start - 1] != split[m.match_id][m.match_start - 1]
        covered.update((m.doc_id, m.start + i) for i in range(m.n_words - length + 1))
    seen, expected = set(), set()
    for i, found in sorted(split.items()):
        for at in range(len(found) - length + 1):
            run = tuple(found[at : at + length])
            if run in seen:
                expected.add((i, at))
            seen.add(run)
    assert covered == expected


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(map(str, range(60)))
    docs = spark.createDataFrame([(3, text), (3, text), (None, text)], "doc_id long, text string")
    found = sorted(((r.doc_id, r.n_words, r.match_id) for r in repeated_passages(docs).collect()), key=str)
    assert found == [(3, 60, 3), (None, 60, 3)]
    assert repeated_passages(docs.where("false")).count() == 0


def test_matches_go_on_past_a_closer_copy(spark):
    words = [f"w{i}" for i in range(1000)]
    near = [*words[:60], "other", *words[61:700], "other", *words[701:]]
    docs = spark.createDataFrame([(2, " ".join(words)), (56, " ".join(near)), (188, " ".join(words))], "doc_id long, text string")
    found = [tuple(r) for r in repeated_passages(docs).collect()]
    assert len(found) == len(set(found))
    assert (188, 0, 1000, 2, 0) in found
    assert {r for r in found if r[0] == 56} == {(56, 0, 60, 2, 0), (56, 61, 639, 2, 61), (56, 701, 299, 2, 701)}
