"""The quality classifier on held-out documents that are made up for the test."""

from __future__ import annotations

import random

from meterflow.llm import quality as ql


def made_up(n: int, seed: int) -> list[tuple]:
    """Invented documents with their labels: every fifth is noisy, every seventh abusive."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("bcdfglmnprst", k=1) + rng.choices("aeiou", k=1) + rng.choices("abcdefghilmnoprstu", k=4)) for _ in range(900)]
    rows = []
    for i in range(n):
        words = rng.choices(vocabulary, k=rng.randint(15, 300))
        good, toxic = 1, 0
        if i % 5 == 0:
            good = 0
            words = rng.choice([[w.upper() for w in words], [w + "%%%" for w in words], [w for w in words for _ in range(9)], [x for w in words for x in (w, "|")]])
        elif i % 7 == 0:
            toxic = 1
            for _ in range(4):
                words.insert(rng.randrange(len(words)), rng.choice(["zonkers", "quizzle", "wubbly"]))
        rows.append((i, " ".join(words), good, toxic))
    return rows


def test_held_out_accuracy(spark):
    rows = made_up(900, 1)
    docs = spark.createDataFrame([r[:2] + ("x",) for r in rows] + [(None, None, None), (5000, "", "x")], "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(r[0], *r[2:]) for r in rows if r[0] % 3 == 0] + [(None, 1, 0), (7000, 0, 0)], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r.keep for r in ql.score_documents(docs, labels).collect()}
    assert len(found) == len(rows) + 2 and found[None] and found[5000]
    unseen = [r for r in rows if r[0] % 3]
    right = sum(found[i] == bool(good and not toxic) for i, _, good, toxic in unseen)
    assert right >= 0.98 * len(unseen)
    kept = ql.good_documents(docs, labels)
    assert kept.columns == docs.columns and kept.count() == sum(found.values())


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "one fine text"), (1, "one fine text"), (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert ql.score_documents(docs, labels).where("keep").count() == 3
    assert ql.score_documents(docs.where("false"), labels).count() == 0


def test_accuracies_come_out_of_overlapping_votes():
    # Bad documents, a fifth of all, draw two of three votes each; good ones hardly any.
    likely = ql.posteriors({0b000: 8000, 0b011: 700, 0b101: 700, 0b110: 600, 0b001: 8}, {})
    assert likely[0b000] < 0.1 and min(likely[v] for v in (0b011, 0b101, 0b110)) > 0.99
    assert ql.posteriors({}, {}) == {}
