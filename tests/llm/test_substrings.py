"""Removed passages against a comparison of all windows."""

from __future__ import annotations

import random

import pytest

from meterflow.llm.substrings import without_repeats


def slow_removal(rows: list[tuple], window: int) -> list[tuple]:
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] or "")):
        found = (text or "").encode().split()
        gone = set()
        for at in range(len(found) - window + 1):
            words = tuple(found[at : at + window])
            if words in seen:
                gone.update(range(at, at + window))
            seen.add(words)
        kept = b" ".join(w for i, w in enumerate(found) if i not in gone).decode()
        out.append((doc_id, len(found), len(gone), kept))
    return sorted(out, key=str)


@pytest.mark.parametrize("window", [4, 20])
def test_removes_what_all_windows_show(spark, window):
    rng = random.Random(window)
    words = [f"w{i}" for i in range(300)]
    passages = [" ".join(rng.choices(words, k=rng.randint(window - 1, 3 * window))) for _ in range(8)]
    rows = [(None, passages[0]), (None, None), (7, ""), (8, " \n\t"), (9, "one"), (10, "again " * 3000), (11, "é\x1cb\x0bc " * 50)]
    for i in range(20, 90):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(3)]
        rows.append((i, " ".join(x for p in parts for x in (p, rng.choice(passages)))))
    rows += [(200, rows[30][1]), (201, rows[30][1]), (5, rows[31][1]), (25, rows[26][1])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_words int")
    found = [tuple(r) for r in without_repeats(docs, window).collect()]
    assert sorted(found, key=str) == slow_removal(rows, window)


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
