"""Secret scan: held-out findings in texts, keys and numbers that are made up for the test."""

from __future__ import annotations

import random
import time

import pytest

from meterflow.llm import secrets as sc


def made_up(rng: random.Random) -> tuple[str, int]:
    words = " ".join(rng.choices(["river", "stone", "window", "letter", "morning"], k=6))
    number = "".join(rng.choices("0123456789", k=16))
    run = "".join(rng.choices("0123456789abcdef", k=32))
    key = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=19)) + "7"
    text, secret = rng.choice([(f"card {number}", 0), (f"token={run}", 1), (f"commit {run}", 0), (f"use {key} now", 1), (f"see /window/letter-{number[:4]}", 0)])
    return f"{words} {text} {words}", secret


def test_held_out_findings(spark):
    rng = random.Random(1)
    rows = [(i, *made_up(rng), "x") for i in range(900)]
    docs = spark.createDataFrame(rows + [(-1, None, 0, None), (-2, "", 0, "x")], "doc_id long, text string, secret int, found string")
    known = sc.candidates(docs.where("doc_id < 450")).join(docs.select("doc_id", "secret"), "doc_id")
    found = sc.find_secrets(docs, known).collect()
    flagged = {r.doc_id for r in found}
    unseen = rows[450:]
    assert sum((i in flagged) == bool(secret) for i, _, secret, _ in unseen) >= 0.97 * len(unseen)
    texts = {r[0]: r[1] for r in rows}
    for row in sc.candidates(docs).collect():
        text = texts[row.doc_id]
        assert text[row.start :].startswith(row.found) and text[: row.start].endswith(row.before)
        assert text[row.start + len(row.found) :].startswith(row.after)


def test_one_label_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "id 1234567890"), (1, "id 1234567890")], "doc_id long, text string")
    findings = sc.candidates(docs).selectExpr("*", "1 as secret")
    assert [r.probability for r in sc.find_secrets(docs, findings).collect()] == [None, None]
    assert sc.find_secrets(docs.where("false"), findings.where("false")).count() == 0


def test_every_occurrence_is_a_candidate(spark):
    # Text and token are made up for the test.
    run = "3fa94bd1c07e5526"
    text = f"{run} é commit {run}, then token={run}"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = sorted((r.start, r.found, r.before, r.after) for r in sc.candidates(docs).collect())
    starts = [0, text.index("commit") + 7, text.index("token") + 6]
    assert found == [(at, run, text[max(at - 30, 0) : at], text[at + 16 : at + 46]) for at in starts]


# Passwords and tokens are made up for the test.
@pytest.mark.parametrize(
    "text, values",
    [
        ("password=p@ss!w0rd next", ["p@ss!w0rd"]),
        ("the password: correcthorse.", ["correcthorse"]),
        ('{"secret": "two words, $1", "n": 1}', ["two words, $1"]),
        ("API_KEY = 'it(is)'; x", ["it(is)"]),
        ("see ?token=abc~def&user=1 and f(key=xyz)", ["abc~def", "xyz"]),
        ("token = 3fa94bd1c07e5526, id 12345678", ["3fa94bd1c07e5526", "12345678"]),
        ('password="" or key = ', []),
        ("key=" + "a~" * 100_000, ["a~" * 100_000]),
    ],
)
def test_whole_assigned_values_are_candidates(spark, text, values):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = sorted(sc.candidates(docs).collect(), key=lambda r: r.start)
    assert [r.found for r in found] == values
    assert all(text[r.start :].startswith(r.found) for r in found)


def test_very_many_runs_take_seconds(spark):
    # Made-up numbers, some close together, in one long text.
    text = " ".join(f"{n:08d}" + " é" * (n % 40) for n in range(100_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    started = time.monotonic()
    found = sc.candidates(docs).collect()
    assert time.monotonic() - started < 60
    assert len(found) == 100_000
    for row in found[::997] + found[-3:]:
        end = row.start + len(row.found)
        assert (row.found, row.before, row.after) == (text[row.start : end], text[max(row.start - 30, 0) : row.start], text[end : end + 30])
