"""Phrase mining against a plain count of every phrase; the trie against a Counter."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from meterflow.llm import phrases
from meterflow.llm.hattrie import HatTrie, id_strings, prefix_counts

SCHEMA = "doc_id long, text string, lang string, phrase string"


def expected(docs, min_count, longest, top):
    counts, sizes = defaultdict(Counter), Counter()
    for _, text, lang, _ in docs:
        lang = lang or "und"
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    rows = []
    for lang, of in counts.items():
        frequent = {p: a for p, a in of.items() if a >= min_count and len(p) > 1}
        held = {p[i:j]: 0 for p in frequent for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p)}
        for p, a in frequent.items():
            for i in range(len(p)):
                for j in range(i + 1, len(p) + 1):
                    if j - i < len(p):
                        held[p[i:j]] = max(held[p[i:j]], a)
        found = []
        for p, a in frequent.items():
            if held.get(p, 0) >= a:
                continue
            score, k = min((1000 * a * sizes[lang] // (of[p[:k]] * of[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), of[p[:k]], of[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1):
            rows.append((lang, rank, p.decode(), -a, left, right, sizes[lang], -score))
    return sorted(rows)


def made_up_docs():
    rng = random.Random(5)
    vocabulary = ["of", "the", "The", "United", "Nations", "é", "a", "a", "b", "naïve", " x", "$"]
    docs = []
    for n in range(150):
        text = "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\x0b"]) for _ in range(rng.randrange(60)))
        docs.append((n, text, rng.choice(["en", "fr", None]), "x"))
    docs += [(None, None, "en", None), (7, "", "de", None), (8, "...", "en", None), (9, "a " * 3000, "en", None)]
    return docs + docs[:20]


def test_same_as_counting_every_phrase(spark):
    docs = made_up_docs()
    found = phrases.collocations(spark.createDataFrame(docs, SCHEMA), min_count=6, longest=5, top=40)
    assert sorted(map(tuple, found.collect())) == expected(docs, 6, 5, 40)


def test_counts_passed_on_early_add_up(monkeypatch):
    docs = [(lang or "und", (text or "").encode()) for _, text, lang, _ in made_up_docs()]
    batches = [pa.RecordBatch.from_pylist([{"lang": lang, "text": text} for lang, text in docs[at : at + 9]]) for at in range(0, len(docs), 9)]

    def totals():
        found = Counter()
        for batch in phrases.count_parts(iter(batches)):
            for row in batch.to_pylist():
                found[row["lang"], row["word"], row["pair"]] += row["times"]
        for batch in phrases.count_runs(lambda hashes: hashes % 5 > 0, 4)(iter(batches)):
            for row in batch.to_pylist():
                found[row["lang"], row["phrase"], "run"] += row["times"]
        return found

    whole = totals()
    monkeypatch.setattr(phrases, "WORDS_HELD", 50)
    monkeypatch.setattr(phrases, "STRINGS_HELD", 40)
    assert totals() == whole
    monkeypatch.setattr(phrases, "VOCABULARY_HELD", 5)
    assert totals() == whole


def test_a_task_passes_on_no_more_rows_than_words():
    rng = random.Random(7)
    texts = [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=400)).encode() for _ in range(50)]
    batch = pa.RecordBatch.from_pylist([{"lang": "en", "text": text} for text in texts])
    runs = phrases.count_runs(lambda hashes: hashes >= 0, 5)(iter([batch]))
    assert 0 < sum(run.num_rows for run in runs) <= 50 * 400


def test_common_pairs_and_control_characters(spark, monkeypatch):
    # Made-up words, some with characters that come before the space.
    rng = random.Random(8)
    docs = [(n, " ".join(rng.choices(["a", "b", "b\x00", "b\x01", "\x1f", "c"], [9, 9, 2, 2, 1, 3], k=80)), "en", "") for n in range(60)]
    monkeypatch.setattr(phrases, "COMMON_SHARE", 0.05)
    found = phrases.collocations(spark.createDataFrame(docs, SCHEMA), min_count=5, longest=5, top=500)
    assert sorted(map(tuple, found.collect())) == expected(docs, 5, 5, 500)


def test_no_documents_and_no_frequent_phrase(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert phrases.collocations(spark.createDataFrame([(1, "once only", "en", "")], SCHEMA)).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark):
    a, n, left, right = 10**11 + 7, 10**13 + 1, 3 * 10**11 + 1, 2 * 10**11 + 3
    row = spark.sql(f"select {a}L a, {n}L n, {left}L l, {right}L r").select(phrases.score().alias("score")).first()
    assert row.score == 1000 * a * n // (left * right)


def test_trie_counts_and_spills_like_a_counter():
    rng = random.Random(6)
    table = np.array([[rng.randrange(1, 6) if k < rng.randrange(2, 6) else 0 for k in range(5)] for _ in range(4000)])
    for row in table:
        row[np.flatnonzero(row == 0)[0] if (row == 0).any() else 5 :] = 0
    strings = id_strings(table)
    trie, found = HatTrie(burst_at=20), []
    for at in range(0, len(strings), 500):
        trie.add(strings[at : at + 500])
        found += prefix_counts(trie.spill(keep=300), 2)
        assert len(trie) <= 300
    found += prefix_counts(trie.spill(), 2)
    assert len(trie) == 0
    merged = Counter()
    for string, times in found:
        merged[string] += times
    assert merged == Counter(s[:end] for s in strings for end in range(8, len(s) + 1, 4))
