"""Language identification: held-out accuracy, odd rows, and decoding with wrong bits."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from meterflow.llm import languages

SCHEMA = "doc_id long, lang string, text string, score string"
SYLLABLES = {
    "aa": ["ka", "mo", "ti", "ru", "na"],
    "bb": ["sch", "ein", "ung", "ber", "ka"],
    "cc": ["ção", "lho", "es", "mo", "que"],
    "dd": ["жи", "во", "то", "ка", "не"],
    "ee": ["ough", "the", "ing", "ti", "es"],
    "ff": ["szy", "rze", "cki", "na", "wo"],
}


def made_up_texts(rng, lang, count):
    """Texts of made-up words, some very short."""
    return [" ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(rng.choice([3, 20, 200]))) for _ in range(count)]


@pytest.mark.parametrize("known", [2, 4, 6])
def test_held_out_texts(spark, known):
    rng, names = random.Random(known), list(SYLLABLES)[:known]
    learned = [(n, lang, text, "") for lang in names for n, text in enumerate(made_up_texts(rng, lang, 60))]
    asked = [(n, lang, text, "clash") for lang in names for n, text in enumerate(made_up_texts(rng, lang, 40))]
    model = languages.train(spark.createDataFrame(learned + learned[:9] + [(1, None, "x", ""), (2, "zz", None, "")], SCHEMA))
    assert model.languages == names
    found = languages.identify(spark.createDataFrame(asked, SCHEMA), model).collect()
    assert len(found) == len(asked)
    assert np.mean([row.lang == row.lang_pred for row in found]) > 0.97
    assert all(0 <= row.score <= 1 for row in found)


def test_odd_texts(spark):
    learned = [(1, "aa", "kamo tiru", ""), (2, "bb", "schein ungber", "")] * 5
    model = languages.train(spark.createDataFrame(learned, SCHEMA))
    asked = [(1, None, None, ""), (2, "aa", "", ""), (3, "aa", "12 + 7 = 19!", ""), (None, None, "schein " * 300_000, ""), (5, "aa", "ung", "")]
    found = {row.doc_id: row for row in languages.identify(spark.createDataFrame(asked, SCHEMA), model).collect()}
    assert [(found[n].lang_pred, found[n].score, found[n].ambiguous) for n in (1, 2, 3)] == [("und", 0.0, False)] * 3
    assert found[None].lang_pred == found[5].lang_pred == "bb"


def test_nothing_or_one_language_to_learn(spark):
    asked = spark.createDataFrame([(1, "aa", "kamo", "")], SCHEMA)
    nothing = languages.train(asked.where("false"))
    assert nothing is None and languages.identify(asked, nothing).first().lang_pred == "und"
    one = languages.train(asked)
    assert languages.identify(asked, one).first().lang_pred == "aa"
    assert languages.identify(asked.where("false"), one).count() == 0


def test_a_wrong_bit_is_corrected():
    codes = languages.codewords(4)
    assert min((codes[a] != codes[b]).sum() for a, b in itertools.combinations(range(4), 2)) == 4
    bits = codes.shape[1]
    model = languages.Model(list("abcd"), codes, np.eye(bits, dtype=np.float32), np.zeros(bits, np.float32), np.ones(bits))
    for lang, wrong in itertools.product(range(4), range(bits)):
        margins = codes[lang] * 6.0 - 3
        margins[wrong] *= -1
        best, score, second = model.decode(margins[None])
        assert best[0] == lang and score[0] > second[0]


def test_shares_of_long_texts_match_a_plain_count(monkeypatch):
    text = " ".join(made_up_texts(random.Random(1), "cc", 30)).encode()
    whole = languages.gram_shares(text)
    monkeypatch.setattr(languages, "BLOCK", 100)
    assert np.allclose(whole, languages.gram_shares(text))
    assert np.isclose((whole**2).sum(), 1)
