"""Language of texts by error-correcting output codes.

Each language has a codeword of bits.  For every bit a linear classifier over hashed
n-grams of a text's bytes learns to tell the languages with a 1 from those with a 0.
A text goes to the language whose codeword fits all margins best, each bit weighted
by how reliable its classifier was; a few wrong bits are corrected by the others.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.session import ship_package
from meterflow.sources.store import stage

UNKNOWN = "und"

# Bytes in an n-gram, and the hashed features they share.
GRAMS = (1, 2, 3, 4)
FEATURES = 2**13

# Texts that the bit classifiers learn from, over all languages; bits learned in a task.
TEXTS = 2000
BITS_A_TASK = 8
ROUNDS = 200
PENALTY = 1e-4

# Texts decoded in one go.
TEXTS_DECODED = 128

# Bytes whose n-grams are counted in one go.
BLOCK = 1 << 20


def codewords(languages: int) -> np.ndarray:
    """A row of bits for each language.

    Up to five languages have every way to divide them in two as a bit; more have the most
    distant of some random codes.
    """
    if languages <= 5:
        bits = [x for x in itertools.product([0, 1], repeat=languages) if x[0] and not all(x)]
        return np.array(bits, np.int8).reshape(-1, languages).T
    rng, best, distance = np.random.default_rng(languages), None, -1
    for _ in range(200):
        code = rng.integers(0, 2, (languages, 15 * languages.bit_length()), np.int8)
        apart = min((code[a] != code[b]).sum() for a, b in itertools.combinations(range(languages), 2)) if languages < 100 else 0
        if apart > distance and (code.min(axis=0) < code.max(axis=0)).all():
            best, distance = code, apart
    return best


def gram_shares(text: bytes) -> np.ndarray:
    """The square roots of hashed n-gram shares of a whole text; its length doesn't matter, only its make-up.

    A-Z count as lower case, and digits all count alike.
    """
    data = np.frombuffer(b" " + text.translate(_ALIKE) + b" ", np.uint8)
    counts = np.zeros(FEATURES)
    for start in range(0, len(data), BLOCK):
        part = data[start : start + BLOCK + GRAMS[-1] - 1].astype(np.uint32)
        gram = np.zeros(len(part), np.uint32)
        for size in GRAMS:
            gram = gram[: len(part) - size + 1] * np.uint32(257) + part[size - 1 :] + np.uint32(size)
            places = (gram[:BLOCK] * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURES.bit_length() + 1)
            counts += np.bincount(places, minlength=FEATURES)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


_ALIKE = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ123456789\t\n\r", b"abcdefghijklmnopqrstuvwxyz000000000   ")


@dataclass
class Model:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    trust: np.ndarray

    def decode(self, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text the best language's number, its score (0 to 1), and that of the second best."""
        margins = shares @ self.weights + self.offsets
        signs = self.codes.astype(np.float32) * 2 - 1
        losses = np.logaddexp(0, -margins[:, None, :] * signs) @ self.trust
        likely = np.exp(losses.min(axis=1, keepdims=True) - losses)
        likely /= likely.sum(axis=1, keepdims=True)
        order = np.argsort(-likely, axis=1, kind="stable")
        rows = np.arange(len(likely))
        second = likely[rows, order[:, 1]] if len(self.languages) > 1 else np.zeros(len(likely))
        return order[:, 0], likely[rows, order[:, 0]], second


def fit_bits(shares: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights, offsets and reliability of a classifier for each column of ``ones``, by logistic regression.

    Both sides of a bit weigh the same.  A fifth of the texts is kept back at first to measure
    the reliability, the log odds of a right bit.
    """
    signs = np.where(ones, np.float32(1), np.float32(-1))

    def fit(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        share = np.where(y > 0, 0.5 / np.maximum((y > 0).sum(axis=0), 1), 0.5 / np.maximum((y < 0).sum(axis=0), 1)) * y
        weights, offsets = np.zeros((x.shape[1], y.shape[1]), np.float32), np.zeros(y.shape[1], np.float32)
        speed, drift = np.zeros_like(weights), np.zeros_like(offsets)
        for _ in range(ROUNDS):
            pull = (share / (1 + np.exp(np.clip(y * (x @ weights + offsets), -30, 30)))).astype(np.float32)
            speed = 0.9 * speed + x.T @ pull - PENALTY * weights
            drift = 0.9 * drift + pull.sum(axis=0)
            weights, offsets = weights + 4 * speed, offsets + drift
        return weights, offsets

    kept_back = np.arange(len(shares)) % 5 == 4
    weights, offsets = fit(shares[~kept_back], signs[~kept_back])
    right = (((shares[kept_back] @ weights + offsets) > 0) == ones[kept_back]).sum(axis=0)
    rate = (right + 1) / (kept_back.sum() + 2)
    return *fit(shares, signs), np.maximum(np.log(rate / (1 - rate)), 0.01)


def _sample(labelled: DataFrame) -> DataFrame:
    """``lang``, ``pick`` and ``shares`` of up to ``TEXTS`` different texts, as many of each language where there are enough."""
    usable = labelled.where("lang is not null and text rlike '\\\\p{L}'").select("lang", F.xxhash64("text").alias("pick"), "text")
    picks = usable.groupBy("lang", "pick").count()
    per_language = TEXTS // max(picks.select("lang").distinct().count(), 1) or 1
    lowest = Window.partitionBy("lang").orderBy("pick")
    picks = stage(picks.withColumn("rank", F.row_number().over(lowest)).where(F.col("rank") <= per_language).select("lang", "pick"), "picks")

    @F.pandas_udf("binary")
    def shares(texts: pd.Series) -> pd.Series:
        return pd.Series([gram_shares(text).astype(np.float16).tobytes() for text in texts], dtype=object)

    texts = usable.join(F.broadcast(picks), ["lang", "pick"])
    return stage(texts.select("lang", "pick", shares(F.col("text").cast("binary")).alias("shares")), "languages").dropDuplicates(["lang", "pick"])


def train(labelled: DataFrame) -> Model | None:
    """Learn from the rows that have a ``lang`` and letters in their ``text``; None if there are none.

    The classifiers see at most ``TEXTS`` whole texts, chosen by hash.  Each task learns
    ``BITS_A_TASK`` bits.
    """
    ship_package(labelled.sparkSession)
    sample = _sample(labelled)
    languages = sorted(row.lang for row in sample.select("lang").distinct().collect())
    if not languages:
        return None
    codes = codewords(len(languages))
    bits = codes.shape[1]

    def learn(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["pick", "lang"])
        first = int(frame["first"].iloc[0])
        shares = np.stack([np.frombuffer(x, np.float16) for x in frame["shares"]]).astype(np.float32)
        ones = codes[np.searchsorted(languages, frame["lang"]), first : first + BITS_A_TASK] == 1
        weights, offsets, trust = fit_bits(shares, ones)
        return pd.DataFrame(
            {"bit": range(first, first + len(trust)), "weights": [w.tobytes() for w in weights.T.copy()], "offset": offsets, "trust": trust}
        )

    tasks = F.explode(F.array(*(F.lit(n) for n in range(0, bits, BITS_A_TASK)))) if bits else F.explode(F.array().cast("array<int>"))
    fitted = sample.withColumn("first", tasks).groupBy("first").applyInPandas(learn, "bit long, weights binary, offset double, trust double")
    rows = sorted(fitted.collect())
    weights = np.array([np.frombuffer(row.weights, np.float32) for row in rows], np.float32).reshape(-1, FEATURES).T
    return Model(languages, codes, weights, np.array([row.offset for row in rows], np.float32), np.array([row.trust for row in rows]))


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``, from the whole text alone.

    The score is the likelihood of the language against the others; a text is ambiguous if the
    second best reaches half of it.  A text that is null or has no letter is ``und`` with score 0,
    not ambiguous; so are all texts if there is no model.  Columns of these names are replaced.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def guess(texts: pd.Series) -> pd.DataFrame:
        out = [pd.DataFrame({"lang_pred": [], "score": [], "ambiguous": []})]
        for start in range(0, len(texts), TEXTS_DECODED):
            some = texts.iloc[start : start + TEXTS_DECODED]
            best, score, second = model.decode(np.stack([gram_shares(text or b"") for text in some]))
            out.append(pd.DataFrame({"lang_pred": [model.languages[n] for n in best], "score": score, "ambiguous": second > score / 2}))
        return pd.concat(out[1:] or out, ignore_index=True)

    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("ambiguous"))
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    guessed = F.when(readable, guess(F.col("text").cast("binary"))).otherwise(unknown) if model else unknown
    found = docs.withColumn("_guess", guessed)
    return found.withColumns({name: F.col(f"_guess.{name}") for name in ("lang_pred", "score", "ambiguous")}).drop("_guess")
