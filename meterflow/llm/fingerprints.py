"""Fingerprints of documents from their least probable byte windows.

Every window of 32 bytes has an entropy, and how rare that level is in the
corpus ranks the window.  A window is a feature of its text if it is the rarest
among 32 neighbours often enough.  Features go into Bloom filters of 2,048 bits,
and a filter that is full is followed by the next, so a fingerprint grows with
its text.  Two fingerprints are as alike as the bits of their filters overlap,
beyond what chance gives.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.session import ship_package

WINDOW, NEIGHBOURS, VOTES = 32, 32, 8
LEVELS = 1000
FILTER_BITS, HASHES, FEATURES = 2048, 5, 128
BYTES_AT_ONCE = 1 << 18

# c * log2(c) for a byte that a window holds c times, in whole units, so that sums are exact.
_UNIT = 2.0**32
_SUMS = np.array([0.0, *(c * np.log2(c) for c in range(1, WINDOW + 1))]) * _UNIT
_SUMS = np.round(_SUMS).astype(np.int64)
_STEPS = np.diff(_SUMS)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Entropy of the window from each byte on, from 0 to ``LEVELS``."""
    count = len(data) - WINDOW + 1
    if count < 1:
        return np.zeros(0, np.int64)
    # How often each byte comes again in the window it opens, and came before in the one it closes.
    ahead, behind = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for lag in range(1, WINDOW):
        same = (data[lag:] == data[:-lag]).view(np.uint8)
        ahead[:-lag] += same
        behind[lag:] += same
    sums = np.empty(count, np.int64)
    sums[0] = _SUMS[np.bincount(data[:WINDOW])].sum()
    sums[1:] = _STEPS[behind[WINDOW:]] - _STEPS[ahead[: count - 1]]
    most = _SUMS[WINDOW]
    return (most - np.cumsum(sums)) * LEVELS // most


def _levels(texts: pd.Series) -> Iterator[tuple[bytes, np.ndarray]]:
    """Each text with the entropy levels of its windows; texts are taken together to save time."""
    waiting: list[bytes] = []
    size = 0
    for row, text in enumerate(texts):
        waiting.append(text or b"")
        size += len(waiting[-1])
        if size >= BYTES_AT_ONCE or row == len(texts) - 1:
            levels, at = entropy_levels(np.frombuffer(b"".join(waiting), np.uint8)), 0
            for one in waiting:
                yield one, levels[at : at + max(0, len(one) - WINDOW + 1)]
                at += len(one)
            waiting, size = [], 0


def rarity(docs: DataFrame) -> list[int]:
    """Rank of every entropy level by the number of windows that have it in all documents, rarest first."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(LEVELS + 1, np.int64)
        for batch in batches:
            for _, levels in _levels(batch["text"]):
                total += np.bincount(levels, minlength=LEVELS + 1)
        yield pd.DataFrame({"level": np.arange(LEVELS + 1), "windows": total})

    counts = docs.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "level int, windows long")
    found = dict(counts.groupBy("level").agg(F.sum("windows")).collect())
    order = sorted(range(LEVELS + 1), key=lambda level: (found.get(level, 0), level))
    return np.argsort(order).tolist()


def features(text: bytes, ranks: np.ndarray) -> list[int]:
    """First bytes of the windows that are the rarest around them; ``ranks`` has a rank for each window."""
    keys = (ranks << 40) + np.arange(len(ranks))
    reach = 1
    while reach < NEIGHBOURS and len(keys) > reach:
        step = min(reach, NEIGHBOURS - reach)
        keys = np.minimum(keys[:-step], keys[step:])
        reach += step
    winners, votes = np.unique(keys & ((1 << 40) - 1), return_counts=True)
    return winners[votes >= min(VOTES, len(keys))].tolist()


def digest(text: bytes, ranks: np.ndarray) -> str:
    """The filters of a text, in base 64; empty for an empty text.  A text shorter than a window is one feature."""
    if not text:
        return ""
    picked = [text[at : at + WINDOW] for at in features(text, ranks)] if len(ranks) else [text]
    hashes = b"".join(dict.fromkeys(map(xxhash.xxh3_128_digest, picked)))
    places = np.frombuffer(hashes, "<u2").reshape(-1, 8)[:, :HASHES].astype(np.int64) % FILTER_BITS
    places += np.arange(len(places))[:, None] // FEATURES * FILTER_BITS
    bits = np.zeros(-(-len(places) // FEATURES) * FILTER_BITS, bool)
    bits[places.ravel()] = True
    return base64.b64encode(np.packbits(bits).tobytes()).decode()


def overlap(one: str, other: str) -> float:
    """Likeness of two fingerprints, 0 to 1: of each filter of the shorter one, the best overlap with one of the other's."""
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    a, b = sorted((np.frombuffer(base64.b64decode(x), np.uint64).reshape(-1, FILTER_BITS // 64) for x in (one, other)), key=len)
    sizes_a, sizes_b = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (a, b))
    best = []
    for bits, size in zip(a, sizes_a):
        shared = np.bitwise_count(bits & b).sum(axis=1, dtype=np.int64)
        chance = size * sizes_b / FILTER_BITS
        best.append(((shared - chance) / np.maximum(np.minimum(size, sizes_b) - chance, 1e-9)).max())
    return float(np.clip(np.mean(best), 0, 1))


def fingerprint(text: Column, ranks: list[int]) -> Column:
    """The fingerprint of a text under ``ranks`` from ``rarity``; a null text counts as empty."""

    @F.pandas_udf("string")
    def fingerprints(texts: pd.Series) -> pd.Series:
        of = np.array(ranks, np.int64)
        return pd.Series([digest(text, of[levels]) for text, levels in _levels(texts)], dtype=object)

    return fingerprints(text.cast("binary"))


def likeness(one: str, other: str) -> Column:
    """Likeness of the fingerprints in two columns, from 0 to 1; equal ones have 1."""

    @F.pandas_udf("double")
    def compared(ones: pd.Series, others: pd.Series) -> pd.Series:
        return pd.Series([overlap(a, b) for a, b in zip(ones, others)], dtype=float)

    return compared(one, other)


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of documents and their edited versions, and how alike they are.

    Takes ``doc_id``, ``text``, ``edited_text`` and ``next_text``.  Returns ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and the likeness
    of the first to the edited text's (``near_edited``) and the next text's (``near_next``).
    Ranks come from the ``text`` column of all rows.
    """
    ranks = rarity(docs.select("text"))
    prints = docs.select(
        "doc_id",
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited_text", F.lit("")), 256).alias("edited_sha256"),
        fingerprint(docs["text"], ranks).alias("fingerprint"),
        fingerprint(docs["edited_text"], ranks).alias("edited_fingerprint"),
        fingerprint(docs["next_text"], ranks).alias("next_fingerprint"),
    )
    return prints.withColumns(
        {"near_edited": likeness("fingerprint", "edited_fingerprint"), "near_next": likeness("fingerprint", "next_fingerprint")}
    ).drop("next_fingerprint")
