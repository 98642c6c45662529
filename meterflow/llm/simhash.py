"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two 64-bit fingerprints that differ in at most ``radius`` bits have a common
variant within half the radius of each.  Every distinct fingerprint is
therefore sent out under all its variants, and fingerprints that meet in a
variant are linked.  Variants that begin alike travel as one row: the shuffle
is on their first ``prefix_bits`` bits, and the receiving task writes out the
rest, so a fingerprint moves a few dozen times rather than 2,081 times.

Fingerprints that meet in one variant are all within the radius of each other,
so linking each to the lowest of them keeps the components whole and the
number of links in proportion to the fingerprints, however large a group is.
Exact copies have one fingerprint and take part once.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.components import connected_components
from meterflow.llm.words import split_words
from meterflow.session import ship_package
from meterflow.sources.store import stage

SEED = 42
# Variants written out at once in a task, and fingerprints that begin alike.
MAX_VARIANTS = 500_000
PER_PREFIX = 4096


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """The SimHash of a text's lower-cased word shingles, repeats included; 0 without words."""
    found = split_words(text.lower() if text else None)
    if not found:
        return 0
    joined = b" ".join(found)
    ends = list(itertools.accumulate(len(word) + 1 for word in found))
    size = min(shingle, len(found))
    starts = [0, *ends[: len(found) - size]]
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[size - 1 :])), "<u8", len(starts)
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


@lru_cache(maxsize=256)
def _flips(bits: int, count: int) -> np.ndarray:
    """All masks with ``count`` of the lowest ``bits`` bits set."""
    return np.array([sum(1 << b for b in c) for c in itertools.combinations(range(bits), count)], np.uint64)


def _meet(prints: np.ndarray, left: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of fingerprints that meet in a variant, each with the lowest one there.

    ``left`` says how many of the lowest ``bits`` bits may still be flipped.
    Too many variants for one go are halved by their next bit.
    """
    if sum(int((left >= n).sum()) * math.comb(bits, n) for n in range(int(left.max(initial=0)) + 1)) > MAX_VARIANTS and bits:
        other = (prints >> np.uint64(bits - 1)) & np.uint64(1)
        for side in (0, 1):
            rest = left - (other != side)
            if (rest >= 0).sum() > 1:
                yield from _meet(prints[rest >= 0], rest[rest >= 0], bits - 1)
        return
    low, owner = prints & np.uint64((1 << bits) - 1), np.arange(len(prints))
    keys, owners = [], []
    for n in range(int(left.max(initial=0)) + 1):
        masks, able = _flips(bits, n), left >= n
        keys.append((low[able, None] ^ masks).ravel())
        owners.append(np.repeat(owner[able], len(masks)))
    keys, owners = np.concatenate(keys), np.concatenate(owners)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    size = np.diff(np.r_[first, len(keys)])
    shared = np.repeat(size > 1, size)
    if not shared.any():
        return
    owners = owners[order][shared]
    size = size[size > 1]
    lowest = np.repeat(np.minimum.reduceat(owners, np.r_[0, np.cumsum(size)[:-1]]), size)
    pairs = np.unique(lowest * len(prints) + owners)
    yield prints[pairs // len(prints)], prints[pairs % len(prints)]


def near_links(prints: DataFrame, radius: int, prefix_bits: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints at most ``radius`` bits apart.

    They connect the same fingerprints as all such pairs do.
    """
    half = radius // 2

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        masks = [(n, _flips(prefix_bits, n)) for n in range(min(half, prefix_bits) + 1)]
        flips, left = np.concatenate([m for _, m in masks]), np.concatenate([np.full(len(m), half - n) for n, m in masks])
        for batch in batches:
            value = batch["fingerprint"].to_numpy()
            prefix = (value.view(np.uint64) >> np.uint64(64 - prefix_bits))[:, None] ^ flips
            yield pd.DataFrame(
                {"prefix": prefix.ravel().astype(np.int64), "left": np.tile(left, len(value)), "fingerprint": np.repeat(value, len(flips))}
            )

    def collide(group: pd.DataFrame) -> pd.DataFrame:
        out = [np.zeros((2, 0), np.uint64)]
        for a, b in _meet(group["fingerprint"].to_numpy().view(np.uint64), group["left"].to_numpy(), 64 - prefix_bits):
            near = (a != b) & (np.bitwise_count(a ^ b) <= radius)
            out.append(np.stack([a[near], b[near]]))
        return pd.DataFrame(np.concatenate(out, axis=1).view(np.int64).T, columns=["a", "b"]).drop_duplicates()

    return prints.mapInPandas(spread, "prefix long, left int, fingerprint long").groupBy("prefix").applyInPandas(collide, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Fingerprint and group of every document.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits), ``component_id``
    (the smallest id of all documents reachable over links of at most ``radius``
    differing bits), ``root`` (the group's lowest fingerprint as a number) and
    ``text_hash``, one row for each input row.  ``radius``
    is even.  A null or blank text has fingerprint 0.  Null ids are passed
    through and never name a group, unless no member has an id.
    """
    if radius % 2:
        raise ValueError("radius must be even")
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((fingerprint(t, shingle) for t in texts), np.uint64, len(texts)).view(np.int64))

    prints = stage(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), simhash(F.col("text").cast("binary")).alias("fingerprint")), "prints"
    )
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    prefix_bits = max(6, math.ceil(math.log2(max(1, nodes.count()) / PER_PREFIX)))
    roots = connected_components(near_links(nodes.select("fingerprint"), radius, prefix_bits), "a", "b")
    nodes = nodes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    named = nodes.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return prints.join(nodes.join(named, "root").select("fingerprint", "component_id", "root"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "root", "text_hash"
    )


def keep_one_of_each(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest id stays.

    Rows with the same id and text count as one document; rows without an id
    stay only where no other member of their group has one.
    """
    lowest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("low")
    kept = near_duplicates(docs, shingle, radius).groupBy("root").agg(lowest).select("low.doc_id", "low.text_hash")
    same = docs["doc_id"].eqNullSafe(kept["doc_id"]) & (F.xxhash64(docs["text"]) == kept["text_hash"])
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])
