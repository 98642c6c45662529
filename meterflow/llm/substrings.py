"""Removal of repeated passages, found through fixed blocks.

Every document is cut into non-overlapping blocks of half a window.  Blocks
are the index, and the rolling windows of the same length, one from every word
of every document, are the probes.  A passage of a whole window that occurs
twice holds a block in each place, and that block's words are a probe of the
other place; so only around blocks with a foreign hit can anything repeat.
Hits are then extended: all full windows around them are compared, and of equal
windows all but the first in the corpus are removed.  Together they cover the
maximal exact repeats.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.packing import group_count, grouped_texts, in_order, unpack
from meterflow.llm.passages import ROW, WORD, earlier_windows, repeated_heads
from meterflow.llm.words import split_words
from meterflow.session import ship_package


def without_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Every document without the words that repeat an earlier passage.

    A word goes if it lies in a run of ``window`` (even) consecutive words that
    also starts earlier: in a document with a smaller id, or further up in the
    same one.  Runs are compared as they stand in the input.  Returns ``doc_id``,
    ``n_words``, ``n_removed`` and ``kept_text`` (the words left, joined by one
    space), one row for each input row.  A null text has no words.  Among rows
    with the same id some order is kept; rows without an id come last.
    """
    if window % 2:
        raise ValueError("window must be even")
    ship_package(docs.sparkSession)
    groups = group_count(docs)
    texts = grouped_texts(docs, groups)

    def blocks(rolling: np.ndarray) -> np.ndarray:
        return np.arange(0, len(rolling), window // 2)

    def remove(group: pd.DataFrame, repeats: pd.DataFrame) -> pd.DataFrame:
        places = np.sort(unpack(repeats["places"], np.int64))
        group = in_order(group)
        bounds = np.searchsorted(places, np.arange(len(group) + 1) << ROW)
        total, removed, kept = [], [], []
        for row, text in enumerate(group["text"]):
            found = split_words(text)
            total.append(len(found))
            starts = places[bounds[row] : bounds[row + 1]] & WORD
            if len(starts):
                edges = np.zeros(len(found) + 1, np.int64)
                edges[starts] += 1
                edges[starts + window] -= 1
                found = [found[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            removed.append(total[-1] - len(found))
            kept.append(b" ".join(found))
        return pd.DataFrame({"id": group["id"], "has_id": group["has_id"], "n_words": total, "n_removed": removed, "kept": kept})

    hits = repeated_heads(texts, groups, window // 2, blocks, probes=True)
    repeats = earlier_windows(texts, hits, groups, window, window // 2).select("home", "places")
    kept = texts.groupBy("home").cogroup(repeats.groupBy("home")).applyInPandas(
        remove, "id long, has_id boolean, n_words long, n_removed long, kept binary"
    )
    return kept.select(F.when(F.col("has_id"), F.col("id")).alias("doc_id"), "n_words", "n_removed", F.col("kept").cast("string").alias("kept_text"))
