"""Runs of words that also occur earlier in the corpus, around places where that is likely.

Finding a repeated passage takes two steps.  An index of chosen places says
where a few words occur twice (``repeated_heads``); around these, all full
windows are compared (``earlier_windows``).  A window is a 64-bit hash of its
words.  Repeats within a group of documents are settled there, so a passage that
a third of the corpus shares is sent on once from each group.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from meterflow.llm.packing import in_order, pack, unpack
from meterflow.llm.words import window_hashes, word_hashes

ROW = 32  # A place is the document's number in its group, shifted by this, plus a word's number.
WORD = (1 << ROW) - 1


def places_in(row: int, words: np.ndarray) -> np.ndarray:
    return (row << ROW) + words.astype(np.int64)


def joined(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate(parts).astype(kind, copy=False) if parts else np.zeros(0, kind)


def _bucket(hashes: np.ndarray, groups: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) % np.uint64(groups)).astype(np.int32)


def repeated_heads(texts: DataFrame, groups: int, length: int, chosen: Callable[[np.ndarray], np.ndarray], probes: bool) -> DataFrame:
    """Chosen places whose next ``length`` words occur elsewhere, as ``home`` and packed ``places``.

    ``chosen`` picks places from a document's window hashes.  With ``probes``,
    they are compared with the windows from every word of every document,
    otherwise with each other.  Hashes travel with half of their bits; a chance
    hit only means one more comparison later on.
    """

    def head(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        every, heads, places = [], [], []
        for row, text in enumerate(in_order(group)["text"]):
            rolling = window_hashes(word_hashes(text), length)
            picked = chosen(rolling)
            heads.append(rolling[picked])
            places.append(places_in(row, picked))
            every.append(rolling if probes else heads[-1])
        values, times = np.unique(joined(every, np.uint64), return_counts=True)
        heads, places = joined(heads, np.uint64), joined(places, np.int64)
        here = times[np.searchsorted(values, heads)] > 1
        # Twice is enough to tell that a value repeats.
        values = np.repeat(values, np.minimum(times, 2))
        out = [
            pack(_bucket(values, groups), "bucket", probes=values.astype(np.uint32)),
            pack(_bucket(heads[~here], groups), "bucket", heads=heads[~here].astype(np.uint32), places=places[~here]),
            pd.DataFrame({"bucket": [key[0]], "settled": [places[here].tobytes()]}),
        ]
        return pd.concat(out).assign(home=key[0])[["bucket", "home", "probes", "heads", "places", "settled"]]

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(unpack(rows["probes"], np.uint32))
        repeated = np.unique(values[1:][values[1:] == values[:-1]])
        asked = rows[rows["heads"].notna()]
        heads, places = unpack(asked["heads"], np.uint32), unpack(asked["places"], np.int64)
        homes = np.repeat(asked["home"].to_numpy(np.int32), [len(h) // 4 for h in asked["heads"]])
        hit = np.isin(heads, repeated)
        settled = rows.loc[rows["settled"].notna(), ["home", "settled"]].rename(columns={"settled": "places"})
        return pd.concat([pack(homes[hit], "home", places=places[hit]), settled])[["home", "places"]]

    sent = texts.groupBy("home").applyInPandas(head, "bucket int, home int, probes binary, heads binary, places binary, settled binary")
    return sent.groupBy("bucket").applyInPandas(meet, "home int, places binary")


def earlier_windows(texts: DataFrame, hits: DataFrame, groups: int, window: int, length: int) -> DataFrame:
    """Windows around ``hits`` that also start earlier: by id, then by place in the document.

    Returns rows of ``home`` with packed ``places``, and ``from_homes`` and
    ``from_places`` of an earlier occurrence.  Null ``from_homes`` stand for the same home.
    """

    def packed(order: np.ndarray, same: np.ndarray, homes: np.ndarray, places: np.ndarray) -> pd.DataFrame:
        """Of places in order, those that equal the one before."""
        later, before = order[1:][same], order[:-1][same]
        by_place = np.argsort(places[later])
        later, before = later[by_place], before[by_place]
        return pack(homes[later], "home", places=places[later], from_homes=homes[before], from_places=places[before])

    def extend(key: tuple, group: pd.DataFrame, hits: pd.DataFrame) -> pd.DataFrame:
        places = np.sort(unpack(hits["places"], np.int64))
        group = in_order(group)
        bounds = np.searchsorted(places, np.arange(len(group) + 1) << ROW)
        hashes, starts, ids = [], [], []
        for row in np.flatnonzero(np.diff(bounds)):
            windows = window_hashes(word_hashes(group["text"][row]), window)
            if len(windows):
                at = places[bounds[row] : bounds[row + 1]] & WORD
                near = np.zeros(len(windows), bool)
                near[np.clip(at[:, None] - np.arange(window - length + 1), 0, len(windows) - 1)] = True
                near = np.flatnonzero(near)
                hashes.append(windows[near])
                starts.append(places_in(row, near))
                ids.append(np.full(len(near), group["id"][row]))
        hashes, starts, ids = joined(hashes, np.uint64), joined(starts, np.int64), joined(ids, np.int64)
        order = np.argsort(hashes, kind="stable")
        same = hashes[order][1:] == hashes[order][:-1]
        first = np.sort(order[np.r_[True, ~same][: len(order)]])
        out = [
            pack(_bucket(hashes[first], groups), "bucket", windows=hashes[first], places=starts[first], ids=ids[first]),
            packed(order, same, np.full(len(ids), key[0]), starts).assign(bucket=key[0]),
        ]
        return pd.concat(out).assign(home=key[0]).reindex(columns=["bucket", "home", "windows", "places", "ids", "from_places"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sent = rows[rows["windows"].notna()]
        windows, places, ids = unpack(sent["windows"], np.uint64), unpack(sent["places"], np.int64), unpack(sent["ids"], np.int64)
        homes = np.repeat(sent["home"].to_numpy(np.int32), [len(w) // 8 for w in sent["windows"]])
        order = np.lexsort((places, homes, ids, windows))
        same = windows[order][1:] == windows[order][:-1]
        return pd.concat([packed(order, same, homes, places), rows[rows["windows"].isna()]])[["home", "places", "from_homes", "from_places"]]

    near = texts.groupBy("home").cogroup(hits.groupBy("home")).applyInPandas(
        extend, "bucket int, home int, windows binary, places binary, ids binary, from_places binary"
    )
    return near.groupBy("bucket").applyInPandas(compare, "home int, places binary, from_homes binary, from_places binary")
