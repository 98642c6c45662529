"""Long passages that repeat across documents, by sparse suffix arrays.

Of all suffixes of the corpus only those are retained that start at a
minimiser: the place with the lowest hash among some successive ones, half as
many as a match has words at least.  The choice depends on the words alone, so
two copies of a passage retain suffixes at the same words.  Retained suffixes are sorted by their
first words, over ranges of them, and compared with their neighbours; where neighbours agree, matches
are extended left and right, word by word, as far as the texts agree.

The two texts of a match lie in different groups.  So a match first takes
digests of the 1, 2, 4 ... words around it to the other text, and returns with
the words among which the two must part.  What travels is in proportion to the
words gained.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.packing import NO_ID, group_count, grouped_texts, in_order, pack, unpack
from meterflow.llm.passages import ROW, WORD, earlier_windows, joined, places_in
from meterflow.llm.words import window_hashes, word_hashes
from meterflow.session import ship_package

SIDES = ["left", "right"]


def minimisers(rolling: np.ndarray, span: int) -> np.ndarray:
    """Places that have the lowest hash (the first of equal ones) of some ``span`` successive places."""
    if len(rolling) < span:
        return np.zeros(0, np.int64)
    lowest = np.lib.stride_tricks.sliding_window_view(rolling, span).argmin(axis=1)
    return np.unique(lowest + np.arange(len(lowest)))


def sorted_suffixes(texts: DataFrame, ranges: int, depth: int) -> DataFrame:
    """The sparse suffix array: retained suffixes in the order of their first ``depth`` words.

    Returns ``suffix`` with two bytes of each word's hash, and the ``home`` and ``place`` of its start, in
    as many partitions as there are ``ranges``.  Suffixes that start alike are in the same partition.  Of
    those that start alike in one group, the group sends a single one, with all their ``places``.
    """

    def retain(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        heads, suffixes, places = [], [], []
        for row, text in enumerate(in_order(group)["text"]):
            words = word_hashes(text)
            rolling = window_hashes(words, depth)
            kept = minimisers(rolling, depth)
            if len(kept):
                heads.append(rolling[kept])
                suffixes.append(np.lib.stride_tricks.sliding_window_view(words.astype(np.uint16), depth)[kept])
                places.append(places_in(row, kept))
        if not heads:
            return pd.DataFrame()
        alike = pack(joined(heads, np.uint64), "head", places=joined(places, np.int64))
        first = np.unique(joined(heads, np.uint64), return_index=True)[1]
        suffixes = np.concatenate(suffixes)[first]
        return pd.DataFrame({"suffix": [s.tobytes() for s in suffixes], "home": key[0], "places": alike["places"]})

    suffixes = texts.groupBy("home").applyInPandas(retain, "suffix binary, home int, places binary")
    return suffixes.repartitionByRange(ranges, "suffix").sortWithinPartitions("suffix")


def agreeing_neighbours(suffixes: DataFrame) -> DataFrame:
    """Starts of the sorted suffixes that agree with a neighbour, as ``home`` and packed ``places``."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, agreed = None, False
        for rows in batches:
            # The last suffix of a batch waits for its next neighbour.
            rows = pd.concat([last, rows], ignore_index=True)
            words = np.frombuffer(b"".join(rows["suffix"]), np.uint16).reshape(len(rows), -1)
            alike = (words[1:] == words[:-1]).all(axis=1)
            repeated = np.r_[agreed, alike] | np.r_[alike, False]
            # Suffixes of one group that start alike are neighbours already.
            repeated |= rows["places"].str.len().to_numpy() > 8
            last, agreed = rows[-1:], repeated[-1]
            yield rows.loc[repeated[:-1].nonzero()[0], ["home", "places"]]
        if last is not None and agreed:
            yield last[["home", "places"]]

    return suffixes.mapInPandas(compare, "home int, places binary")


def _around(group: pd.DataFrame, places: pd.Series, n_words: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes to the left (backwards) and to the right of some runs of words, in order of their places."""
    last, words = None, None
    for place, length in zip(places, n_words):
        row, start = place >> ROW, place & WORD
        if row != last:
            last, words = row, word_hashes(group["text"][row])
        yield words[:start][::-1], words[start + length :]


def _digest(words: np.ndarray) -> bytes:
    return xxhash.xxh3_64_digest(words.tobytes())


def _digests(words: np.ndarray) -> bytes:
    """Of the first 1, 2, 4 ... words."""
    return b"".join(_digest(words[: 1 << n]) for n in range(len(words).bit_length()))


def _agreed(digests: bytes, words: np.ndarray) -> int:
    """The highest power of two at which the words have the same digest, or 0."""
    agreed = 0
    for n in range(len(digests) // 8):
        if 1 << n > len(words) or _digest(words[: 1 << n]) != digests[8 * n : 8 * n + 8]:
            break
        agreed = 1 << n
    return agreed


def _common(some: np.ndarray, others: np.ndarray) -> int:
    """Number of words until the two differ or one ends."""
    length = min(len(some), len(others))
    differ = some[:length] != others[:length]
    return int(differ.argmax()) if differ.any() else length


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Passages of ``min_words`` words or more that also occur earlier in the corpus.

    Returns a row for each match: ``doc_id``, ``start`` and ``n_words`` of the
    passage, and ``match_id`` and ``match_start`` of an occurrence in a document
    with a smaller id, or further up in the same one.  Matches are as long as
    both texts agree, so those with different occurrences may overlap.  Each
    occurrence but the first has a match, however many there are, and they are
    not paired with each other.  Null and short texts have no matches; documents
    without an id count as the last ones.
    """
    ship_package(docs.sparkSession)
    head = min_words // 2
    groups = group_count(docs)
    texts = grouped_texts(docs, groups)

    def merge(key: tuple, group: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        """Windows that follow each other in both documents become one match, with digests of the words around it."""
        if rows.empty:
            return pd.DataFrame()
        places, from_places = (unpack(rows[c], np.int64) for c in ("places", "from_places"))
        from_homes = joined(
            [np.full(len(p) // 8, key[0]) if h is None else np.frombuffer(h, np.int32) for p, h in zip(rows["places"], rows["from_homes"])], np.int32
        )
        order = np.argsort(places)
        places, from_places, from_homes = places[order], from_places[order], from_homes[order]
        # No match reaches beyond the successive windows that all occur earlier.
        edges = np.flatnonzero(np.r_[True, np.diff(places) != 1, True])
        low, high = (np.repeat(places[x], np.diff(edges)) for x in (edges[:-1], edges[1:] - 1))
        shift = places - from_places
        order = np.lexsort((places, shift, from_homes))
        places, from_places, from_homes, shift, low, high = (x[order] for x in (places, from_places, from_homes, shift, low, high))
        follows = (np.diff(places) == 1) & (np.diff(from_homes) == 0) & (np.diff(shift) == 0)
        first = np.flatnonzero(np.r_[True, ~follows])
        last = np.r_[first[1:], len(places)] - 1
        runs = pd.DataFrame(
            {
                "home": key[0],
                "place": places[first],
                "n_words": places[last] - places[first] + min_words,
                "from_home": from_homes[first],
                "from_place": from_places[first],
                "left": places[first] - low[first],
                "right": high[last] - places[last],
            }
        ).sort_values("place", ignore_index=True)
        asked = runs[(runs["left"] > 0) | (runs["right"] > 0)]
        around = _around(in_order(group), asked["place"], asked["n_words"])
        digests = [[_digests(words[:room]) for words, room in zip(sides, rooms)] for sides, *rooms in zip(around, asked["left"], asked["right"])]
        return runs.drop(columns=SIDES).join(pd.DataFrame(digests, asked.index, SIDES, object))

    def answer(group: pd.DataFrame, runs: pd.DataFrame) -> pd.DataFrame:
        """How many words around a match surely agree with the earlier text, and as many of that text's next words."""
        if runs.empty:
            return pd.DataFrame()
        group, runs = in_order(group), runs.sort_values("from_place", ignore_index=True)
        runs["match_id"] = group["id"].to_numpy()[runs["from_place"].to_numpy() >> ROW]
        asked = runs[runs["left"].notna()]
        answers = []
        for sides, *digests in zip(_around(group, asked["from_place"], asked["n_words"]), asked["left"], asked["right"]):
            agreed = [_agreed(d, words) for d, words in zip(digests, sides)]
            answers.append([*agreed, *(words[n : 2 * n].tobytes() for n, words in zip(agreed, sides))])
        answers = pd.DataFrame(answers, asked.index, ["more_left", "more_right", *SIDES], object)
        return runs.drop(columns=["from_home", *SIDES]).join(answers).fillna({"more_left": 0, "more_right": 0})[list(answered)]

    def extend(group: pd.DataFrame, runs: pd.DataFrame) -> pd.DataFrame:
        """Matches as long as both texts agree, each once."""
        if runs.empty:
            return pd.DataFrame()
        group, runs = in_order(group), runs.sort_values("place", ignore_index=True)
        more = runs[["more_left", "more_right"]].to_numpy(np.int64, copy=True)
        asked = runs[more.any(axis=1)]
        for at, sides, *others in zip(asked.index, _around(group, asked["place"], asked["n_words"]), asked["left"], asked["right"]):
            more[at] += [_common(words[n:], np.frombuffer(other, np.uint64)) for n, words, other in zip(more[at], sides, others)]
        places, from_places = (runs[c].to_numpy() - more[:, 0] for c in ("place", "from_place"))
        out = {
            "row": places >> ROW,
            "doc_id": group["id"].to_numpy()[places >> ROW],
            "start": places & WORD,
            "n_words": runs["n_words"] + more.sum(axis=1),
            "match_id": runs["match_id"],
            "from_row": from_places >> ROW,
            "match_start": from_places & WORD,
        }
        return pd.DataFrame(out).drop_duplicates().drop(columns=["row", "from_row"])

    hits = agreeing_neighbours(sorted_suffixes(texts, groups, head))
    windows = earlier_windows(texts, hits, groups, min_words, head)
    answered = {"home": "int", "place": "long", "n_words": "long", "from_place": "long", "match_id": "long"}
    answered |= {"more_left": "long", "more_right": "long", "left": "binary", "right": "binary"}
    runs = texts.groupBy("home").cogroup(windows.groupBy("home")).applyInPandas(
        merge, "home int, place long, n_words long, from_home int, from_place long, left binary, right binary"
    )
    answers = texts.groupBy("home").cogroup(runs.groupBy("from_home")).applyInPandas(answer, ", ".join(map(" ".join, answered.items())))
    matches = texts.groupBy("home").cogroup(answers.groupBy("home")).applyInPandas(
        extend, "doc_id long, start long, n_words long, match_id long, match_start long"
    )
    return matches.withColumns({c: F.nullif(c, F.lit(NO_ID)) for c in ("doc_id", "match_id")})
