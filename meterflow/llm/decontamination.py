"""Benchmark items that leaked into documents, allowing for edits.

A document window the size of an item is compared with the item through the CGK
embedding: a random walk that reads the words and, at each step, stays or moves
on as a random function of the step and the word says.  Two texts a few edits
apart soon walk in step again, so their embeddings differ in few places.  Each
repetition draws another walk and samples some of its steps; a window and an
item that agree in all of them are a candidate.  Candidates are then verified
by exact edit distance.

The benchmark is a fixed set of queries.  It is sent to all tasks in blocks of
``ITEMS_PER_BLOCK`` items, and every document is compared with every block.
Windows that hold too few words of any item to be within the allowed distance
are passed over, which loses nothing.  Short items are looked up with and without each word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.words import sequence_hashes, window_hashes, word_hashes
from meterflow.session import ship_package

ITEMS_PER_BLOCK = 20_000
WORDS_AT_ONCE = 300_000
# Three sampled steps and 24 repetitions find all but about 0.5 % of the texts at
# the allowed distance from an item, and nearly all that are closer.
SAMPLED, REPETITIONS = 3, 24
SEED = 7


class Items:
    """Items of one block, by length, with their vocabulary and embeddings.

    Inside a block an item goes by its number, as ids may be null or repeat.
    """

    def __init__(self, block: list[tuple[int | None, np.ndarray]], similarity: float, min_words: int):
        self.ids, self.similarity = [item_id for item_id, _ in block], similarity
        self.texts = texts = {i: words for i, (_, words) in enumerate(block) if len(words) >= min_words}
        # Short items, and what is left of those that allow an edit when a word is taken out.
        self.short_texts = {i: words for i, (_, words) in enumerate(block) if len(words) < min_words}
        variants = defaultdict(list)
        for i, words in self.short_texts.items():
            variants[len(words)].append((i, words))
            if self.edits(len(words)):
                variants[len(words) - 1] += [(i, np.delete(words, at)) for at in range(len(words))]
        # Their hashes by length, in order, and the items' numbers.
        self.short: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for length, found in variants.items():
            hashes = np.concatenate([window_hashes(words, length) for _, words in found])
            order = np.argsort(hashes)
            self.short[length] = hashes[order], np.array([i for i, _ in found])[order]
        self.short_edits = any(self.edits(len(words)) for words in self.short_texts.values())
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *texts.values()]))
        lengths = sorted({len(words) for words in texts.values()})
        # Lengths within a fifth of each other are searched together.
        self.classes: list[tuple[int, int]] = []
        for length in lengths:
            if self.classes and length <= self.classes[-1][0] * 1.2:
                self.classes[-1] = self.classes[-1][0], length
            else:
                self.classes.append((length, length))
        self.groups = [[i for i, words in texts.items() if low <= len(words) <= high] for low, high in self.classes]
        self.walks = [
            [Walk([texts[i] for i in group], low, n) for n in range(REPETITIONS)] for (low, _), group in zip(self.classes, self.groups)
        ]

    def edits(self, length: int) -> int:
        return int(length * (1 - self.similarity) + 1e-9)


class Walk:
    """One repetition for items of about one length: a random walk and the steps sampled of it."""

    def __init__(self, items: list[np.ndarray], length: int, repetition: int):
        rng = np.random.default_rng((SEED, length, repetition))
        steps = max(SAMPLED, int(1.8 * length))
        self.sampled = np.sort(rng.choice(steps, SAMPLED, replace=False)).tolist()
        self.draws = rng.integers(0, 2**63, steps, np.uint64) * np.uint64(2) + np.uint64(1)
        words = np.concatenate([np.r_[item, np.zeros(steps, np.uint64)] for item in items])
        starts = np.cumsum([0, *(len(item) + steps for item in items)])[:-1]
        self.seen: list[np.ndarray] = []
        for signatures, _ in self.follow(words, starts):
            self.seen.append(np.unique(signatures))
        self.order = np.argsort(signatures)
        self.ordered = signatures[self.order]

    def follow(self, words: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """After each sampled step, a hash of those so far for each start, and the number of the start.

        Starts that no item agrees with in a sampled step are given up there.
        """
        at, signature, numbers = starts.copy(), np.zeros(len(starts), np.uint64), np.arange(len(starts))
        for step in range(self.sampled[-1] + 1):
            if step in self.sampled:
                signature = (signature ^ words[at]) * np.uint64(0x9E3779B97F4A7C15)
                signature ^= signature >> np.uint64(29)
                sample = self.sampled.index(step)
                if sample < len(self.seen):
                    kept = np.isin(signature, self.seen[sample])
                    at, signature, numbers = at[kept], signature[kept], numbers[kept]
                yield signature, numbers
            at += ((words[at] * self.draws[step]) >> np.uint64(63)).astype(np.int64)

    def matches(self, words: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int]]:
        """Starts and items that agree in all sampled steps."""
        *_, (found, numbers) = self.follow(words, starts)
        first, last = (np.searchsorted(self.ordered, found, side) for side in ("left", "right"))
        for number, low, high in zip(numbers, first, last):
            for k in self.order[low:high]:
                yield starts[number], k


def _best_place(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Lowest edit distance between the item and any run of the text, with the run's start and end.

    Only one row of distances is kept, and with each the start of its run.
    """
    across = np.arange(len(text) + 1)
    row, begins = np.zeros(len(text) + 1, np.int64), across
    for word in item:
        new, from_ = row + 1, begins.copy()
        changed = row[:-1] + (text != word)
        diagonal = changed <= new[1:]
        new[1:][diagonal], from_[1:][diagonal] = changed[diagonal], begins[:-1][diagonal]
        # Words of the text that the item lacks: each place may go on from the best one before it.
        level = new - across
        lowest = np.minimum.accumulate(level)
        source = np.maximum.accumulate(np.where(level == lowest, across, 0))
        row, begins = lowest + across, from_[source]
    end = int(row.argmin())
    return int(row[end]), int(begins[end]), end


def _places(item: np.ndarray, text: np.ndarray, allowed: int) -> Iterator[tuple[int, int, int]]:
    """Start, end and edits of the runs within the allowed distance: the best one, then those in the rest of the text.

    Verbatim runs are looked up.  What is left between them is searched; a long piece around its
    middle first, where it is divided, so the work grows with the text's length however many
    runs it has.
    """
    room, rest, done = len(item) + allowed, [], 0
    for at in np.flatnonzero(window_hashes(text, len(item)) == window_hashes(item, len(item))).tolist():
        if at >= done:
            yield at, at + len(item), 0
            rest.append((done, at))
            done = at + len(item)
    rest.append((done, len(text)))
    while rest:
        first, last = rest.pop()
        if last - first < max(len(item) - allowed, 1):
            continue
        middle, long = (first + last) // 2, last - first > 8 * room
        start, stop = (middle - 2 * room, middle + 2 * room) if long else (first, last)
        edits, low, high = _best_place(item, text[start:stop])
        if edits <= allowed:
            yield start + low, start + high, edits
            rest += [(first, start + low), (start + high, last)]
        elif long:
            # No run crosses the middle.
            rest += [(first, middle), (middle, last)]


def _search(items: Items, texts: list[np.ndarray]) -> Iterator[tuple[int, int, int, int, int]]:
    """Number of the text, item, start, words and edits of every leak in some texts, but for short items."""
    if not items.texts:
        return
    longest = max(high for _, high in items.classes)
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    # Word 0 ends each text; walks may run on into the padding.
    words = np.concatenate([x for t in texts for x in (t, np.zeros(1, np.uint64))] + [np.zeros(3 * longest, np.uint64)])
    number = np.minimum(np.searchsorted(items.vocabulary, words), len(items.vocabulary) - 1)
    number[items.vocabulary[number] != words] = len(items.vocabulary)
    candidates = defaultdict(list)
    for (low, high), group, walks in zip(items.classes, items.groups, items.walks):
        known = np.zeros(len(items.vocabulary) + 1, np.int32)
        for i in group:
            known[np.searchsorted(items.vocabulary, items.texts[i])] = 1
        count = np.cumsum(known[number], dtype=np.int32)
        span = high + items.edits(high)
        starts = np.flatnonzero(count[span : bounds[-1] + span] - count[: bounds[-1]] + known[number[: bounds[-1]]] >= low - items.edits(low))
        if not len(starts):
            continue
        for walk in walks:
            for start, k in walk.matches(words, starts):
                candidates[group[k]].append(start)
    for i, found in candidates.items():
        item = items.texts[i]
        room, found = len(item) + 2 * items.edits(len(item)), np.unique(found)
        for near in np.split(found, np.flatnonzero(np.diff(found) > room) + 1):
            for row in range(np.searchsorted(bounds, near[0], "right") - 1, np.searchsorted(bounds, near[-1], "right")):
                start = max(near[0] - room, bounds[row])
                text = words[start : min(near[-1] + room, bounds[row + 1] - 1)]
                for low, high, edits in _places(item, text, items.edits(len(item))):
                    yield row, i, int(start - bounds[row] + low), high - low, edits


def _search_short(items: Items, texts: list[np.ndarray]) -> Iterator[tuple[int, int, int, int, int]]:
    """The same for short items.

    They allow one edit at most.  A run with one differs from the item by a word that is left out
    of either or both, so windows are looked up whole and without each of their words.
    """
    for row, words in enumerate(texts):
        near = defaultdict(set)
        for length, (hashes, numbers) in items.short.items():
            windows = [window_hashes(words, length)]
            if items.short_edits and len(words) > length:
                spans = np.lib.stride_tricks.sliding_window_view(words, length + 1)
                windows += [sequence_hashes(np.delete(spans, at, axis=1)) for at in range(length + 1)]
            for found in windows:
                first, last = (np.searchsorted(hashes, found, side) for side in ("left", "right"))
                for start in np.flatnonzero(last > first):
                    for i in numbers[first[start] : last[start]]:
                        near[int(i)].add(int(start))
        for i, found in near.items():
            item = items.short_texts[i]
            allowed = items.edits(len(item))
            room, starts = len(item) + 2 * allowed, np.array(sorted(found))
            for clump in np.split(starts, np.flatnonzero(np.diff(starts) > room) + 1):
                begin = max(int(clump[0]) - allowed, 0)
                for low, high, edits in _places(item, words[begin : int(clump[-1]) + room], allowed):
                    yield row, i, begin + low, high - low, edits


def item_blocks(benchmark: DataFrame, similarity: float, min_words: int) -> Iterator[Items]:
    """The benchmark's items, some at a time."""
    block: list[tuple[int | None, np.ndarray]] = []
    for item_id, text in benchmark.select("item_id", F.col("text").cast("binary")).toLocalIterator():
        words = word_hashes(bytes(text).lower() if text else None)
        if len(words):
            block.append((item_id, words))
        if len(block) == ITEMS_PER_BLOCK:
            yield Items(block, similarity, min_words)
            block = []
    if block:
        yield Items(block, similarity, min_words)


def leaks_in(text: Column, items: Items) -> Column:
    """Leaks in a text: an array of item, first word, words and edits for each."""

    @F.pandas_udf("array<array<long>>")
    def leaks(texts: pd.Series) -> pd.Series:
        out: list[list] = [[] for _ in range(len(texts))]
        waiting, size = [], 0
        for row, text in enumerate(texts):
            waiting.append(word_hashes(text.lower() if text else None))
            size += len(waiting[-1])
            if size >= WORDS_AT_ONCE or row == len(texts) - 1:
                for at, i, *leak in chain(_search(items, waiting), _search_short(items, waiting)):
                    out[row + 1 - len(waiting) + at].append([items.ids[i], *leak])
                waiting, size = [], 0
        return pd.Series(out)

    return leaks(text.cast("binary"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, min_words: int = 8) -> DataFrame:
    """Benchmark items in documents: ``doc_id``, ``item_id``, ``start``, ``n_words`` and ``edits``.

    An item counts as leaked where some run of the document turns into it by
    changing, adding or leaving out at most ``1 - similarity`` of its words.
    Case is ignored for A-Z.  Items under ``min_words`` words, which may have one
    edit at most, are looked up exactly.  Items without an id have a null ``item_id``, and those that share
    one are each looked for; null texts have no leaks.
    """
    ship_package(docs.sparkSession)
    kind = "doc_id bigint, item_id bigint, start bigint, n_words bigint, edits bigint"
    found = [
        docs.select("doc_id", F.explode(leaks_in(docs["text"], items)).alias("leak")).select(
            F.col("doc_id").cast("long"), *(F.col("leak")[n].alias(c) for n, c in enumerate(("item_id", "start", "n_words", "edits")))
        )
        for items in item_blocks(benchmark, similarity, min_words)
    ]
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], kind)


def without_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, min_words: int = 8) -> DataFrame:
    """The documents in which no benchmark item leaked.  Those with a null or blank text stay."""
    ship_package(docs.sparkSession)
    for items in item_blocks(benchmark, similarity, min_words):
        docs = docs.where(F.size(leaks_in(docs["text"], items)) == 0)
    return docs
