"""A trie over word ids whose leaves are tables, for counting word sequences inside tasks.

A sequence is a row of word ids, filled up with zeros, or the bytes of its ids, ``ID_BYTES``
each.  A container holds the sequences whose first ids lie in a range; one that grows
too large bursts into two with half the range each.  Rows are added and counted by whole arrays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np

ID_BYTES = 4
# Rows that wait until they are sorted and dealt to the containers together.
ROWS_WAITING = 2**18


def counted(table: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of a table of word ids, in order, and the sums of their counts."""
    bits = int(table.max(initial=1)).bit_length()
    keys = []
    for at in range(0, table.shape[1], 63 // bits):
        key = np.zeros(len(table), np.int64)
        for column in table[:, at : at + 63 // bits].T:
            key = key << bits | column
        keys.append(key)
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([np.diff(key[order]) != 0 for key in keys])
    starts = np.flatnonzero(new)
    return table[order[starts]], np.add.reduceat(times[order], starts) if len(starts) else times


class HatTrie:
    """Counts of sequences of up to ``width`` word ids.

    ``burst_at`` is the number of rows that a container may hold, unless all start with the same id.
    """

    def __init__(self, burst_at: int = 2**16, width: int = 5):
        self.burst_at, self.width = burst_at, width
        self.starts = [0]
        self.containers: list[list[tuple[np.ndarray, np.ndarray]]] = [[]]
        self.waiting: list[np.ndarray] = []
        self.held = self.new = 0

    def __len__(self) -> int:
        """The number of rows held; a sequence may have several until it is spilled."""
        return self.held + self.new

    def add_rows(self, table: np.ndarray) -> None:
        self.waiting.append(table)
        self.new += len(table)
        if self.new >= ROWS_WAITING:
            self._deal()

    def _deal(self) -> None:
        if not self.new:
            return
        table = np.concatenate(self.waiting)
        table, times = counted(table, np.ones(len(table), np.int64))
        self.waiting, self.new = [], 0
        self.held += len(table)
        cuts = [0, *np.searchsorted(table[:, 0], self.starts[1:]).tolist(), len(table)]
        for container, (start, end) in zip(self.containers, pairwise(cuts)):
            if start < end:
                container.append((table[start:end], times[start:end]))
        for n in reversed(range(len(self.containers))):
            self._burst(n)

    def _burst(self, n: int) -> None:
        blocks = self.containers[n]
        if sum(len(times) for _, times in blocks) <= self.burst_at:
            return
        firsts = np.concatenate([table[:, 0] for table, _ in blocks])
        middle = int(np.median(firsts))
        middle += middle == firsts.min()
        if middle > firsts.max():
            return
        cuts = [np.searchsorted(table[:, 0], middle) for table, _ in blocks]
        self.starts.insert(n + 1, middle)
        self.containers[n : n + 1] = [
            [(table[:cut], times[:cut]) for (table, times), cut in zip(blocks, cuts) if cut],
            [(table[cut:], times[cut:]) for (table, times), cut in zip(blocks, cuts) if cut < len(times)],
        ]
        self._burst(n + 1)
        self._burst(n)

    def spill_rows(self, keep: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Empty whole containers, the largest first, until at most ``keep`` rows are left.

        Yields each container's sequences in order, with their counts.
        """
        self._deal()
        sizes = [sum(len(times) for _, times in blocks) for blocks in self.containers]
        for n in np.argsort(sizes)[::-1].tolist():
            if self.held <= keep:
                return
            blocks, self.containers[n] = self.containers[n], []
            self.held -= sizes[n]
            yield counted(*map(np.concatenate, zip(*blocks)))

    def add(self, strings: Iterable[bytes]) -> None:
        """Add sequences that are given as bytes."""
        size = self.width * ID_BYTES
        packed = b"".join(string.ljust(size, b"\0") for string in strings)
        self.add_rows(np.frombuffer(packed, f">u{ID_BYTES}").astype(np.int64).reshape(-1, self.width))

    def spill(self, keep: int = 0) -> Iterator[tuple[bytes, int]]:
        """The same as ``spill_rows``, with each sequence as bytes."""
        for table, times in self.spill_rows(keep):
            yield from zip(id_strings(table), times.tolist())


def prefix_counts(run: Iterable[tuple[bytes, int]], shortest: int) -> Iterator[tuple[bytes, int]]:
    """How often each prefix of ``shortest`` ids or more occurs, from strings in order.

    Only the prefixes of one string are held at a time.
    """
    open_: list[tuple[bytes, int]] = []
    for string, times in run:
        while open_ and not string.startswith(open_[-1][0]):
            yield open_.pop()
        held = len(open_[-1][0]) if open_ else (shortest - 1) * ID_BYTES
        open_ = [(prefix, count + times) for prefix, count in open_]
        open_ += [(string[:end], times) for end in range(held + ID_BYTES, len(string) + 1, ID_BYTES)]
    yield from reversed(open_)


def id_strings(ids: np.ndarray) -> list[bytes]:
    """The rows of a table of word ids as strings; an id of 0 ends its row."""
    packed = np.ascontiguousarray(ids, f">u{ID_BYTES}")
    lengths = (ids > 0).sum(axis=1) * ID_BYTES
    data, width = packed.tobytes(), ids.shape[1] * ID_BYTES
    return [data[at : at + length] for at, length in zip(range(0, len(data), width), lengths.tolist())]
