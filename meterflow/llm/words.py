"""Words and word hashes of whole texts, for code that runs inside tasks.

A word is a run of bytes other than space and the control characters
0x09 to 0x0D, which is what ``bytes.split`` cuts at.
"""

from __future__ import annotations

import numpy as np
import xxhash

# An odd multiplier; sums of word hashes weighted by its powers tell word sequences apart.
BASE = 0x9E3779B97F4A7C15


def split_words(text: bytes | None) -> list[bytes]:
    return text.split() if text else []


def word_hashes(text: bytes | None) -> np.ndarray:
    """A 64-bit hash of each word."""
    found = split_words(text)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` consecutive words, by its first word."""
    count = len(hashes) - length + 1
    if count < 1:
        return hashes[:0]
    return sequence_hashes(np.lib.stride_tricks.sliding_window_view(hashes, length))


def sequence_hashes(words: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of word hashes."""
    out = np.zeros(len(words), np.uint64)
    for column in words.T:
        out *= np.uint64(BASE)
        out += column
    out ^= out >> np.uint64(32)
    out *= np.uint64(BASE)
    return out
