"""Vectorised fingerprints of words and of spans inside one text (numpy, used inside Spark tasks).

A span's fingerprint depends only on its content, so equal spans of different
texts get equal 64-bit values wherever they stand.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_WORD_BLOCK = 1 << 17


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = {base: np.ones(1, np.uint64) for base in (_BASE, _BASE_INVERSE)}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept for the next text."""
    if len(_powers[base]) < n:
        table = np.full(max(n, 4096), base, np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table, dtype=np.uint64)
    return _powers[base][:n]


class Spans:
    """Fingerprints of any span of a sequence of non-negative integers, in constant time each."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(values)), out=self.sums[1:])
        self.shift = _power_table(_BASE_INVERSE, len(values) + 1)

    def of(self, starts, ends) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.shift[starts])

    def all_of_length(self, length: int) -> np.ndarray:
        """The fingerprint of every span of ``length``, by start."""
        n = len(self.sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[length:] - self.sums[:n]) * self.shift[:n])


def word_bounds(data: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the maximal runs of bytes for which ``in_word[byte]`` holds."""
    flags = np.zeros(len(data) + 2, np.int8)
    flags[1:-1] = in_word[data]
    edges = np.flatnonzero(np.diff(flags))
    return edges[::2], edges[1::2]


def word_fingerprints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One fingerprint per word, computed in blocks so that memory stays a small multiple of the text."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _WORD_BLOCK, "right")))
        spans = Spans(data[starts[i]:ends[j - 1]])
        out[i:j] = spans.of(starts[i:j] - starts[i], ends[i:j] - starts[i])
        i = j
    return out
