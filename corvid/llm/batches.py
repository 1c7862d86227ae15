"""Texts of an Arrow batch as groups of bounded size, for code that works on many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from corvid.llm.rolling import word_bounds, word_fingerprints

GROUP_BYTES = 1 << 20
SLICE_ROWS = 1_000


def text_groups(texts: pa.Array, size: int = GROUP_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts of about ``size`` bytes together, with the first one's position; a null is an empty text."""
    lengths = np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64)
    part = np.cumsum(lengths) // size
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for first, last in zip(edges, edges[1:]):
        if first < last:
            yield first, [t or b"" for t in texts[first:last].cast(pa.binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task holds few results at a time."""
    for batch in batches:
        for first in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(first, SLICE_ROWS)


class WordGroup:
    """The words of several texts as arrays: byte bounds in ``data``, and for each text the range of its words.

    ``in_word`` tells by byte value what belongs to a word; white space never does.
    """

    def __init__(self, texts: list[bytes], in_word: np.ndarray, lower: bool = False):
        joined = b" ".join([*texts, b""])
        self.data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
        self.offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
        self.starts, self.ends = word_bounds(self.data, in_word)
        self.first_word = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def fingerprints(self) -> np.ndarray:
        return word_fingerprints(self.data, self.starts, self.ends)

    def words_per_text(self) -> np.ndarray:
        return np.diff(self.first_word)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.words_per_text())


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table by byte value that is true inside the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table
