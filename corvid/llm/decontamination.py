"""Find and remove benchmark passages in training text by a broadcast table of word n-grams.

The benchmark's windows are normalised (A-Z in lower case, only words count) and
sent to all executors as a table of fingerprints.  Every window of every document
is looked up; hits are verified against the words themselves.  The table holds at
most ``table_windows`` windows: a larger benchmark is taken in several tables, one
pass over the documents each, with the same result.  The hits of a pass are written
before the next one, so a task holds one table at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from corvid.llm.batches import WordGroup, byte_set, slices, text_groups
from corvid.llm.repeats import staged, unused_name
from corvid.llm.rolling import Spans

#: Digits, lower-case letters and everything outside ASCII.
IN_WORD = byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
_FILTER_BITS = 20
RESULT = ["n_words", "n_hit", "items", "contaminated"]


class WindowTable:
    """Benchmark windows by fingerprint, with the items that hold them."""

    def __init__(self, items: list[tuple[str | None, bytes]], window_words: int):
        self.items_of: dict[bytes, set[str]] = defaultdict(set)
        found: dict[int, set[int]] = defaultdict(set)
        for item, text in items:
            group = WordGroup([text], IN_WORD, lower=True)
            length = min(window_words, len(group.starts))
            if length:
                for i, h in enumerate(Spans(group.fingerprints()).all_of_length(length).tolist()):
                    self.items_of[_window(group, i, length)].update([item] if item is not None else [])
                    found[length].add(h)
        self.fingerprints = {n: np.array(sorted(h), np.uint64) for n, h in found.items()}
        self.filters = {n: np.zeros(1 << _FILTER_BITS, bool) for n in found}
        for n, h in self.fingerprints.items():
            self.filters[n][h >> np.uint64(64 - _FILTER_BITS)] = True

    def hits(self, group: WordGroup) -> Iterator[tuple[int, int, int, set[str]]]:
        """Text, first word, end word and items of each verified window."""
        spans, text_of = Spans(group.fingerprints()), group.text_of_word()
        for length, known in self.fingerprints.items():
            hashes = spans.all_of_length(length)
            at = np.flatnonzero(self.filters[length][hashes >> np.uint64(64 - _FILTER_BITS)])
            place = np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)
            at = at[(known[place] == hashes[at]) & (text_of[at] == text_of[at + length - 1])]
            for i in at.tolist():
                if (items := self.items_of.get(_window(group, i, length))) is not None:
                    yield int(text_of[i]), i, i + length, items


def _window(group: WordGroup, first: int, length: int) -> bytes:
    bounds = zip(group.starts[first:first + length].tolist(), group.ends[first:first + length].tolist())
    return b" ".join(group.data[s:e].tobytes() for s, e in bounds)


def _marked(batches: Iterator[pa.RecordBatch], table: WindowTable, text_column: str, edge_column: str) -> Iterator[pa.RecordBatch]:
    """Add this table's hits to the edges (first and end word of hit runs, in turn) and ``items`` of each document."""
    for batch in slices(batches):
        edges, items = batch.column(edge_column).to_pylist(), batch.column("items").to_pylist()
        counts = np.zeros(len(edges), np.int64)
        for offset, texts in text_groups(batch.column(text_column)):
            group = WordGroup(texts, IN_WORD, lower=True)
            counts[offset:offset + len(group)] = group.words_per_text()
            for text, first, end, found in table.hits(group):
                base = int(group.first_word[text])
                edges[offset + text] += [first - base, end - base]
                items[offset + text] = sorted({*items[offset + text], *found})
        columns = {name: batch.column(name) for name in batch.schema.names}
        columns |= {"n_words": pa.array(counts), edge_column: pa.array(edges, pa.list_(pa.int64())), "items": pa.array(items, pa.list_(pa.string()))}
        yield pa.record_batch(columns)


def _cut(text: bytes, edges: list[int]) -> tuple[bytes, int]:
    """The text without the bytes from the first to the last word of each hit run, and the number of hit words."""
    group = WordGroup([text], IN_WORD, lower=True)
    hit = np.zeros(len(group.starts) + 1, np.int64)
    np.add.at(hit, edges[::2], 1)
    np.add.at(hit, edges[1::2], -1)
    hit = np.cumsum(hit) > 0
    change = np.flatnonzero(np.diff(hit, prepend=False))
    kept, done = [], 0
    for first, end in zip(change[::2].tolist(), change[1::2].tolist()):
        kept.append(text[done:group.starts[first]])
        done = int(group.ends[end - 1])
    return b"".join([*kept, text[done:]]), int(hit.sum())


def remove_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, table_windows: int = 2_000_000, text_column: str = "text"
) -> DataFrame:
    """``docs`` without the passages that hold a window of ``window_words`` words of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``; an item with fewer words is one
    window, one without words none.  Words are runs of letters, digits and
    characters outside ASCII, without regard to the case of A-Z.  ``n_words`` and
    ``n_hit`` count a document's words and those in a window, ``items`` lists the
    items found, in order, and ``contaminated`` tells whether any word was hit (columns
    of these names are replaced).  Passages of an item without an id are removed and
    counted too, but not listed.  To remove whole documents, filter on it.  Null
    texts have no words and stay null.  Empty tables and repeated rows are fine.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text"))
    items = items.where("text is not null")
    # a window needs two bytes at least, so half of the bytes bound their number
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // (2 * table_windows)
    kept = docs.drop(*RESULT)
    long_array, no_items = ArrayType(LongType()), ArrayType(StringType())
    edge_column = unused_name(kept, "_edges")
    marked = kept.withColumns({
        "n_words": F.lit(0).cast("long"), edge_column: F.array().cast(long_array), "items": F.array().cast(no_items)
    })

    def table(part: int) -> Broadcast[WindowTable]:
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        found = WindowTable([(r[0], bytes(r[1])) for r in own.toLocalIterator()], window_words)
        return docs.sparkSession.sparkContext.broadcast(found)

    for part in range(parts - 1):
        early = table(part)
        marked = staged(marked.mapInArrow(lambda b: _marked(b, early.value, text_column, edge_column), marked.schema), "benchmark-hits")
        early.unpersist()
    last = table(parts - 1)

    result = StructType([
        *kept.schema, StructField("n_words", LongType()), StructField("n_hit", LongType()),
        StructField("items", no_items), StructField("contaminated", BooleanType()),
    ])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _marked(batches, last.value, text_column, edge_column):
            texts, hits = batch.column(text_column), np.zeros(len(batch), np.int64)
            columns = {f.name: batch.column(f.name) for f in result if f.name in batch.schema.names}
            edges = batch.column(edge_column).to_pylist()
            if any(edges):
                texts = texts.to_pylist()
                for i, own in enumerate(edges):
                    if own:
                        text, hits[i] = _cut(texts[i].encode(), own)
                        texts[i] = text.decode()
                columns[text_column] = pa.array(texts, batch.schema.field(text_column).type)
            columns |= {"n_hit": pa.array(hits), "contaminated": pa.array(hits > 0)}
            yield pa.record_batch([columns[f.name] for f in result], result.names)

    return marked.mapInArrow(cut, result)
