"""Remove word passages that occur more than once in a corpus (seed and extend).

1. *Seeds.*  Each text is winnowed: of every window of ``min_words`` words the
   leftmost smallest ``anchor_words``-gram becomes an anchor, so equal windows
   always choose equal anchors.  Anchors that occur once are dropped.
2. *Extension.*  Documents are joined on their anchors.  Each match is extended
   to both sides over all the windows that chose the anchor; where the extended
   text as a whole occurs again, all of its windows repeat.  Where copies differ
   somewhere in the extension, its windows are compared one by one.
3. *Maximal repeats.*  Overlapping repeated windows of a text merge into maximal
   spans, which are removed from every document that holds them.

No pairs of documents are formed: a passage shared by thousands of texts is one
counted key.  Fingerprints have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from corvid.llm.batches import slices
from corvid.llm.repeats import (
    NO_RANGES, NO_SPANS, RANGES, SPANS, anchored_runs, blocks, by_row, context_fingerprints, covered, judged_ranges,
    record_batch, repeated_spans, shared_ranges, staged, unused_name,
)
from corvid.llm.rolling import Spans, word_bounds, word_fingerprints

IN_WORD = np.ones(256, bool)
IN_WORD[[0x20, *range(0x09, 0x0E)]] = False


def _words(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, np.uint8)
    return word_fingerprints(data, *word_bounds(data, IN_WORD))


def _without(text: bytes, min_words: int, ranges: list[tuple[int, int]], keep_layout: bool) -> tuple[bytes, int, int]:
    """The words outside the repeated windows, the number of words, and of removed words.

    The kept words are joined by one space, or else keep the white space after them.
    """
    data = np.frombuffer(text + b" ", np.uint8).copy()
    starts, ends = word_bounds(data, IN_WORD)
    gone = covered(len(starts), ranges, min_words)
    if keep_layout:
        edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
        bounds = np.append(starts, len(text))[edges].tolist()
        return b"".join(text[a:b] for a, b in zip([0, *bounds[1::2]], [*bounds[::2], len(text)])), len(starts), int(gone.sum())
    kept = np.zeros(len(data) + 1, np.int8)
    data[ends] = 0x20
    kept[starts[~gone]] += 1
    kept[ends[~gone] + 1] -= 1
    return data[np.cumsum(kept[:-1]) > 0].tobytes()[:-1], len(starts), int(gone.sum())


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, anchor_words: int = 8, id_column: str = "doc_id", text_column: str = "text",
    keep_layout: bool = False,
) -> DataFrame:
    """``docs`` with every passage of ``min_words`` or more words that occurs again removed from all its places.

    Words are runs of characters other than ASCII white space and compared as they
    are.  The text column holds the kept words joined by one space, or with the white
    space after them if ``keep_layout``; ``n_words`` and
    ``n_removed`` count the words of the input and the removed ones (columns of
    these names are replaced).  A passage repeated inside one document counts.
    Repeated rows are separate documents, so their shared passages go.  A null text
    has no words and comes back as an empty text; an empty table gives an empty one.
    """
    kept = docs.drop("n_words", "n_removed")
    key, listed = unused_name(kept, "_row"), unused_name(kept, "_ranges")
    keyed = kept.withColumn(key, F.xxhash64(id_column, text_column))
    texts = keyed.select(F.col(key).alias("row"), F.col(text_column).cast("binary").alias("text"))

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [NO_RANGES]
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text")):
                for offset, part in blocks(_words(text.as_py() or b""), min_words):
                    spans = Spans(part)
                    first, last, anchor, gram = anchored_runs(spans, min_words, anchor_words)
                    extent = context_fingerprints(spans, first, last, anchor, min_words)
                    out.append((np.full(len(first), row), first + offset, last + offset, gram, extent))
            yield record_batch(out, "row first last bucket extent")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [NO_SPANS]
            for row, text, ranges in zip(*(batch.column(c) for c in (key, text_column, listed))):
                spans = Spans(_words(text.as_py().encode()))
                for r in ranges.as_py():
                    first = np.arange(r["first"], r["last"] + 1)
                    span = spans.of(first, first + min_words)
                    out.append((span, np.full(len(first), row.as_py()), first, np.full(len(first), r["unsure"])))
            yield record_batch(out, "span row first unsure")

    result = StructType([*kept.schema, StructField("n_words", LongType()), StructField("n_removed", LongType())])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            done = [
                _without((text.as_py() or "").encode(), min_words, [(r["first"], r["last"]) for r in ranges or ()], keep_layout)
                for text, ranges in zip(batch.column(text_column), batch.column(listed).to_pylist())
            ]
            columns = {f.name: batch.column(f.name) for f in result[:-2]}
            columns[text_column] = pa.array([t for t, *_ in done], pa.binary()).cast(batch.schema.field(text_column).type)
            columns |= {"n_words": pa.array([n for _, n, _ in done], pa.int64()), "n_removed": pa.array([n for *_, n in done], pa.int64())}
            yield pa.record_batch(columns)

    runs = judged_ranges(staged(shared_ranges(texts.mapInArrow(seeds, RANGES)), "shared-anchors"))
    extended = keyed.join(by_row(runs.where("unsure or partner"), key, listed, "unsure"), key).mapInArrow(windows, SPANS)
    found = runs.where("repeated").select("row", "first", "last").unionByName(repeated_spans(extended))
    return keyed.join(by_row(found, key, listed), key, "left").mapInArrow(remove, result)
