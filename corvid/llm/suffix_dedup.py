"""Remove byte strings that occur more than once in a corpus (suffix buckets, refined).

The suffixes of all texts are sorted into buckets in the manner of bucket-pointer
refinement, as far as deduplication needs: down to equal first ``min_bytes`` bytes.

1. *Initial buckets.*  Each suffix belongs to the bucket of a ``gram``-byte string
   in its first ``min_bytes`` bytes: the leftmost one with the smallest identifier,
   so equal strings choose alike and neighbouring suffixes move together as one
   range.  A range alone in its bucket is settled: nothing in it repeats.
2. *Refinement.*  A bucket is split on the bucket identifiers found at later
   offsets.  The gram identifiers of a text are computed once and serve every
   refinement.  Ranges whose members all agree are settled as a whole; the others
   are split into ranges of ``step`` suffixes, refined again, and at last into
   single suffixes.

Every step is a count per bucket, so no bucket is ever held by one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from corvid.llm.repeats import (
    NO_RANGES, NO_SPANS, RANGES, SPANS, anchored_runs, blocks, by_row, context_fingerprints, covered, judged_ranges,
    record_batch, repeated_spans, shared_ranges, staged, unused_name,
)
from corvid.llm.rolling import Spans, mix


def refined(identifiers: np.ndarray, starts: np.ndarray, length: int, gram: int) -> np.ndarray:
    """Bucket of the ``length``-byte strings at ``starts``, from the gram buckets at their later offsets."""
    bucket = identifiers[starts]
    for offset in [*range(gram, length - gram, gram), length - gram]:
        bucket = mix(bucket * np.uint64(3) + identifiers[starts + offset])
    return bucket


def _without(text: bytes, min_bytes: int, ranges: list[tuple[int, int]]) -> tuple[bytes, int, int, int]:
    gone = covered(len(text), ranges, min_bytes)
    kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if ranges else text
    return kept, len(text), len(text) - len(kept), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = 200, gram: int = 40, step: int = 16, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` with every string of ``min_bytes`` or more UTF-8 bytes that occurs again removed from all its places.

    The text column becomes binary, as a cut may fall inside a character.
    ``n_bytes``, ``n_removed`` and ``n_spans`` count the input's bytes, the removed
    ones and their maximal runs (columns of these names are replaced).  Strings
    never cross documents, and may repeat or overlap inside one.  Repeated rows are
    separate documents.  A null text is empty; an empty table gives an empty one.
    """
    counts = ["n_bytes", "n_removed", "n_spans"]
    others = docs.drop(*counts)
    key, listed = unused_name(others, "_row"), unused_name(others, "_ranges")
    keyed = others.withColumn(key, F.xxhash64(id_column, text_column)).withColumn(
        text_column, F.col(text_column).cast("binary")
    )

    def initial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [NO_RANGES]
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text")):
                for offset, part in blocks(np.frombuffer(text.as_py() or b"", np.uint8), min_bytes):
                    spans = Spans(part)
                    first, last, anchor, bucket = anchored_runs(spans, min_bytes, gram)
                    extent = context_fingerprints(spans, first, last, anchor, min_bytes)
                    out.append((np.full(len(first), row), first + offset, last + offset, bucket, extent))
            yield record_batch(out, "row first last bucket extent")

    def in_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [NO_RANGES]
            for row, text, ranges in zip(*(batch.column(c) for c in (key, text_column, listed))):
                data = np.frombuffer(text.as_py(), np.uint8)
                for r in ranges.as_py():
                    spans = Spans(data[r["first"]:r["last"] + min_bytes])
                    identifiers = spans.all_of_length(gram)
                    anchor = int(np.argmin(identifiers[:min_bytes - gram + 1]))
                    length = r["last"] - r["first"] + 1
                    part = np.arange((anchor - length + 1) // step, anchor // step + 1)
                    first = np.maximum(anchor - part * step - step + 1, 0)
                    last = np.minimum(anchor - part * step, length - 1)
                    bucket = mix(refined(identifiers, anchor - part * step, min_bytes - step + 1, gram) + part.astype(np.uint64))
                    extent = context_fingerprints(spans, first, last, np.full(len(first), anchor), min_bytes)
                    out.append((np.full(len(first), row.as_py()), first + r["first"], last + r["first"], bucket, extent))
            yield record_batch(out, "row first last bucket extent")

    def one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [NO_SPANS]
            for row, text, ranges in zip(*(batch.column(c) for c in (key, text_column, listed))):
                data = np.frombuffer(text.as_py(), np.uint8)
                for r in ranges.as_py():
                    identifiers = Spans(data[r["first"]:r["last"] + min_bytes]).all_of_length(gram)
                    first = np.arange(r["last"] - r["first"] + 1)
                    span = refined(identifiers, first, min_bytes, gram)
                    out.append((span, np.full(len(first), row.as_py()), first + r["first"], np.full(len(first), r["unsure"])))
            yield record_batch(out, "span row first unsure")

    result = StructType([
        *(StructField(f.name, BinaryType()) if f.name == text_column else f for f in others.schema),
        *(StructField(c, LongType()) for c in counts),
    ])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [
                _without(text.as_py() or b"", min_bytes, [(r["first"], r["last"]) for r in ranges or ()])
                for text, ranges in zip(batch.column(text_column), batch.column(listed).to_pylist())
            ]
            columns = {f.name: batch.column(f.name) for f in result[:-3]}
            columns[text_column] = pa.array([d[0] for d in done], batch.schema.field(text_column).type)
            columns |= {c: pa.array([d[i + 1] for d in done], pa.int64()) for i, c in enumerate(counts)}
            yield pa.record_batch(columns)

    texts = keyed.select(F.col(key).alias("row"), F.col(text_column).alias("text"))
    ranges = judged_ranges(staged(shared_ranges(texts.mapInArrow(initial, RANGES)), "shared-buckets"))
    coarse = keyed.join(by_row(ranges.where("unsure or partner"), key, listed, "unsure"), key).mapInArrow(in_steps, RANGES)
    fine = judged_ranges(staged(shared_ranges(staged(coarse, "refined-buckets")), "shared-refined-buckets"))
    single = keyed.join(by_row(fine.where("unsure or partner"), key, listed, "unsure"), key).mapInArrow(one_by_one, SPANS)
    whole = ranges.unionByName(fine).where("repeated").select("row", "first", "last")
    return keyed.join(by_row(whole.unionByName(repeated_spans(single)), key, listed), key, "left").mapInArrow(remove, result)
