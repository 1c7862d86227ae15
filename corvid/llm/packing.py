"""Packing of tokenised documents into training sequences, by the histogram of their lengths.

1. *Rows.*  Every document is cut into rows of one full sequence and a shorter rest.
   Each task numbers its rows of the same length.
2. *Patterns.*  Only the histogram (at most one count per length) goes to the driver.
   There, lengths are placed longest first, each into the emptiest sequences.  Sequences
   filled alike are handled as one pattern with a count, so the work depends on the number
   of lengths, not of documents.  A length that fits nowhere any more is cut to fill the
   emptiest sequences, and what remains of it is placed as a shorter one.
3. *Rank.*  The n-th row of a length takes the n-th place that the patterns hold for it.

There are exactly as many places as tokens: the last sequences are powers of two long, so
nothing is padded.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from corvid.llm.bpe import IDS
from corvid.llm.repeats import staged

PLACES = "size long, low long, high long, skip long, length long, first_sequence long, offset long"


def sequence_sizes(tokens: int, capacity: int) -> list[tuple[int, int]]:
    """``(size, count)`` of sequences that hold exactly ``tokens``: full ones, and powers of two for the rest."""
    sizes = [(capacity, tokens // capacity)]
    rest, size = tokens % capacity, 1 << capacity.bit_length()
    while rest:
        size //= 2
        sizes.append((size, rest // size))
        rest %= size
    return [(s, n) for s, n in sizes if n]


def packing_places(histogram: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Where the rows of every length go, as rows of PLACES.

    Of the rows ``size`` long, those ranked from ``low`` up to ``high`` put ``length`` tokens,
    after skipping ``skip``, at ``offset`` in the sequences from ``first_sequence`` on, one each.
    """
    #: Patterns: free space (negative, for the heap), first sequence, number of sequences, size.
    patterns, first = [], 0
    for size, count in sequence_sizes(sum(size * n for size, n in histogram.items()), capacity):
        patterns.append((-size, first, count, size))
        first += count
    heapq.heapify(patterns)
    waiting = defaultdict(list)
    for size, count in histogram.items():
        waiting[size].append((size, 0, count, 0))
    places = []
    for length in range(max(histogram, default=0), 0, -1):
        for size, low, high, skip in waiting.pop(length, ()):
            while low < high:
                space, sequence, count, full = heapq.heappop(patterns)
                rows, part = min(count, high - low), min(length, -space)
                places.append((size, low, low + rows, skip, part, sequence, full + space))
                if part < -space:
                    heapq.heappush(patterns, (space + part, sequence, rows, full))
                if part < length:
                    waiting[length - part].append((size, low, low + rows, skip + part))
                if rows < count:
                    heapq.heappush(patterns, (space, sequence + rows, count - rows, full))
                low += rows
    return places


def _sequence_rows(encoded: DataFrame, id_column: str, end_id: int, capacity: int) -> DataFrame:
    """Rows of at most ``capacity`` token ids, numbered per length (``place``) within each task (``block``)."""
    end = np.array([end_id], IDS).tobytes()
    width = capacity * IDS.itemsize
    names = ["start", "ids", "doc_tokens", "size", "block", "place"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, placed = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            keys, rows = [], []
            for row, ids in enumerate(batch.column("ids")):
                ids = (ids.as_py() or b"") + end
                for at in range(0, len(ids), width):
                    part = ids[at:at + width]
                    size = len(part) // IDS.itemsize
                    keys.append(row)
                    rows.append((at // IDS.itemsize, part, len(ids) // IDS.itemsize, size, block, placed[size]))
                    placed[size] += 1
            columns = [pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, zip(*rows))]
            if columns:
                yield pa.record_batch([batch.column("_id").take(pa.array(keys)), *columns], ["_id", *names])

    key = StructField("_id", encoded.schema[id_column].dataType)
    schema = StructType([key, *StructType.fromDDL("start long, ids binary, doc_tokens long, size long, block long, place long")])
    return encoded.select(F.col(id_column).alias("_id"), "ids").mapInArrow(cut, schema)


def pack_sequences(encoded: DataFrame, id_column: str = "doc_id", end_id: int = 0, capacity: int = 1024) -> DataFrame:
    """Pieces of the documents and their places in training sequences of ``capacity`` tokens without padding.

    ``encoded`` has an id and binary ``ids`` (32-bit little-endian token ids, as from
    ``encode_texts``); each document is followed by ``end_id``, so a null or empty one has that
    id alone.  Returns one row per piece: the id, ``start`` (the document's ids before the
    piece), ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  Each
    id lies in one piece, and sequences are full: ``capacity`` long, or, for the last ones, a power
    of two.  Repeated rows are packed each on its own, other columns are left out, and an empty
    table gives an empty one.
    """
    spark = encoded.sparkSession
    rows = staged(_sequence_rows(encoded, id_column, end_id, capacity), "sequence-rows", compression="zstd")
    counts = rows.groupBy("size", "block").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("size").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("size", "block", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    histogram = {r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("rows").alias("n")).collect()}
    places = spark.createDataFrame(packing_places(histogram, capacity), PLACES)
    ranked = rows.join(firsts, ["size", "block"]).withColumn("rank", F.col("first") + F.col("place"))
    here = (ranked["size"] == places["size"]) & (ranked["rank"] >= places["low"]) & (ranked["rank"] < places["high"])
    width = IDS.itemsize
    return ranked.join(F.broadcast(places), here).select(
        F.col("_id").alias(id_column),
        (F.col("start") + F.col("skip")).alias("start"),
        "length",
        F.substring("ids", F.col("skip").cast("int") * width + 1, F.col("length").cast("int") * width).alias("ids"),
        "doc_tokens",
        (F.col("first_sequence") + F.col("rank") - F.col("low")).alias("sequence_id"),
        "offset",
    )
