"""Shared steps for finding spans of text that occur more than once in a corpus.

A *run* is a stretch of consecutive span starts inside one text that share
their leftmost smallest gram, its anchor.  Two equal spans have equal anchors
at equal offsets, so runs with different anchors never hold equal spans and a
corpus-wide count of anchors rules out most text at a hundredth of its size.
All counts are plain aggregations, so a passage found in a third of all
documents costs each task one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.llm.rolling import Spans, mix
from corvid.session import scratch_dir

BLOCK = 1 << 20

#: Ranges of span starts and single spans, as Spark schemas and as columns without rows.
RANGES = "row long, first long, last long, bucket long, extent long"
SPANS = "span long, row long, first long, unsure boolean"
NO_RANGES = (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
NO_SPANS = (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))


def staged(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back, which cuts its lineage."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path, **options)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """A name for a helper column that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def blocks(values: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Pieces of a long text such that every span of ``length`` lies in exactly one of them."""
    for start in range(0, len(values) - length + 1, BLOCK):
        yield start, values[start:start + BLOCK + length - 1]


def leftmost_minima(values: np.ndarray, window: int) -> np.ndarray:
    """Position of the leftmost smallest value of every window, by the window's start."""
    at, low, size = np.arange(len(values), dtype=np.int32), values, 1
    while size < window:
        step = min(size, window - size)
        right_wins = low[step:] < low[:-step]
        at = np.where(right_wins, at[step:], at[:-step])
        low = np.where(right_wins, low[step:], low[:-step])
        size += step
    return at


def anchored_runs(spans: Spans, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of spans of ``length``: first start, last start, anchor position and the anchor's fingerprint."""
    grams = spans.all_of_length(gram)
    anchor = leftmost_minima(grams, length - gram + 1)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(first[1:], len(anchor)) - 1
    return first, last, anchor[first], grams[anchor[first]]


def context_fingerprints(spans: Spans, first, last, anchor, length: int) -> np.ndarray:
    """Fingerprint of all text that a run's spans cover, with the anchor's place in it."""
    return mix(spans.of(first, last + length) + (anchor - first).astype(np.uint64))


def shared_ranges(ranges: DataFrame) -> DataFrame:
    """The ranges of span starts that do not lie alone in their ``bucket``.

    The counts are rebalanced before the join, so that both of its sides are
    shuffled for it and a passage with very many copies can be split.
    """
    buckets = ranges.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("extent").alias("low"), F.max("extent").alias("high")
    )
    several = buckets.where("n > 1").select("bucket", (F.col("low") != F.col("high")).alias("mixed")).hint("rebalance")
    return ranges.join(several, "bucket")


def judged_ranges(shared: DataFrame) -> DataFrame:
    """Tell ranges that repeat as a whole from those that share only their bucket.

    ``bucket`` names text that all spans of a range contain, ``extent`` the text
    that they cover together.  Where the extent occurs again (``repeated``), so does
    every span of the range.  The other ranges are ``unsure``: some of their spans
    may occur in ranges of another extent.  One range of each repeated extent in
    such a mixed bucket is their ``partner`` in the closer look.
    """
    extents = shared.groupBy("bucket", "extent").agg(
        F.count("*").alias("copies"), F.min(F.struct("row", "first", "last")).alias("one")
    ).hint("rebalance")
    return shared.join(extents, ["bucket", "extent"]).select(
        "row", "first", "last",
        (F.col("copies") > 1).alias("repeated"),
        (F.col("copies") == 1).alias("unsure"),
        (F.col("mixed") & (F.col("copies") > 1) & (F.col("one") == F.struct("row", "first", "last"))).alias("partner"),
    )


def repeated_spans(spans: DataFrame) -> DataFrame:
    """Of single spans (fingerprint ``span``, ``row``, ``first``, ``unsure``), the unsure ones that occur again."""
    counts = spans.groupBy("span").agg(F.count("*").alias("n")).where("n > 1").select("span").hint("rebalance")
    return spans.where("unsure").join(counts, "span").select("row", "first", F.col("first").alias("last"))


def by_row(ranges: DataFrame, key: str, into: str, *columns: str) -> DataFrame:
    """All ranges of one text (its ``key``) as one list, whose size that text bounds.

    Rows that are equal in id and text share a key and have equal ranges, each listed once.
    """
    listed = F.collect_set(F.struct("first", "last", *columns)).alias(into)
    return ranges.groupBy(F.col("row").alias(key)).agg(listed)


def record_batch(columns: list[tuple], names: str) -> pa.RecordBatch:
    """One batch from the columns of many texts; 64-bit fingerprints become the signed integers of Spark."""
    joined = [np.concatenate(c) for c in zip(*columns)]
    return pa.record_batch([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in joined], names.split())


def covered(n: int, ranges: list[tuple[int, int]], length: int) -> np.ndarray:
    """Which of ``n`` symbols lie in a span of ``length`` that starts in one of the ranges."""
    edges = np.zeros(n + 1, np.int64)
    if ranges:
        first, last = np.array(ranges, np.int64).T
        np.add.at(edges, np.minimum(first, n), 1)
        np.add.at(edges, np.minimum(last + length, n), -1)
    return np.cumsum(edges[:-1]) > 0
