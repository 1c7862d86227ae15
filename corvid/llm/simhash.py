"""Near-duplicate texts by SimHash and covering locality-sensitive hashing.

A fingerprint holds, per bit, the majority over the hashes of a text's word
shingles.  To find fingerprints that differ in few bits, the 64 positions get
vectors of ``distance + 1`` bits; each non-zero vector ``v`` makes one table whose
mask keeps the positions with an odd product with ``v``.  Up to ``distance``
differing positions never span the whole vector space, so some mask hides all of
them: every pair within the distance meets in a table, without exception.

Only distinct fingerprints are compared.  A bucket above ``BUCKET`` fingerprints
is covered again on the bits that its mask left open (half as many each time),
so no bucket needs all of its pairs compared, whatever its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from corvid.llm.batches import slices
from corvid.llm.components import connected_components
from corvid.llm.repeats import staged

BITS = 64
BUCKET = 256
SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text as a signed 64-bit integer; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    several = len(words) >= shingle_words
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if several else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    by_byte = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(column, minlength=256) @ _BITS_OF_BYTE for column in by_byte.T])
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprints(docs: DataFrame, shingle_words: int, text_column: str = "text") -> DataFrame:
    """``docs`` with the SimHash of its text in ``simhash`` (a column of that name is replaced) and without the text."""
    kept = docs.drop("simhash")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != text_column)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column(text_column).cast(pa.binary())
            column = pa.array([fingerprint(t.as_py() or b"", shingle_words) for t in texts], pa.int64())
            yield batch.drop_columns([text_column]).append_column("simhash", column)

    return kept.mapInArrow(hashed, f"{schema}, simhash long")


def covering_masks(taken: int, distance: int) -> list[int]:
    """Masks that add about half of the positions outside ``taken``; any ``distance`` of these escape one mask together."""
    free = [i for i in range(BITS) if not taken >> i & 1]
    vectors = 1 << (distance + 1)
    step = max(1, vectors // len(free))
    of_position = {p: (i * step + step // 2) % vectors for i, p in enumerate(free)}
    chosen = [sum(1 << p for p, own in of_position.items() if (own & v).bit_count() & 1) for v in range(1, vectors)]
    return sorted({taken | m for m in chosen})


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _shared_buckets(rows: DataFrame, masks: set[int], distance: int) -> DataFrame:
    """Rows (``simhash``, ``mask``) dealt to the next masks; those that share their bucket, with its size ``n``."""
    if len(masks) == 1:
        own = [F.lit(_signed(n)) for n in covering_masks(*masks, distance)]
        dealt = rows.select("simhash", F.explode(F.array(*own)).alias("mask"))
    else:  # a table of at most a few ten thousand masks, whatever the number of rows
        nexts = [(_signed(m), _signed(n)) for m in masks for n in covering_masks(m, distance)]
        tables = rows.sparkSession.createDataFrame(nexts, "mask long, next long")
        dealt = rows.join(F.broadcast(tables), "mask").select("simhash", F.col("next").alias("mask"))
    return staged(_with_company(dealt.withColumn("key", F.col("simhash").bitwiseAND(F.col("mask")))), "simhash-buckets")


def _with_company(dealt: DataFrame) -> DataFrame:
    """The rows that share their ``mask`` and ``key`` with others, with the number ``n`` of rows that do.

    Spark takes the size of the table before its rows were dealt to the masks for
    that of the counts, and would collect them on the driver; so the join is a merge.
    """
    sizes = dealt.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1").hint("rebalance")
    return dealt.join(sizes.hint("merge"), ["mask", "key"])


def _bucket_links(buckets: DataFrame, distance: int) -> DataFrame:
    """Edges that connect what is within ``distance`` in each bucket: one per fingerprint at most, not one per pair."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for members in batch.column("members"):
                values = np.unique(members.values.to_numpy(zero_copy_only=False))
                near = np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= distance
                root = np.arange(len(values))
                while (lower := np.where(near, root, len(values)).min(axis=1)).tolist() != root.tolist():
                    root = lower
                linked = root != np.arange(len(values))
                a.append(values[linked])
                b.append(values[root[linked]])
            yield pa.record_batch([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    grouped = buckets.groupBy("mask", "key").agg(F.collect_list("simhash").alias("members"))
    return grouped.select("members").mapInArrow(linked, "a long, b long")


def near_fingerprints(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Edges ``(a, b)`` whose components are those of all distinct ``simhash`` values within ``distance`` bits."""
    masks = {0}
    rows = fingerprints.select("simhash", F.lit(0).cast("long").alias("mask"))
    links = None
    while True:
        buckets = _shared_buckets(rows, masks, distance)
        masks = {n for m in masks for n in covering_masks(m, distance)}
        # a bucket with at most eight open bits has no more than BUCKET values
        last = max(BITS - m.bit_count() for m in masks) <= 8
        small = _bucket_links(buckets if last else buckets.where(F.col("n") <= BUCKET), distance)
        links = small if links is None else links.unionByName(small)
        rows = buckets.where(F.col("n") > BUCKET).select("simhash", "mask")
        if last or rows.isEmpty():
            return links


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, distance: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: its id, its ``simhash``, and ``component_id``, the smallest id reachable over near duplicates.

    Texts are compared by shingles of ``shingle_words`` words (white space ignored,
    A-Z in lower case); documents whose fingerprints differ in at most ``distance``
    bits are linked.  Texts without words, null and empty ones alike, have fingerprint
    0.  Repeated rows and ids stay; a null id is never the smallest.  An empty table
    gives an empty one.
    """
    hashed = staged(with_fingerprints(docs.select(id_column, text_column), shingle_words, text_column), "simhash")
    first = F.min(id_column).alias("component_id")
    distinct = hashed.groupBy("simhash").agg(first)
    groups = staged(connected_components(near_fingerprints(distinct, distance)), "simhash-groups")
    grouped = distinct.join(groups.hint("merge"), F.col("simhash") == F.col("node"), "left").select(
        "simhash", "component_id", F.coalesce("component", "simhash").alias("component")
    )
    # rebalanced, so that both sides of the join are shuffled and a large component can be split;
    # merged, since these tables have a row per text and must not be collected on the driver
    lowest = grouped.where(F.col("component").isNotNull()).groupBy("component").agg(F.min("component_id").alias("component_id")).hint("rebalance")
    of_value = grouped.drop("component_id").join(lowest.hint("merge"), "component").drop("component").hint("rebalance")
    return hashed.join(of_value.hint("merge"), "simhash").select(id_column, "simhash", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 4, distance: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.

    A null id counts as smaller than any other, and of rows repeated whole, one stays.
    """
    keyed = docs.withColumn("_row", F.xxhash64(id_column, text_column))
    named = keyed.select(F.struct(id_column, "_row").alias("_key"), text_column)
    groups = near_duplicate_groups(named, shingle_words, distance, "_key", text_column)
    surplus = groups.where("_key != component_id").select("_key._row")
    repeated = keyed.groupBy("_row").count().where("count > 1").select("_row")
    once = keyed.join(repeated, "_row", "left_anti")
    again = keyed.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
    return once.unionByName(again).join(surplus, "_row", "left_anti").select(docs.columns)
