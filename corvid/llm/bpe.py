"""Byte-level BPE encoding of texts by a given vocabulary, and decoding.

Most texts are encoded where they are read.  A long one is cut into overlapping
chunks that are pre-tokenised in parallel.  The split pattern looks only ahead, so
once the pre-tokens of two neighbouring chunks end at the same place in their
overlap, they agree from there on: that is where the chunks are stitched.  The
pieces between the stitches are then encoded in parallel and their ids joined.  A
text whose chunks don't meet in some overlap (one endless word, say) is encoded in
one piece.  Decoding concatenates the bytes of the ids.

Encoding can also return the decoded bytes, so that a check of the round trip
needs no second pass.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from corvid.llm.batches import slices
from corvid.llm.repeats import staged, unused_name

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
IDS = np.dtype("<u4")
#: Long white space (by the Unicode property) is encoded apart: the pattern's look-ahead would need a stack as deep as the run.
LONG_SPACE = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
WHOLE = r"[\s\S]+"
#: As far as the longest fixed alternative of the pattern, a cut text may split differently than the whole.
_UNSURE = 3


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={})


def _encoded(text: str, ranks: bytes) -> list[int]:
    ids, done = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))  # the last one belongs to what follows
        ids += _encoding(ranks).encode_ordinary(text[done:run.start()])
        ids += _encoding(ranks, WHOLE).encode_ordinary(text[run.start():end])
        done = end
    return ids + _encoding(ranks).encode_ordinary(text[done:])


def stitch_places(chunk: str, is_last: bool) -> list[int]:
    """Where pre-tokens of a chunk end after a character other than white space, as far as the cut can't change them."""
    ends = [m.end() for m in regex.finditer(PATTERN, chunk)]
    if not is_last:
        ends = [e for e in ends[:-1] if e <= len(chunk) - _UNSURE]
    return [e for e in ends if not chunk[e - 1].isspace()]


def _pieces(long: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """The texts (``_row``, ``text``) in pieces ``(_row, part, text)`` that can be encoded one by one."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column("_row"), batch.column("text")):
                text = text.as_py()
                for part, start in enumerate(range(0, len(text), chunk)):
                    own = [[row.as_py()], [part], [start], [start + chunk >= len(text)], [text[start:start + chunk + overlap]]]
                    yield pa.record_batch(own, ["_row", "part", "start", "is_last", "text"])

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads, tails = [], []
            for start, is_last, text in zip(*(batch.column(c).to_pylist() for c in ("start", "is_last", "text"))):
                places = stitch_places(text, is_last)
                heads.append([start + p for p in places if p <= overlap])
                tails.append([start + p for p in places if p >= chunk])
            lists = [pa.array(x, pa.list_(pa.int64())) for x in (heads, tails)]
            yield pa.record_batch([batch.column("_row"), batch.column("part"), *lists], ["_row", "part", "head", "tail"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, places in zip(batch.column("_row"), batch.column("text"), batch.column("places")):
                text, edges = text.as_py(), [0, *sorted(set(places.as_py())), None]
                for part, (first, end) in enumerate(zip(edges, edges[1:])):
                    yield pa.record_batch([[row.as_py()], [part], [text[first:end]]], ["_row", "part", "text"])

    split = long.mapInArrow(chunks, "_row long, part long, start long, is_last boolean, text string")
    found = staged(split.repartition("_row", "part").mapInArrow(ends, "_row long, part long, head array<long>, tail array<long>"), "chunk-ends")
    nexts = found.select("_row", (F.col("part") - 1).alias("part"), "head")
    meeting = found.drop("head").join(nexts, ["_row", "part"]).select(
        "_row", F.array_min(F.array_intersect("tail", "head")).alias("place")
    )
    places = meeting.groupBy("_row").agg(
        F.when(F.count("*") == F.count("place"), F.collect_list("place")).otherwise(F.array().cast("array<long>")).alias("places")
    )
    return long.join(places, "_row").mapInArrow(cut, "_row long, part long, text string").repartition("_row", "part")


def encode_texts(
    docs: DataFrame, ranks_file: str, text_column: str = "text", chunk: int = 1 << 16, overlap: int = 1 << 10,
    decoded: str | None = None,
) -> DataFrame:
    """``docs`` with its text replaced by ``ids`` (binary: 32-bit little-endian token ids) and their number ``n_tokens``.

    ``ranks_file`` lists base64 tokens and ranks; the driver reads it.  There are no
    special tokens.  Texts of more than ``chunk`` characters are encoded in chunks.
    ``decoded`` names a binary column for the bytes that the ids decode to.
    A null or empty text has no tokens.  Columns named like the new ones are
    replaced; repeated rows stay, and an empty table gives an empty one.
    """
    with open(ranks_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    kept = docs.drop(*{"ids", "n_tokens", decoded} - {text_column, None})
    others = [f for f in kept.schema if f.name != text_column]
    new = ["ids", decoded] if decoded else ["ids"]

    def encode(batches: Iterator[pa.RecordBatch], column: str = text_column, new: list[str] = new) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = [_encoded(t.as_py() or "", ranks.value) for t in batch.column(column)]
            rest = batch.drop_columns([column]).append_column("ids", pa.array([np.array(i, IDS).tobytes() for i in ids], pa.binary()))
            for name in new[1:]:
                rest = rest.append_column(name, pa.array(map(_encoding(ranks.value).decode_bytes, ids), pa.binary()))
            yield rest

    is_long = F.coalesce(F.char_length(text_column), F.lit(0)) > chunk
    short = kept.where(~is_long).mapInArrow(encode, StructType([*others, *(StructField(c, BinaryType()) for c in new)]))
    key = unused_name(kept, "_row")
    long = staged(kept.where(is_long).withColumn(key, F.monotonically_increasing_id()), "long-texts")
    pieces = _pieces(long.select(F.col(key).alias("_row"), F.col(text_column).alias("text")), chunk, overlap)
    encoded = pieces.mapInArrow(lambda batches: encode(batches, "text", ["ids"]), "_row long, part long, ids binary")
    joined = encoded.groupBy("_row").agg(F.array_sort(F.collect_list(F.struct("part", "ids"))).alias("parts"))
    whole = joined.select(F.col("_row").alias(key), F.unhex(F.array_join(F.transform("parts.ids", F.hex), "")).alias("ids"))
    long = long.drop(text_column).join(whole, key).drop(key)
    return short.unionByName(decode_ids(long, ranks_file, decoded) if decoded else long).withColumn(
        "n_tokens", (F.octet_length("ids") / IDS.itemsize).cast("long")
    )


def decode_ids(encoded: DataFrame, ranks_file: str, into: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that its ``ids`` stand for in the binary column ``into``; null is empty."""
    with open(ranks_file, "rb") as file:
        ranks = encoded.sparkSession.sparkContext.broadcast(file.read())
    kept = encoded.drop(into)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        for batch in slices(batches):
            texts = [encoding.decode_bytes(np.frombuffer(i.as_py() or b"", IDS).tolist()) for i in batch.column("ids")]
            yield batch.append_column(into, pa.array(texts, pa.binary()))

    return kept.mapInArrow(decode, StructType([*kept.schema, StructField(into, BinaryType())]))
