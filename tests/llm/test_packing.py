"""Packed sequences: every token once, no padding, and few cuts, on small made-up documents."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from corvid.llm.packing import pack_sequences, packing_places

SCHEMA = "doc_id long, ids binary, length string"


def ids(n: int, first: int = 1) -> bytearray:
    return bytearray(np.arange(first, first + n, dtype="<u4").tobytes())


@pytest.mark.parametrize("capacity", [16, 12])
def test_sequences_hold_every_token_once(spark, capacity):
    rng = random.Random(capacity)
    documents = [ids(rng.choice([0, 1, 3, 9, 10, 15, 16, 17, 50]), 100 * i) for i in range(120)] + [None, ids(2000), ids(5), ids(5)]
    rows = [(i // 2, d, "clash") for i, d in enumerate(documents)]
    pieces = pack_sequences(spark.createDataFrame(rows, SCHEMA).repartition(5), end_id=7, capacity=capacity).collect()
    assert all(len(p["ids"]) == 4 * p["length"] > 0 for p in pieces)
    expected = sorted((i, bytes((d or b"") + ids(1, 7))) for i, d, _ in rows)
    tokens = defaultdict(list)
    for p in sorted(pieces, key=lambda p: p["start"]):
        tokens[p["doc_id"]].append(p)
    for doc_id in {i for i, _ in expected}:
        whole = [t for i, t in expected if i == doc_id]
        found = tokens[doc_id]
        assert sum(p["length"] for p in found) * 4 == sum(map(len, whole))
        for p in found:
            assert any(len(t) == 4 * p["doc_tokens"] and t[4 * p["start"]:][:4 * p["length"]] == bytes(p["ids"]) for t in whole)
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    lengths = []
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        lengths.append(end)
    short = [n for n in lengths if n != capacity]
    assert all(n & (n - 1) == 0 for n in short) and sum(short) < capacity


def test_nothing_to_pack(spark):
    assert pack_sequences(spark.createDataFrame([], SCHEMA)).count() == 0


def test_documents_that_fit_stay_whole():
    places = packing_places({600: 50, 424: 50}, 1024)
    assert sum(high - low for _, low, high, *_ in places) == 100


def test_patterns_stay_few_for_any_number_of_documents():
    rng = random.Random(1)
    histogram = {size: rng.randrange(10**12) for size in range(1, 1025)}
    places = packing_places(histogram, 1024)
    assert len(places) < 10_000
    assert sum((high - low) * length for _, low, high, _, length, *_ in places) == sum(size * n for size, n in histogram.items())
