"""Token ids against the tiktoken library on whole texts, and the round trip back to bytes."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pytest
import tiktoken

from corvid.llm.bpe import PATTERN, decode_ids, encode_texts


@pytest.fixture(scope="module")
def ranks_file():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def reference(ranks_file):
    with open(ranks_file, "rb") as f:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, f)}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("chunk, overlap", [(1 << 16, 1 << 10), (7, 5), (20, 12), (64, 64)])
def test_ids_equal_those_of_whole_texts(spark, ranks_file, reference, chunk, overlap):
    rng = random.Random(chunk)
    bits = ["we're", "'ll", "'", "l", "it's", "  ", " ", "\n\n", "\t", " ", "Größe", "日本語", "🙂", "\x00", "12345", "x", "<|endoftext|>", "...", "é", "a" * 30, " " * 30]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randrange(60))) for _ in range(60)]
    texts += [None, "", " ", "b" * 300, " " * 300, "\n " * 100, texts[0], texts[0]]
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    encoded = encode_texts(docs, ranks_file, chunk=chunk, overlap=overlap)
    got = {r["doc_id"]: r for r in encoded.collect()}
    back = {r["doc_id"]: bytes(r["decoded"]) for r in decode_ids(encoded, ranks_file).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = reference.encode_ordinary(text or "")
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == ids
        assert got[i]["n_tokens"] == len(ids)
        assert back[i] == (text or "").encode()


def test_empty_table(spark, ranks_file):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), ranks_file).count() == 0


def test_very_long_white_space(spark, ranks_file, reference):
    texts = [" " * 1_000_000, "a" + "\n " * 30_000 + "b  c", " " * 20_000 + "x" + "\u3000" * 12_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "_row long, text string")
    got = encode_texts(docs, ranks_file, decoded="back").collect()
    for r in got:
        assert bytes(r["back"]).decode() == texts[r["_row"]]
        if r["_row"]:
            assert np.frombuffer(r["ids"], "<u4").tolist() == reference.encode_ordinary(texts[r["_row"]])
    assert len(got) == 3
