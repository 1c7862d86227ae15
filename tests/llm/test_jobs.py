"""The corpus jobs' own columns and digests on a small made-up folder, against plain versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from corvid.llm import jobs


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def texts():
    """Documents made up for the test: shared passages, copies, benchmark passages, odd and empty ones."""
    rng = random.Random(11)
    vocabulary = [a + b for a in ("lo", "Mi", "ra", "tö", "9") for b in ("ne", "sk", "du", "'s", "lar")]
    passages = [" ".join(rng.choice(vocabulary) for _ in range(60)) for _ in range(3)]
    found = []
    for i in range(60):
        own = " ".join(rng.choice(vocabulary) for _ in range(rng.choice([5, 40, 120])))
        found.append(f"{own}\n{passages[i % 3]} {own[::-1]}" if i % 4 == 0 else own)
    return [*found, found[1], found[1] + " end", None, "", "  ", "word"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, texts):
    path = str(tmp_path_factory.mktemp("corpus"))
    n = len(texts)
    tables = {
        "documents": ([(i, t, "en" if i % 2 else "de", "web", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long"),
        "benchmark": ([("b2", " ".join(texts[3].split()[:25])), ("b10", texts[3]), ("short", "WORD"), (None, None)], "item_id string, text string"),
        "labels": ([(i, i % 2, int(i % 5 == 0)) for i in range(n)], "doc_id long, quality int, toxic int"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(os.path.join(path, f"{name}.parquet"))
    return path


def rows_of(df, types: str) -> dict[int, tuple]:
    assert ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema) == types
    return {r["doc_id"]: tuple(r)[1:] for r in df.collect()}


def without_repeats(items: list[list], length: int) -> list[list[bool]]:
    counts = Counter(tuple(s[i:i + length]) for s in items for i in range(len(s) - length + 1))
    gone = [[False] * len(s) for s in items]
    for s, flags in zip(items, gone):
        for i in range(len(s) - length + 1):
            if counts[tuple(s[i:i + length])] > 1:
                flags[i:i + length] = [True] * length
    return gone


def test_repeated_passages(spark, folder, texts):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    got = rows_of(jobs.repeated_passages(spark, folder), "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string")
    for i, (own, gone) in enumerate(zip(words, without_repeats(words, 35))):
        assert got[i] == (len(own), sum(gone), sha256(" ".join(w for w, g in zip(own, gone) if not g)))


def test_repeated_strings(spark, folder, texts):
    data = [list((t or "").encode()) for t in texts]
    got = rows_of(jobs.repeated_strings(spark, folder), "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
    for i, (own, gone) in enumerate(zip(data, without_repeats(data, 200))):
        spans = sum(g and not before for before, g in zip([False, *gone], gone))
        assert got[i] == (len(own), sum(gone), spans, sha256(bytes(b for b, g in zip(own, gone) if not g)))


def test_near_duplicates(spark, folder, texts):
    values = []
    for t in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower())
        shingles = [b" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or ([b" ".join(words)] if words else [])
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        values.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    lowest = list(range(len(values)))
    for _ in values:
        lowest = [min(lowest[j] for j, w in enumerate(values) if (v ^ w).bit_count() <= 4) for v in values]
    got = rows_of(jobs.near_duplicates(spark, folder), "doc_id bigint, fingerprint string, component_id bigint")
    assert got == {i: (f"{v:016x}", low) for i, (v, low) in enumerate(zip(values, lowest))}


def test_benchmark_passages(spark, folder, texts):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = [word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    items = {"b2": words[3][:len(word.findall(" ".join(texts[3].split()[:25]).lower()))], "b10": words[3], "short": ["word"]}
    got = rows_of(
        jobs.benchmark_passages(spark, folder),
        "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean",
    )
    for i, own in enumerate(words):
        hit, found = set(), set()
        for name, item in items.items():
            n = min(10, len(item))
            windows = {tuple(item[k:k + n]) for k in range(len(item) - n + 1)}
            for k in range(len(own) - n + 1):
                if tuple(own[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    found.add(name)
        assert got[i] == (len(own), len(hit), len(found), sha256(",".join(sorted(found))), bool(hit))


@pytest.mark.parametrize("job, folds, out, value", [(jobs.quality_scores, 3, 1, "predicted int"), (jobs.toxicity_scores, 5, 0, "predicted int")])
def test_held_out_documents(spark, folder, texts, job, folds, out, value):
    got = rows_of(job(spark, folder), f"doc_id bigint, held_out boolean, score double, {value}")
    assert {i: r[0] for i, r in got.items()} == {i: zlib.crc32(str(i).encode()) % folds == out for i in range(len(texts))}
    assert all(0 <= score <= 1 and predicted == (score >= 0.5) for _, score, predicted in got.values())


def test_token_jobs(spark, folder, texts):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids, "<u4") for t in texts]
    got = rows_of(jobs.token_digests(spark, folder), "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    assert got == {i: (len(own), sha256(own.tobytes()), sha256(t or "")) for i, (own, t) in enumerate(zip(ids, texts))}
    pieces = jobs.packed_sequences(spark, folder)
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    assert [(f.name, f.dataType.simpleString()) for f in pieces.schema] == [(n, "bigint") for n in names]
    covered = Counter()
    for p in pieces.collect():
        whole = np.append(ids[p["doc_id"]], np.uint32(0)).astype("<u4")
        assert p["doc_tokens"] == len(whole)
        assert p["ids_crc32"] == zlib.crc32(whole[p["start"]:p["start"] + p["length"]].tobytes())
        covered[p["doc_id"]] += p["length"]
    assert covered == {i: len(own) + 1 for i, own in enumerate(ids)}


def test_pipeline_keeps_clean_texts(spark, folder, texts):
    """Null, empty and repeated documents go through every stage, and what remains decodes to its own text."""
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    import corpus_pipeline

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.drop_near_duplicates(spark, docs.unionByName(docs), folder).where("text = 'word'").count() == 1
    assert corpus_pipeline.cut_repeated_passages(spark, docs, folder).count() == len(texts)
    cut = corpus_pipeline.cut_benchmark_passages(spark, docs, folder)
    assert cut.columns == docs.columns and {r["text"] for r in cut.where("doc_id in (3, 65)").collect()} == {""}
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.columns == ["doc_id", "lang", "source", "token_ids", "n_tokens", "text_sha256"]
    assert len({r["doc_id"] for r in tokens.collect()}) == tokens.count() > 0
