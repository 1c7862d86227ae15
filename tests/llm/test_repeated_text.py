"""Removal of repeated passages and strings against brute-force versions on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from corvid.llm.passage_dedup import remove_repeated_passages
from corvid.llm.suffix_dedup import remove_repeated_strings

SCHEMA = "doc_id long, text string, n_words string, row int"


def covered(symbols: list[list], length: int) -> list[list[bool]]:
    """Which symbols lie in a window of ``length`` that starts more than once anywhere."""
    windows = [[tuple(s[i:i + length]) for i in range(len(s) - length + 1)] for s in symbols]
    counts = Counter(w for ws in windows for w in ws)
    gone = [[False] * len(s) for s in symbols]
    for ws, flags in zip(windows, gone):
        for i, w in enumerate(ws):
            if counts[w] > 1:
                flags[i:i + length] = [True] * length
    return gone


def made_up_texts(seed: int) -> list[str | None]:
    """Texts made up for the test: shared passages, copies, runs of one word, odd white space."""
    rng = random.Random(seed)
    words = [rng.choice(["a", "Bb", "ç", "日本", "x1", "\x00", "e f"]) + str(rng.randrange(30)) for _ in range(400)]
    passages = [[rng.choice(words) for _ in range(rng.choice([3, 8, 12, 40, 90]))] for _ in range(6)]
    texts = []
    for _ in range(40):
        parts = [rng.choice(passages) if rng.random() < 0.5 else [rng.choice(words) for _ in range(rng.randrange(15))] for _ in range(rng.randrange(6))]
        texts.append("".join(w + rng.choice([" ", "\n", "\t ", "  "]) for p in parts for w in p))
    return [*texts, texts[0], texts[0], None, "", " \n", "same " * 200, "ab" * 300, passages[-1][0]]


@pytest.mark.parametrize("seed, length, anchor", [(1, 10, 4), (2, 35, 8), (3, 5, 5)])
def test_passages_match_brute_force(spark, seed, length, anchor):
    texts = made_up_texts(seed)
    rows = [(i // 2, t, "clash", i) for i, t in enumerate(texts)]
    got = {r["row"]: r for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), length, anchor).collect()}
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    assert len(got) == len(texts)
    for i, (ws, gone) in enumerate(zip(words, covered(words, length))):
        assert got[i]["text"] == " ".join(w for w, g in zip(ws, gone) if not g)
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(ws), sum(gone))


@pytest.mark.parametrize("seed, length, gram, step", [(4, 30, 8, 4), (5, 200, 40, 16), (6, 64, 16, 8)])
def test_strings_match_brute_force(spark, seed, length, gram, step):
    texts = made_up_texts(seed)
    rows = [(i // 2, t, "clash", i) for i, t in enumerate(texts)]
    got = {r["row"]: r for r in remove_repeated_strings(spark.createDataFrame(rows, SCHEMA), length, gram, step).collect()}
    data = [list((t or "").encode()) for t in texts]
    for i, (bs, gone) in enumerate(zip(data, covered(data, length))):
        assert bytes(got[i]["text"]) == bytes(b for b, g in zip(bs, gone) if not g)
        spans = sum(g and not p for g, p in zip(gone, [False, *gone]))
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"]) == (len(bs), sum(gone), spans)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_passages(empty).count() == 0
    assert remove_repeated_strings(empty).count() == 0


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_strings])
def test_many_equal_rows_and_clashing_columns(spark, remove):
    rng = random.Random(9)
    text = " ".join(f"word{rng.randrange(999)}" for _ in range(300))
    rows = [(7, text, "a", "b")] * 1000 + [(8, "only here " * 3, "a", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ranges string, _row string")
    got = remove(docs)
    assert got.columns[:4] == docs.columns
    assert got.groupBy("doc_id", "n_removed", "ranges", "_row").count().count() == 2
    assert got.where("doc_id = 7 and length(text) > 0").isEmpty()
