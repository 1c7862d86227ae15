"""Benchmark passages against a brute-force version on small made-up rows."""

from __future__ import annotations

import random
import re

import pytest

from corvid.llm.decontamination import remove_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("table_windows", [2_000_000, 300])
def test_hits_match_brute_force(spark, table_windows):
    rng = random.Random(5)
    vocabulary = ["The", "cat", "Ünder", "x9", "42", "naïve", "on", "of"]
    items = [(f"q{i}", rng.choice([" ", ", ", "-"]).join(rng.choice(vocabulary) for _ in range(rng.choice([1, 2, 4, 7, 12, 15])))) for i in range(30)]
    items += [("none", None), ("empty", ""), ("marks", "?!"), ("q1", items[1][1]), (None, "cat")]
    items = [(i, t) for i, t in items if t is None or len(words_of(t)) != 1]
    texts = [None, "", "...", "cat"]
    for _ in range(60):  # documents made up for the test, with benchmark passages in other case and marks
        parts = [rng.choice(items)[1] or "" if rng.random() < 0.4 else " ".join(rng.choice(vocabulary) for _ in range(rng.randrange(9))) for _ in range(4)]
        texts.append("; ".join(p.upper() if rng.random() < 0.3 and p.isascii() else p for p in parts))
    docs = spark.createDataFrame([(i, t, 1.5) for i, t in enumerate(texts)], "doc_id long, text string, n_hit double")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = {r["doc_id"]: r for r in remove_benchmark_passages(docs, benchmark, 10, table_windows).collect()}
    for i, text in enumerate(texts):
        words, hit, found = words_of(text), set(), set()
        for item, passage in items:
            own = words_of(passage)
            length = min(10, len(own))
            windows = {tuple(own[j:j + length]) for j in range(len(own) - length + 1)} if own and item else set()
            for j in range(len(words) - length + 1):
                if tuple(words[j:j + length]) in windows:
                    hit |= set(range(j, j + length))
                    found.add(item)
        row = got[i]
        assert (row["n_words"], row["n_hit"], row["items"], row["contaminated"]) == (len(words), len(hit), sorted(found), bool(hit))
        assert words_of(row["text"]) == [w for j, w in enumerate(words) if j not in hit]
        assert hit or row["text"] == text
    assert any(r["contaminated"] for r in got.values()) and not all(r["contaminated"] for r in got.values())


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id string, text string")
    assert remove_benchmark_passages(docs, none).first()["n_words"] == 2
    assert remove_benchmark_passages(docs.where("false"), none).count() == 0


def test_passages_of_items_without_id_are_removed(spark):
    docs = spark.createDataFrame([(1, "so one two three end"), (2, "so four five end")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, "One two three"), ("q", "four five")], "item_id string, text string")
    got = {r["doc_id"]: r for r in remove_benchmark_passages(docs, benchmark).collect()}
    assert [(got[i]["text"], got[i]["n_hit"], got[i]["items"], got[i]["contaminated"]) for i in (1, 2)] == [
        ("so  end", 3, [], True), ("so  end", 2, ["q"], True)
    ]
