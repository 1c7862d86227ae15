"""Links between vectors against a comparison of all pairs, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from corvid.llm import embedding_dedup
from corvid.llm.embedding_dedup import near_duplicate_vectors


@pytest.mark.parametrize("shard_rows", [60, 2_000])
def test_links_match_brute_force(spark, shard_rows):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(8, 16))
    x = np.concatenate([rng.normal(size=(150, 16)), *(c + rng.normal(size=(n, 16)) * 0.03 for c, n in zip(centres, (2, 3, 5, 8, 20, 40, 70, 2)))])
    rows = [(i, v.tolist(), i) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 16, [None, *[1.0] * 15], [float("nan")] * 16, [float("inf"), *[1.0] * 15], [1.0, 2.0]]
    rows += [(1000 + i, v, i) for i, v in enumerate(odd)] + [(0, rows[0][1], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links int")
    got = near_duplicate_vectors(vectors, shard_rows=shard_rows).collect()
    assert len(got) == len(rows)
    unit = np.concatenate([x, x[:1]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    links = {r["vec_id"]: r["n_links"] for r in got}
    found = sum(links[i] for i in range(1, len(x)))
    assert 0.95 * (near[1:-1].sum() - len(x) + 1) <= found <= near[1:-1].sum() - len(x) + 1
    assert links[0] == 1
    assert all(r["n_links"] == 0 and r["component_id"] == r["vec_id"] and r["kept"] for r in got if r["vec_id"] >= 1000)
    assert near_duplicate_vectors(vectors.where("false")).count() == 0


@pytest.mark.parametrize(("shard_rows", "recall"), [(2_000, 0), (100, 0.95)])  # by the graph alone, and in shards that part the crowds
def test_links_between_two_crowds(spark, shard_rows, recall):
    rng = np.random.default_rng(7)
    middle, aside = np.eye(16)[:2]
    crowds = [middle + side * aside + rng.normal(size=(100, 16)) * 0.003 for side in (-0.12, 0.12)]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(np.concatenate(crowds))], "vec_id long, embedding array<double>")
    got = near_duplicate_vectors(vectors, shard_rows=shard_rows, recall=recall).collect()
    assert {(r["n_links"], r["component_id"]) for r in got} == {(199, 0)}


def test_a_large_group_does_not_hide_lost_pairs(spark, monkeypatch):
    rng, search = np.random.default_rng(8), embedding_dedup._search
    x = np.repeat(rng.normal(size=(31, 16)), [100] + [2] * 30, axis=0)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")

    def without_pairs(*args, by_graph=True):
        found = search(*args, by_graph=by_graph)
        return found.where("links > 1") if by_graph else found

    monkeypatch.setattr(embedding_dedup, "_search", without_pairs)
    with pytest.warns(UserWarning, match="0.0% of a vector's links in small groups"):
        got = near_duplicate_vectors(vectors).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == {i: (99, 0) if i < 100 else (1, i - i % 2) for i in range(160)}


def test_vectors_of_every_length_are_compared(spark):
    rows = [(i, v) for i, v in enumerate([[1.0, 2.0, 3.0]] * 3 + [[2.0, 1.0]] * 2 + [[5.0]])]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == {0: (2, 0), 1: (2, 0), 2: (2, 0), 3: (1, 3), 4: (1, 3), 5: (0, 5)}
