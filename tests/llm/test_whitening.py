"""Whitening against numpy's eigenvectors and exact integers, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from corvid.llm import whitening
from corvid.llm.spectral import eigenvectors
from corvid.llm.whitening import whitened_components

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def rows_of(x: np.ndarray) -> list[tuple]:
    return [(i, v.tolist(), "clash") for i, v in enumerate(x)]


def test_components_match_numpy(spark):
    x = (np.random.default_rng(1).normal(size=(300, 5)) * [0.1, 0.5, 0.2, 3, 1]).astype(np.float32)
    odd = [None, [None] * 5, [1.0, float("nan"), 0.0, 0.0, 0.0], [float("inf")] * 5, [], [1.0]]
    data = [*rows_of(x), rows_of(x)[7], *((900 + i, v, "clash") for i, v in enumerate(odd))]
    got = whitened_components(spark.createDataFrame(data, SCHEMA).repartition(4), components=3).collect()
    grid = np.floor(64 * np.concatenate([x, x[7:8]]).astype(float)).astype(int) + 1_000_000
    n, sums = len(grid), grid.sum(0)
    values, vectors = np.linalg.eigh(np.cov(grid.T, bias=True))
    expected = (grid - sums / n) @ vectors[:, ::-1] / np.sqrt(values[::-1])
    assert len(got) == 3 * n
    signs = {}
    for r in got:
        value = expected[r["vec_id"], r["component"] - 1]
        sign = signs.setdefault(r["component"], np.sign(value * r["whitened"]))
        assert r["whitened"] * sign == pytest.approx(value, abs=1e-9)
        assert r["n"] == n and r["deviation"] == int(((n * grid[r["vec_id"]] - sums) ** 2).sum())
        assert r["explained"] == pytest.approx(values[-r["component"]] / values.sum())
        assert 0 <= r["identity_error"] < 1e-9


def test_deviations_beyond_64_bits_are_exact():
    x = np.array([[10**9, -(10**9)], [5, 6]])
    model = whitening.Whitening(10**8, np.array([3, 4]), np.eye(2), np.ones(2))
    assert [int(d) for d in model.deviations(x).to_pylist()] == [sum((10**8 * int(v) - s) ** 2 for v, s in zip(row, (3, 4))) for row in x]


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]] * 3, [[]], [None]])
def test_vectors_without_variance(spark, vectors):
    assert whitened_components(spark.createDataFrame([(i, v, "") for i, v in enumerate(vectors)], SCHEMA)).count() == 0


@pytest.mark.parametrize("values", [[3.0, 3, 2, 2, 1], [1.0, 1, 0], [-1.0, 0, 1], [1e6, 1, 1e-6, 0, 0, 0], [5.0], [0.0, 0], list(range(80))])
def test_divide_and_conquer_finds_eigenvectors(values):
    turn, _ = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values),) * 2))
    a = turn @ np.diag(values) @ turn.T
    a = (a + a.T) / 2
    found, vectors = eigenvectors(a)
    size = max(np.abs(values).max(), 1)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-13 * size)
    assert np.allclose(vectors.T @ vectors, np.eye(len(a)), atol=1e-13)
    assert np.allclose(a @ vectors, vectors * found, atol=1e-13 * size)
