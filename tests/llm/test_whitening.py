"""Whitening against a direct eigendecomposition of the covariance."""

from __future__ import annotations

import numpy as np
import pytest

from trendlog.llm import whitening


def whitened(spark, rows, kind="array<float>"):
    vectors = whitening.on_grid(spark.createDataFrame(rows, f"id long, v {kind}, component string").repartition(3), "v", 1024, 100_000)
    found = whitening.fit(vectors, "v")
    return found, whitening.whiten(vectors, "id", "v", found).collect(), whitening.identity_error(vectors, "v", found)


@pytest.mark.parametrize("width,copies", [(12, 0), (5, 300), (1, 0)])
def test_whitening_matches_the_covariance(spark, width, copies):
    rng = np.random.default_rng(width)
    x = (rng.normal(size=(600, width)) * rng.uniform(0.1, 1, width)).astype(np.float32)
    x = np.concatenate([x, np.repeat(x[:1], copies, 0)])
    odd = [(-1, None, ""), (-2, [float("nan")] * width, ""), (-3, [None] * width, ""), (-4, [float("inf")] * width, ""), (-5, [], ""), (-6, [0.5] * (width + 1), "")]
    found, rows, error = whitened(spark, [(i, v.tolist(), "") for i, v in enumerate(x)] + odd)
    grid = np.floor(1024 * x.astype(float)).astype(np.int64) + 100_000
    n, k = len(grid), min(8, width)
    scaled = n * grid - grid.sum(0)
    values, vectors = np.linalg.eigh((scaled / n).T @ (scaled / n) / n)
    want = scaled / n @ vectors[:, ::-1][:, :k] / np.sqrt(values[::-1][:k])
    got = np.zeros((n, k))
    for r in rows:
        got[r["id"], r["component"] - 1] = r["whitened"]
    assert len(rows) == n * k and found.n == n and error < 1e-9
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-8) and np.allclose(got.T @ got / n, np.eye(k), atol=1e-9)
    assert {(r["id"], int(r["deviation"])) for r in rows} == {(i, int((v * v).sum())) for i, v in enumerate(scaled)}
    assert np.allclose(sorted({r["explained"] for r in rows}), np.sort(values[::-1][:k] / values.sum()))


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0], "")], [(i, [1.0, 2.0], "") for i in range(9)], [(1, None, "")]])
def test_vectors_that_do_not_vary_have_no_directions(spark, rows):
    assert whitened(spark, rows)[1:] == ([], 0.0)


def test_directions_without_variance_are_left_out(spark):
    rows = [(i, [float(i % 7), 2.0 * (i % 7), 5.0, float(i % 3)], "") for i in range(42)]
    found, got, error = whitened(spark, rows, "array<double>")
    assert len(got) == 84 and error < 1e-9 and abs(found.variances.sum() / found.total - 1) < 1e-12


@pytest.mark.parametrize("values", [[3, 3, 3, 2, 2, 1, 0, 0], [1] * 6, [10.0**-i for i in range(30)], [1.0001] * 5 + [1.0] * 20, [0, 0, 0], [4]])
def test_singular_values_and_directions(values):
    rng = np.random.default_rng(1)
    u, v = (np.linalg.qr(rng.normal(size=(len(values),) * 2))[0] for _ in range(2))
    for matrix in (np.diag(values).astype(float), u * np.array(values, float) @ v):
        diagonal, above, p = whitening.bidiagonal(np.linalg.qr(matrix, "r"))
        squares = whitening.squared_singular_values(diagonal, above)
        assert np.allclose(squares, np.sort(np.square(values))[::-1], rtol=1e-12, atol=1e-14)
        strong = squares[:8][squares[:8] > 1e-6]
        if len(strong):
            found = p @ whitening.singular_directions(diagonal, above, strong)
            assert np.allclose(found.T @ found, np.eye(len(strong)), atol=1e-12)
            assert np.allclose(matrix.T @ (matrix @ found), found * strong, atol=1e-12 * strong[0])


def test_large_square_sums_are_exact():
    y = np.array([[4_000_000_000, -4_000_000_001], [1, 2]])
    assert [int(v) for v in whitening._square_sums(y).to_pylist()] == [4_000_000_000**2 + 4_000_000_001**2, 5]
