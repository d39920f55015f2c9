"""Whitened components against a dense eigendecomposition, and odd vectors."""

import math

import numpy as np

from dramatis.llm import whitening


def _frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, whitened string")


def test_matches_a_dense_eigendecomposition(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12)) + rng.normal(size=12)
    rows = whitening.whitened_components(_frame(spark, [(i, v.tolist(), "x") for i, v in enumerate(vectors)])).collect()
    x = np.floor(1024 * vectors).astype(int) + 100_000
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    found = np.zeros((400, 8))
    for r in rows:
        found[r.vec_id, r.component - 1] = r.whitened
        assert math.isclose(r.explained, values[::-1][r.component - 1] / values.sum(), rel_tol=1e-9)
        assert r.deviation == sum((400 * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], x.sum(axis=0)))
        assert r.n == 400 and r.identity_error < 1e-9
    signs = np.sign((found * expected).sum(axis=0))
    assert len(rows) == 3200 and np.allclose(found, expected * signs, atol=1e-8)


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0], ""), (1, [1.0, 2.0], ""), (2, [3.0, 1.0], ""), (None, [0.0, 0.0], ""),
            (4, None, ""), (5, [1.0, None], ""), (6, [math.inf, 1.0], ""), (7, [math.nan, 1.0], ""), (8, [], ""),
            (9, [1.0, 2.0, 3.0], ""), (10, [1e30, 1.0], "")]
    found = whitening.whitened_components(_frame(spark, rows)).collect()
    assert sorted((r.vec_id or 0, r.component) for r in found) == sorted((i, c) for i in (0, 1, 1, 2) for c in (1, 2))
    assert {r.n for r in found} == {4}
    # Without variance, or without rows, there is no component.
    assert whitening.whitened_components(_frame(spark, [(1, [1.0, 2.0], "")] * 3)).collect() == []
    assert whitening.whitened_components(_frame(spark, [])).collect() == []


def test_exact_deviation_beyond_64_bits(spark):
    rows = [(i, [float(i % 2) * 1e9, 0.0], "") for i in range(2000)]
    x = [1_024_000_000_000 * (i % 2) + 100_000 for i in range(2000)]
    expected = {(2000 * v - sum(x)) ** 2 for v in x}
    assert {int(r.deviation) for r in whitening.whiten(_frame(spark, rows)).collect()} == expected
    assert max(expected) > 2 ** 63


def test_factor_of_a_singular_matrix():
    g = np.random.default_rng(5).normal(size=(6, 3))
    factor = whitening.pivoted_cholesky(g @ g.T)
    assert factor.shape == (6, 3) and np.allclose(factor @ factor.T, g @ g.T)
    values, directions = whitening.jacobi_components(factor)
    assert np.allclose(directions * values @ directions.T, g @ g.T) and np.allclose(directions.T @ directions, np.eye(3))
