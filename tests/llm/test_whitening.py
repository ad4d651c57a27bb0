"""Eigenpairs against a dense solver, and whitened vectors against numpy on a small table with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from ligandscape.llm import feast, whitening


@pytest.mark.parametrize("values", [
    [9.0, 4.0, 1.0, 0.5], [2.0] * 20 + [1.0] * 20, [1e12, 5.0, 4.0, 3.0], [3.0, 0.0, 0.0], [0.0, 0.0], [7.0], list(np.linspace(1, 50, 70)),
])
def test_leading_eigenpairs_equal_a_dense_solver(values):
    rng = np.random.default_rng(1)
    turn, _ = np.linalg.qr(rng.standard_normal((len(values), len(values))))
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = feast.leading_eigenpairs(matrix, 32)
    expected = np.sort([v for v in values if v > 0])[::-1][:32]
    assert len(found) == len(expected)
    top = max(values)
    assert np.allclose(found, expected, rtol=0, atol=1e-12 * top)
    assert np.allclose(matrix @ vectors, vectors * found, rtol=0, atol=1e-11 * max(top, 1e-300))
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-13)


def test_inertia_counts_eigenvalues_above_a_shift():
    rng = np.random.default_rng(2)
    matrix = rng.standard_normal((30, 30))
    matrix += matrix.T
    values, above = np.linalg.eigvalsh(matrix), feast.inertia_counter(matrix)
    assert all(above(s) == (values > s).sum() for s in np.linspace(-12, 12, 60))


def test_whitened_vectors_equal_numpy(spark):
    rng = np.random.default_rng(3)
    x = np.floor(rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)) * 40).astype(int) + 1_000_000
    x[5] = x[6]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)] + [(300, None, "x"), (301, [], "x"), (302, [1, None, 3, 4, 5, 6], "x"), (303, [1, 2], "x")]
    table = spark.createDataFrame(rows, "vec_id long, vector array<bigint>, whitened string").repartition(5)
    got = whitening.whitened_components(table, components=4).collect()
    assert len(got) == 300 * 4 and {r.n for r in got} == {300}
    values, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    order = np.argsort(-values)[:4]
    expected = (x - x.mean(0)) @ basis[:, order] / np.sqrt(values[order])
    whitened = np.zeros((300, 4))
    for r in got:
        whitened[r.vec_id, r.component - 1] = r.whitened
        assert r.deviation == sum((300 * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], x.sum(0), strict=True))
        assert abs(r.explained - values[order][r.component - 1] / values.sum()) < 1e-12 and r.identity_error < 1e-10
    sign = np.sign((whitened * expected).sum(0))
    assert np.allclose(whitened * sign, expected, atol=1e-9)


def test_tables_without_variance_give_no_rows(spark):
    schema = "vec_id long, vector array<bigint>"
    assert whitening.whitened_components(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whitened_components(spark.createDataFrame([(1, [2, 3]), (None, [2, 3])], schema)).count() == 0


def test_real_vectors_are_whitened_too(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((200, 3)) * [5, 1, 0.1] + 7
    table = spark.createDataFrame([(v.tolist(),) for v in x] + [([float("nan"), 1.0, 2.0],)], "vector array<double>")
    kept = whitening.usable(table)
    y = np.array([r.whitened for r in whitening.whiten(kept, whitening.fit_whitening(kept)).collect()])
    assert y.shape == (200, 3) and np.allclose(np.cov(y.T, bias=True), np.eye(3), atol=1e-9)
