"""Whitened embeddings against a dense eigensolver, on vectors made up for these tests."""

import math

import numpy as np
import pytest

from tickforge.llm import whitening

VECTORS = "vec_id bigint, embedding array<float>, x int"  # "x" clashes with a name used inside


@pytest.mark.parametrize("spectrum", [np.linspace(1, 2, 40), np.ones(12), [5, 5, 5, 1, 1, 1, 1, 1, 1, 1, 1, 1], [3, 0, 0, 0], [2.0]])
def test_eigenpairs_equal_a_dense_solver(spectrum):
    rng = np.random.default_rng(3)
    turn = np.linalg.qr(rng.standard_normal((len(spectrum),) * 2))[0]
    matrix = (turn * np.array(spectrum, float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.largest_eigenpairs(matrix, 8)
    count = min(8, np.count_nonzero(spectrum))
    assert np.allclose(values, np.sort(spectrum)[::-1][:count], rtol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(count), atol=1e-12)


def test_eigenvalues_are_counted_by_inertia():
    matrix = np.diag([4.0, 3, 3, 1, 0])
    parts = whitening.tridiagonal(matrix)
    assert [whitening.count_above(*parts, shift) for shift in (-1, 0.5, 2, 3.5, 5)] == [5, 4, 3, 1, 0]


def test_whitened_vectors_against_a_plain_version(spark):
    rng = np.random.default_rng(4)
    given = (rng.standard_normal((300, 11)) @ rng.standard_normal((11, 11)) / 8).astype(np.float32)
    rows = [(i % 290, v.tolist(), 0) for i, v in enumerate(given)]  # ten ids repeat
    odd = [(900, None, 0), (901, [None] + [0.0] * 10, 0), (902, [math.nan] * 11, 0), (903, [math.inf] * 11, 0), (904, [], 0)]
    found = whitening.whiten(spark.createDataFrame(rows + odd, VECTORS).repartition(5)).toPandas()
    assert len(found) == 300 * 8 and found.n.eq(300).all() and found.identity_error.max() < 1e-9
    x = np.floor(given.astype(float) * 1024).astype(np.int64) + 100_000
    spread = np.cov(x.T, bias=True)
    values, vectors = np.linalg.eigh(spread)
    values, vectors = values[::-1][:8], vectors[:, ::-1][:, :8]
    plain = (x - x.mean(0)) @ vectors / np.sqrt(values)
    deviations = ((300 * x - x.sum(0)) ** 2).sum(1)
    expected = sorted((i % 290, int(deviations[i]), k + 1, abs(plain[i, k])) for i in range(300) for k in range(8))
    result = sorted(zip(found.vec_id, found.deviation, found.component, found.whitened.abs()))
    assert [r[:3] for r in result] == [e[:3] for e in expected]
    assert np.allclose([r[3] for r in result], [e[3] for e in expected], atol=1e-9)
    shares = found.groupby("component").explained.first()
    assert np.allclose(shares, values / np.trace(spread), rtol=1e-10)


def test_large_components_are_summed_exactly(spark):
    rows = [(1, [2.0**40, 0.0], 0), (2, [2.0**40 + 2.0**20, 1.0], 0), (None, [2.0**40, 2.0], 0)]
    found = whitening.whiten(spark.createDataFrame(rows, VECTORS)).collect()
    x = [[int(c) * 1024 + 100_000 for c in v] for _, v, _ in rows]
    exact = {i: sum((3 * a - s) ** 2 for a, s in zip(row, map(sum, zip(*x)))) for (i, _, _), row in zip(rows, x)}
    assert {r["vec_id"]: r["deviation"] for r in found} == {i: e if e < 2**63 else None for i, e in exact.items()}


def test_tables_without_spread_give_no_rows(spark):
    columns = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    for rows in ([], [(1, None, 0)], [(1, [0.5, 0.5], 0)] * 3):
        out = whitening.whiten(spark.createDataFrame(rows, VECTORS))
        assert out.columns == columns and out.count() == 0
    with pytest.raises(ValueError, match="width"):
        whitening.whiten(spark.createDataFrame([(1, [0.5], 0), (2, [0.5, 1.0], 0)], VECTORS))
