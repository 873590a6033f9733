"""Whitening against a full eigendecomposition."""

from __future__ import annotations

import os

import numpy as np
import pytest

from recordflow.llm.common import documents
from recordflow.llm.whitening import leading_eigenpairs, positive_pivots, whiten, whitened_embeddings


def test_pivots_count_positive_eigenvalues():
    draw = np.random.default_rng(1)
    for _ in range(200):
        a = draw.integers(-3, 4, (draw.integers(1, 12),) * 2).astype(float)
        values = np.linalg.eigvalsh(a + a.T)
        if np.abs(values).min() > 1e-9:
            assert positive_pivots(a + a.T) == (values > 0).sum()


@pytest.mark.parametrize("values", [[9, 5, 4, 2, 1], [9, 9, 9, 5, 1], [3, 3, 3, 3, 3], [7, 2, 0, 0, 0], [1e9, 1, 1 - 1e-9, 0.5, 0.1], [0, 0, 0, 0, 0]])
def test_leading_eigenpairs(values):
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((5, 5)))[0]
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_eigenpairs(matrix, 4)
    assert len(found) == min(4, np.count_nonzero(values))
    assert np.allclose(found, values[: len(found)], rtol=0, atol=1e-13 * max(1, values[0]))
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, rtol=0, atol=1e-12 * max(1, values[0]))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_embeddings_equal_a_full_decomposition(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    usable = {
        r.vec_id: tuple(int(np.floor(256 * np.float64(c))) for c in r.embedding)
        for r in documents(spark, folder, "embeddings").collect()
        if r.embedding is not None and all(c is not None and np.isfinite(c) for c in r.embedding)}
    fit = np.array(sorted(set(usable.values())))
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    rows = whitened_embeddings(spark, folder).collect()
    assert len(rows) == 4 * len(usable)
    signs = {}
    for r in rows:
        x, k = np.array(usable[r.vec_id]), r.component - 1
        want = (x - sums / n) @ vectors[:, k] / np.sqrt(values[k])
        sign = signs.setdefault(k, np.sign(want * r.whitened))
        assert abs(r.whitened - sign * want) < 1e-9
        assert r.n == n and r.deviation == sum(int(d) ** 2 for d in n * x - sums)
        assert r.identity_error < 1e-9
    trace = np.trace(centred.T @ centred / n)
    assert {(r.component, round(r.explained, 9)) for r in rows} == {(k + 1, round(v / trace, 9)) for k, v in enumerate(values)}


def vectors_of(spark, vectors):
    return spark.createDataFrame([(i, v, "own") for i, v in enumerate(vectors)], "vec_id LONG, embedding ARRAY<DOUBLE>, whitened STRING")


def test_odd_vectors(spark):
    # A null, an entry that is null or not finite, and repeated vectors.
    vectors = [[0.0, 1.0], [1.0, 0.0], [1.0, 0.0], None, [None, 1.0], [float("nan"), 1.0], [float("-inf"), 1.0], [-0.001, 3.0]]
    rows = whiten(vectors_of(spark, vectors)).collect()
    assert sorted(r.vec_id for r in rows) == [0, 1, 2, 7]
    assert {r.n for r in rows} == {3} and {len(r.whitened) for r in rows} == {2}
    assert next(r.x for r in rows if r.vec_id == 7) == [-1, 768]


def test_vectors_without_variance_and_none_at_all(spark):
    assert {tuple(r.whitened) for r in whiten(vectors_of(spark, [[1.0, 2.0]] * 3)).collect()} == {()}
    assert whiten(vectors_of(spark, [])).count() == 0
    assert whiten(vectors_of(spark, [None])).count() == 0


def test_vectors_of_unequal_length(spark):
    with pytest.raises(ValueError, match="from 1 to 2"):
        whiten(vectors_of(spark, [[1.0], [1.0, 2.0]]))
