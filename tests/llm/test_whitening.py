"""Whitening against numpy's own eigenvalues."""

from __future__ import annotations

import numpy as np
import pytest

from reviewlab.llm import whitening


def reference(x: np.ndarray, components: int):
    x = np.unique(x, axis=0)
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    return values[::-1][:components], vectors[:, ::-1][:, :components], values.sum()


@pytest.mark.parametrize("offset", [0, 1_000_000])
def test_components_of_distinct_vectors(spark, offset):
    x = np.random.default_rng(1).normal(size=(300, 7)) @ np.diag([9, 5, 3, 2, 1, 0.5, 0.1]) * 50
    x = np.floor(x).astype(int) + offset
    rows = [(i, v) for i, v in enumerate(np.concatenate([x, np.repeat(x[:1], 200, axis=0)]).tolist())]
    vectors = spark.createDataFrame(rows, "id long, v array<long>").repartition(4)
    model = whitening.fit_whitening(vectors, "v", 5)
    values, axes, total = reference(x, 5)
    assert model.fit.n == len(np.unique(x, axis=0)) and model.fit.sums.tolist() == np.unique(x, axis=0).sum(0).tolist()
    assert np.allclose(model.variances, values, rtol=1e-9) and np.allclose(model.explained, values / total, rtol=1e-9)
    assert np.allclose(np.abs((model.components * axes).sum(0)), 1, atol=1e-10)
    assert model.identity_error < 1e-8
    white = {r["id"]: r["whitened"] for r in whitening.whiten(vectors, model, "v").collect()}
    assert len(white) == 500
    want = (x[3] - np.unique(x, axis=0).mean(0)) @ model.components / np.sqrt(values)
    assert np.allclose(white[3], want, atol=1e-6)


def test_incomplete_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (1, None), (2, [nan, 1.0]), (3, [inf, 1.0]), (4, [None, 1.0]), (5, []), (6, [3.0]), (7, [3.0, 2.0]), (8, [1.0, 2.0]), (None, [2.0, 2.0])]
    vectors = spark.createDataFrame([(i, v, "w") for i, v in rows], "id long, embedding array<double>, whitened string")
    model = whitening.fit_whitening(vectors)
    assert model.fit.n == 3 and model.components.shape == (2, 1)  # the second entry never varies
    found = whitening.whiten(vectors, model)
    assert found.columns == ["id", "embedding", "whitened"]
    assert {r["id"]: round(r["whitened"][0] ** 2, 9) for r in found.collect()} == {0: 1.5, 7: 1.5, 8: 1.5, None: 0.0}


def test_empty_and_constant_tables(spark):
    assert whitening.fit_whitening(spark.createDataFrame([], "embedding array<float>")) is None
    same = spark.createDataFrame([([1.5, 2.5],)] * 3, "embedding array<float>")
    model = whitening.fit_whitening(same)
    assert model.components.shape == (2, 0)
    assert [r["whitened"] for r in whitening.whiten(same, model).collect()] == [[], [], []]


def test_factor_and_rotation():
    rows = np.random.default_rng(2).normal(size=(40, 9))
    matrix = rows.T @ rows
    matrix[:, 4] = matrix[4, :] = 0
    factor = whitening.pivoted_cholesky(matrix)
    assert factor.shape == (9, 8) and np.allclose(factor @ factor.T, matrix)
    columns = whitening.orthogonal_columns(factor)
    products = columns.T @ columns
    assert np.allclose(products, np.diag(np.diag(products)), atol=1e-10) and np.allclose(columns @ columns.T, matrix)
