"""Whitening against numpy's decomposition of the covariance."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from taskweave.llm import whitening


def vectors(spark, values: np.ndarray):
    rows = [(i, v.tolist(), "x") for i, v in enumerate(values)]
    rows += [(len(rows) + i, v, "x") for i, v in enumerate([None, [], [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [1.0]])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string")


def whole(table):
    return whitening.usable(table, "embedding").withColumn("vector", F.transform("embedding", lambda x: F.floor(x)))


def test_whitened_coordinates_equal_numpy(spark):
    rng = np.random.default_rng(1)
    values = np.floor(rng.standard_normal((400, 6)) * [900, 500, 300, 100, 40, 9]) + 1_000_000
    values[100:250] = values[0]  # copies count once
    model = whitening.fit(whole(vectors(spark, values)), "vector", components=4)
    distinct = np.unique(values, axis=0)
    spread, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    want = (values - distinct.mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(spread[::-1][:4])
    found = whitening.whiten(whole(vectors(spark, values)), "vector", model).orderBy("vec_id").toPandas()
    assert found["vec_id"].tolist() == list(range(400))
    got = np.stack(found["whitened"])
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-8
    assert model.n == len(distinct) and model.sums == distinct.sum(axis=0).astype(int).tolist()
    assert np.allclose(model.explained, spread[::-1][:4] / spread.sum()) and model.identity_error < 1e-10


def test_flat_directions_are_no_components(spark):
    values = np.array([[i, 2 * i, 5, 0, 0, i % 2] for i in range(20)], float)
    model = whitening.fit(whole(vectors(spark, values)), "vector")
    assert len(model.variances) == 2 and model.identity_error < 1e-10
    assert not len(whitening.fit(whole(vectors(spark, values[:1])), "vector").variances)
    assert whitening.fit(whole(vectors(spark, values[:0])).where("false"), "vector") is None


@pytest.mark.parametrize("width", [1, 2, 7, 64])
def test_factor_rebuilds_its_matrix(width):
    rows = np.random.default_rng(width).standard_normal((200, width)) * np.logspace(0, -5, width)
    square = rows.T @ rows
    factor = whitening.cholesky(square)
    assert np.allclose(factor @ factor.T, square, atol=1e-12)
    directions, variances = whitening.eigen(square)
    assert np.allclose(directions.T @ directions, np.eye(width), atol=1e-12)
    assert np.allclose(square @ directions, directions * variances, atol=1e-11) and (np.diff(variances) <= 0).all()
