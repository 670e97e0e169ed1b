"""Whitened vectors against a full eigendecomposition."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pooltrace.llm.whitening import deviation, main_components, whitened


def _whiten(spark, rows, count):
    vectors = spark.createDataFrame([(i, row) for i, row in enumerate(rows)], "vec_id long, vector array<long>")
    found = main_components(vectors, count)
    columns = whitened(F.col("vector"), found).alias("w"), deviation(F.col("vector"), found).alias("d")
    result = sorted(vectors.select("vec_id", *columns).collect())
    return found, np.array([r.w for r in result]), [r.d for r in result]


@pytest.mark.parametrize("size", [12, 40])
def test_same_as_full_decomposition(spark, size):
    rng = np.random.default_rng(1)
    rows = np.floor(rng.standard_normal((400, size)) * np.linspace(20, 28, size)).astype(int) + 1_000_000
    found, white, apart = _whiten(spark, rows.tolist(), 8)
    centred = rows - rows.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(rows))
    values, vectors = values[::-1][:8], vectors[:, ::-1][:, :8]
    assert np.allclose(found.variances, values, rtol=1e-12)
    assert found.total_variance == pytest.approx(centred.var(axis=0).sum())
    assert np.allclose(np.abs(white), np.abs(centred @ vectors / np.sqrt(values)), atol=1e-8)
    assert found.identity_error == pytest.approx(np.abs(white.T @ white / len(rows) - np.eye(8)).max(), abs=1e-12)
    assert apart == [sum((len(rows) * x - s) ** 2 for x, s in zip(row, rows.sum(axis=0).tolist())) for row in rows.tolist()]


def test_odd_vectors(spark):
    assert main_components(spark.createDataFrame([], "vector array<long>"), 3) is None
    found, white, apart = _whiten(spark, [[5, 5]] * 3, 3)  # equal vectors vary in no direction
    assert white.shape == (3, 0) and apart == [0, 0, 0] and found.identity_error == 0
    found, white, _ = _whiten(spark, [[0, 0, 7], [4, 4, 7], [0, 0, 7], [4, 4, 7]], 3)
    assert found.variances.tolist() == pytest.approx([8]) and np.abs(white).ravel().tolist() == pytest.approx([1] * 4)
    _, _, apart = _whiten(spark, [[2**62], [-(2**62)]], 1)
    assert apart == [None, None]
