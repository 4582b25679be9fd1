"""Whitening against NumPy's own eigenvectors, on small vectors that include odd ones."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewatch.llm import whitening

COLUMNS = "id int, vector array<bigint>, whitened string, cell int, value string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "w", 1, None) for i, v in enumerate(vectors)], COLUMNS).repartition(3)


def whole(matrix):
    return [[int(x) for x in row] for row in matrix]


def expected(matrix):
    """Variances, largest first, and whitened rows."""
    away = (matrix - matrix.mean(axis=0)).astype(float)
    values, vectors = np.linalg.eigh(away.T @ away / len(matrix))
    values, vectors = values[::-1], vectors[:, ::-1]
    return values, away @ vectors / np.sqrt(values)


def test_equals_eigenvectors_far_from_the_origin(spark):
    rng = np.random.default_rng(1)
    matrix = rng.integers(-50, 50, (300, 5)) @ rng.integers(-3, 4, (5, 5)) + 10**6
    matrix = np.concatenate([matrix, matrix[:40]])  # rows that repeat
    odd = [None, [], [1, None, 3, 4, 5], [1, 2]]
    rows = table(spark, [*whole(matrix), *odd])
    model = whitening.fitted(rows, 4)
    values, places = expected(matrix)
    assert model.n == len(matrix) and np.allclose(model.variances, values[:4], rtol=1e-10)
    assert model.total_variance == pytest.approx(values.sum())

    placed = model.applied(rows)
    assert whitening.identity_error(placed, model.n) < 1e-9
    got = {r.id: r.whitened for r in placed.collect()}
    assert sorted(got) == list(range(len(matrix)))
    mine = np.array([got[i] for i in range(len(matrix))])
    signs = np.sign((mine * places[:, :4]).sum(axis=0))
    assert np.allclose(mine * signs, places[:, :4], atol=1e-8)


def test_directions_of_very_different_size_and_without_variance(spark):
    rng = np.random.default_rng(2)
    matrix = rng.integers(-9, 10, (200, 4)) * np.array([10**9, 10**5, 100, 1])
    matrix = np.c_[matrix, matrix[:, 0], np.full(200, 7)]  # one dimension repeats, one is constant
    model = whitening.fitted(table(spark, whole(matrix)), 6)
    lengths = np.linalg.svd((matrix - matrix.mean(axis=0)).astype(float), compute_uv=False)
    assert np.allclose(model.variances, lengths[:4] ** 2 / 200, rtol=1e-6)


def test_nothing_to_whiten(spark):
    assert whitening.fitted(table(spark, []), 3) is None
    assert whitening.fitted(table(spark, [None, []]), 3) is None
    equal = table(spark, [[1, 2]] * 5)
    model = whitening.fitted(equal, 3)
    assert len(model.variances) == 0 and whitening.identity_error(model.applied(equal), model.n) == 0


def test_fixed_point(spark):
    row = spark.createDataFrame([([0.5, -0.01, float("nan"), float("inf"), None, 1e30],)], "v array<float>")
    assert row.select(whitening.fixed_point(F.col("v"), 64)).first()[0] == [32, -1, None, None, None, None]


def test_sums_that_would_overflow_are_refused(spark):
    with pytest.raises(ValueError, match="fewer steps"):
        whitening.fitted(table(spark, [[2**62, 1], [0, 1]]), 1)
