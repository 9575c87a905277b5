import math

import numpy as np
import pytest

from erario.llm import whitening
from erario.llm.bidiagonal import right_singular

SCHEMA = "vec_id long, embedding array<float>, id string, v int, component string, deviation string"


def vectors(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [x if x is None else float(x) for x in v], "x", 1, None, "d") for i, v in rows], SCHEMA)


def drawn(seed, *shape):
    return np.random.default_rng(seed).normal(size=shape)


@pytest.mark.parametrize(
    "matrix",
    [
        drawn(1, 50, 50),
        np.triu(drawn(2, 30, 30)) * 10.0 ** np.arange(0, -7.5, -0.25),
        np.eye(7),
        np.linalg.qr(drawn(3, 60, 60))[0] * np.repeat([3.0, 2.0, 1.0], 20),
        drawn(4, 9, 2) @ drawn(5, 2, 9),
        np.zeros((4, 4)),
        np.array([[3.0]]),
    ],
    ids=["random", "graded", "identity", "repeated values", "two dimensions only", "zero", "single"],
)
def test_singular_values_and_vectors(matrix):
    values, directions = right_singular(matrix)
    expected = np.linalg.svd(matrix, compute_uv=False) ** 2
    expected = expected[expected > 1e-22 * expected[0]]
    np.testing.assert_allclose(values, expected, rtol=1e-12)
    np.testing.assert_allclose(directions.T @ directions, np.eye(len(values)), atol=1e-11)
    np.testing.assert_allclose(matrix.T @ (matrix @ directions), directions * values, atol=1e-12 * max(1, expected.max(initial=0)))


def test_components_equal_the_covariance_matrix_eigenvectors(spark):
    data = (drawn(6, 400, 12) * np.linspace(1, 3, 12)).astype(np.float32)
    rows = vectors(spark, [*enumerate(data.tolist()), (0, data[0].tolist()), (None, data[1].tolist())]).repartition(7)
    data = np.vstack([data, data[:2]])
    model = whitening.fit(rows, most=5)
    found = whitening.whiten(rows, model).toPandas()
    x = np.floor(64 * data.astype(float)).astype(np.int64) + 1_000_000
    n, away = len(x), x - x.mean(axis=0)
    values, directions = np.linalg.eigh(away.T @ away / n)
    white = (away @ directions[:, ::-1] / np.sqrt(values[::-1]))[:, :5]
    assert len(found) == 5 * n
    for i in (3, 250):
        own = found[found["id"] == i].sort_values("component")
        np.testing.assert_allclose(np.abs(own["whitened"]), np.abs(white[i]), atol=1e-9)
        assert set(own["deviation"]) == {int(((n * x[i] - x.sum(axis=0)) ** 2).sum())}
        np.testing.assert_allclose(own["distance"], np.linalg.norm(away[i]))
        np.testing.assert_allclose(own["explained"], values[::-1][:5] / values.sum())
    assert whitening.identity_error(rows, model) < 1e-9


def test_odd_vectors(spark):
    good = [(1, [1, 0, 5]), (2, [0, 1, 5]), (3, [-1, -1, 5]), (3, [1, 1, 5])]
    odd = [(4, None), (5, [1, None, 0]), (6, [math.nan, 0, 0]), (7, [math.inf, 0, 0]), (8, []), (9, [1, 2])]
    rows = vectors(spark, good + odd)
    model = whitening.fit(rows)
    # The third dimension never changes, so two components remain.
    assert (model.rows, len(model.variances)) == (4, 2)
    assert sorted(r["id"] for r in whitening.whiten(rows, model).where("component = 1").collect()) == [1, 2, 3, 3]
    for none in ([], odd[:5]):
        assert whitening.fit(vectors(spark, none)) is None
        assert whitening.whiten(vectors(spark, none), None).count() == 0
    same = vectors(spark, [(1, [2, 2]), (2, [2, 2])])
    assert whitening.whiten(same, whitening.fit(same)).count() == 0


def test_deviations_beyond_64_bits_are_null():
    assert whitening._squared_lengths(np.array([[3_000_000_000, 0], [3_000_000_000, 3_000_000_000]])) == [9 * 10**18, None]
