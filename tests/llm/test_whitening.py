"""Whitening against numpy over the same rows, with odd vectors among them."""

import numpy as np
import pytest

from adrank.llm import whitening

DIMS = 6
draw = np.random.default_rng(2)
GOOD = (draw.normal(size=(70, DIMS)) @ draw.normal(size=(DIMS, DIMS))).astype(np.float32)
ODD = [None, [None] * DIMS, [float("nan")] + [0.0] * 5, [float("inf")] + [1.0] * 5]


@pytest.fixture(scope="module")
def vectors(spark):
    rows = [[float(x) for x in v] for v in GOOD] + ODD + [[float(x) for x in GOOD[0]]] * 40
    return spark.createDataFrame([(i, v, 5) for i, v in enumerate(rows)],
                                 "vec_id long, embedding array<float>, deviation int").repartition(3)


def test_equals_plain_covariance_and_whitens(vectors):
    x = np.floor(GOOD.astype(float) * 256).astype(int)
    n, sums = len(x), x.sum(0)
    spread = (x - sums / n).T @ (x - sums / n) / n
    values = np.linalg.eigvalsh(spread)[::-1]
    fitted = whitening.distinct_steps(vectors)
    model = whitening.fit_whitening(fitted, 4)
    assert model.n == n and model.sums == sums.tolist()
    assert np.allclose(model.variances, values[:4], rtol=1e-12)
    assert np.allclose(model.explained, values[:4] / values.sum(), rtol=1e-12)
    rows = whitening.whiten(vectors, model).collect()
    assert len(rows) == len(GOOD) + 40
    for row in rows:
        i = row.vec_id if row.vec_id < n else 0
        assert row.deviation == ((n * x[i] - sums) ** 2).sum()
        assert np.allclose(row.whitened, (x[i] - sums / n) @ model.axes.T / np.sqrt(values[:4]))
    assert whitening.identity_error(fitted, model) <= 1e-9


def test_cross_products_stay_exact_for_wide_ranges(spark):
    rows = [[2**40 + 3, -7], [-(2**40), 2**39 + 1], [5, 0], [2**63 - 1, -(2**63)]]
    frame = spark.createDataFrame([(r,) for r in rows], "x array<long>")
    got = whitening.cross_products(frame, 2, -(2**63), 2**63 - 1)
    shifted = [[a + 2**63, b + 2**63, 1] for a, b in rows]
    assert got.tolist() == [[sum(r[i] * r[j] for r in shifted) for j in range(3)] for i in range(3)]


def test_too_few_or_equal_vectors(spark, vectors):
    empty = whitening.distinct_steps(vectors.limit(0))
    assert whitening.whiten(vectors.limit(0), whitening.fit_whitening(empty, 4)).count() == 0
    assert whitening.identity_error(empty, whitening.fit_whitening(empty, 4)) is None
    one = spark.createDataFrame([(1, [0.5, 0.25, 1e300]), (2, [0.5, 0.25, 1e300])], "vec_id long, embedding array<double>")
    model = whitening.fit_whitening(whitening.distinct_steps(one), 2)
    assert {(r.deviation, tuple(r.whitened)) for r in whitening.whiten(one, model).collect()} == {(0, (None, None))}
    # Two vectors span one axis; the shorter one is filled up with zeros.
    two = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0])], "vec_id long, embedding array<double>")
    fitted = whitening.distinct_steps(two)
    model = whitening.fit_whitening(fitted, 2)
    got = {r.vec_id: r.whitened for r in whitening.whiten(two, model).collect()}
    assert abs(got[1][0]) == pytest.approx(1) and got[1][0] == -got[2][0] and got[1][1] is None
    assert whitening.identity_error(fitted, model) == 0
