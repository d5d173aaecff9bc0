"""Whitening against numpy and against matrices with known roots."""

import numpy as np

from tidemark.llm import whitening as W

VECTORS = "vec_id long, embedding array<float>, deviation string"


def test_polynomial_roots_and_components(spark):
    rng = np.random.default_rng(2)
    # Roots 50, 9, 9, 9, 4 and 0 of a matrix of whole numbers: blocks turned by whole rotations of length 5.
    turn = np.kron(np.eye(3, dtype=np.int64), np.array([[3, -4], [4, 3]]))
    matrix = (turn @ np.diag([50, 9, 9, 9, 4, 0]) @ turn.T).tolist()
    poly = W.characteristic_polynomial(spark, matrix)
    assert poly == [round(c) for c in np.poly([1250, 225, 225, 225, 100, 0])]
    roots = W.largest_roots(poly, 2025, 16)
    assert np.allclose([float(r) for r in roots], [1250, 225, 225, 225, 100], rtol=1e-15)
    axes = []
    for root in roots:
        axes.append(W.null_vector(np.array([[W.Decimal(x) for x in row] for row in matrix], object), root, axes))
    axes = np.array(axes, float)
    assert np.allclose(axes @ axes.T, np.eye(5), atol=1e-14)
    assert np.allclose(np.array(matrix) @ axes.T, axes.T * [float(r) for r in roots], atol=1e-11)
    y = rng.integers(-10**9, 10**9, (9, 7))
    big = (y.T.astype(object) @ y.astype(object)).tolist()
    poly = W.characteristic_polynomial(spark, big)
    # Exact checks: the constant term is the determinant, the second coefficient the trace.
    assert poly[1] == -sum(big[i][i] for i in range(7))
    assert -poly[7] == _determinant(big)


def _determinant(m):
    """By Laplace expansion, in whole numbers."""
    if len(m) == 1:
        return m[0][0]
    return sum((-1) ** j * m[0][j] * _determinant([r[:j] + r[j + 1:] for r in m[1:]]) for j in range(len(m)))


def test_primes():
    assert W.primes_below(100, 5) == [97, 89, 83, 79, 73]
    assert W.primes_below(2**31, 2) == [2147483647, 2147483629]


def test_whitened_vectors_equal_numpy(spark):
    rng = np.random.default_rng(5)
    x = (rng.normal(size=(700, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    x[200:430] = x[3]  # a third are copies
    rows = [(i, v.tolist(), None) for i, v in enumerate(x)] + [(3, x[3].tolist(), None)]
    odd = [(900, None, None), (901, [float("nan")] * 6, None), (902, [None] + [0.0] * 5, None), (903, [], None), (904, [1.0], None)]
    found, model = W.whiten_vectors(spark.createDataFrame(rows + odd, VECTORS).repartition(4), components=4)
    got = sorted(found.collect(), key=lambda r: r["vec_id"])
    assert len(got) == 701
    whole = np.floor(x.astype(float) * 64).astype(np.int64)
    fit = np.unique(whole, axis=0)
    n, sums = len(fit), fit.sum(0)
    assert model.n == n and model.sums == sums.tolist()
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert np.allclose(model.values, values[::-1][:4], rtol=1e-12)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-12)
    for r in got:
        y = whole[r["vec_id"]]
        assert int(r["deviation"]) == int(((n * y - sums) ** 2).sum())
        want = (y - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(model.values)
        assert np.allclose(np.abs(r["whitened"]), np.abs(want), atol=1e-9)
    assert {r["identity_error"] for r in got} == {got[0]["identity_error"]} and got[0]["identity_error"] < 1e-9


def test_equal_and_no_vectors(spark):
    same = spark.createDataFrame([(1, [0.5, 0.5], None), (2, [0.5, 0.5], None)], VECTORS)
    found, model = W.whiten_vectors(same)
    assert [(r["vec_id"], r["deviation"], r["whitened"]) for r in found.orderBy("vec_id").collect()] == [(1, 0, []), (2, 0, [])]
    flat = spark.createDataFrame([(1, [0.5, 1.0], None), (2, [0.5, 2.0], None)], VECTORS)
    found, model = W.whiten_vectors(flat)
    assert sorted(abs(round(r["whitened"][0], 9)) for r in found.collect()) == [1, 1] and len(model.values) == 1
    assert W.whiten_vectors(same.limit(0))[0].collect() == []
