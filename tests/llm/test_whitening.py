"""Whitened embeddings against plain NumPy, odd rows included."""

import numpy as np

from quarry.llm import whitening


def test_eigenvectors_of_close_eigenvalues_are_exact():
    rng = np.random.default_rng(5)
    turn = np.linalg.qr(rng.normal(size=(24, 24)))[0]
    # a far pair, a cluster that single precision can't tell apart, equal values, and a null space
    values = np.array([9, 4, *(1 + np.arange(8) * 1e-9), *[0.5] * 6, 1e-3, *[0] * 7])
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, x = whitening.eigenpairs(matrix)
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-15)
    assert np.abs(x.T @ x - np.eye(24)).max() < 1e-15
    exact = matrix.astype(np.longdouble) @ x - x * found
    assert np.abs(exact).max() < 2e-15
    assert np.allclose(np.abs((turn[:, :2] * x[:, :2]).sum(0)), 1, atol=1e-15)


def test_components_equal_numpy_and_odd_vectors_are_left_out(spark):
    rng = np.random.default_rng(6)
    data = rng.normal(size=(500, 12)) * np.arange(1, 13)
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(data)]
    odd = [None, [float("nan")] * 12, [float("inf")] * 12, [1.0, None] * 6, [1.0] * 5, []]
    rows += [(900 + i, v, "clash") for i, v in enumerate(odd)] + [(None, data[0].tolist(), "clash"), rows[0]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, white string")
    x = np.floor(np.array([*data, data[0], data[0]]) * 1024).astype(int) + 100000
    n, total = len(x), x.sum(0)
    value, direction = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = ((x - x.mean(0)) @ direction / np.sqrt(value))[:, ::-1]
    found = whitening.whiten(vectors).collect()
    assert len(found) == n * 8 and {r.n for r in found} == {n} and found[0].identity_error < 1e-9
    for r in found:
        own = x[r.vec_id or 0]
        assert r.deviation == r.exact_deviation == int(((n * own - total) ** 2).sum())
        assert np.isclose(abs(r.whitened), abs(expected[r.vec_id or 0, r.component - 1]))
        assert np.isclose(r.explained, value[-r.component] / value.sum())


def test_vectors_without_variance_and_empty_tables(spark):
    same = spark.createDataFrame([(i, [1.0, -2.5]) for i in range(4)], "vec_id long, embedding array<float>")
    rows = whitening.whiten(same).collect()
    assert len(rows) == 8 and all((r.deviation, r.whitened, r.explained, r.identity_error) == (0, None, None, None) for r in rows)
    assert whitening.whiten(same.limit(0)).count() == 0


def test_squares_beyond_64_bits_stay_exact():
    model = whitening.Whitening(10**9, np.array([10**14, -(10**15)]), None, None, None)
    x = np.array([[3 * 10**5, 7], [0, 0]])
    expected = [sum((10**9 * int(v) - int(s)) ** 2 for v, s in zip(row, model.sums)) for row in x]
    assert [int(v) for v in whitening._squares(x, model)] == expected
