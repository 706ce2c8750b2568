"""Components by contour integration against a dense eigenvalue solver, and whitening of small tables."""

import numpy as np
import pytest

from ledgerloom.llm import whitening as X


@pytest.mark.parametrize("spectrum", [
    np.linspace(1, 2, 40), np.r_[np.full(20, 3.0), np.linspace(0, 1, 20)], np.geomspace(1e-9, 1e6, 40), np.r_[5.0, np.zeros(39)],
    3 + 1e-9 * np.arange(40), np.arange(1.0, 4.0)])
def test_leading_components(spectrum):
    d = len(spectrum)
    q, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((d, d)))
    matrix = (q * spectrum) @ q.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = X.leading_components(matrix, 16)
    want = np.sort(np.linalg.eigvalsh(matrix))[::-1][:16]
    want = want[want > d * X.EPS * np.abs(matrix).sum(0).max()]
    assert np.allclose(values, want, rtol=1e-12, atol=1e-13 * spectrum.max())
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * spectrum.max()


def test_inertia_counts():
    matrix = np.diag([1.0, 2, 2, 5]) + 0.0
    below = X.inertia(matrix)
    assert [below(v) for v in (0, 1.5, 3, 9)] == [0, 1, 3, 4]


def test_whitened_table(spark):
    rng = np.random.default_rng(5)
    x = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)) * 50).astype(int) + 1_000_000
    rows = [(i, v.tolist(), "kept", 1) for i, v in enumerate(x)] + [(900, x[0].tolist(), "again", 1)] * 3
    rows += [(901, None, None, None), (902, [1, None, 3, 4, 5, 6], "", 0)]
    df = spark.createDataFrame(rows, "id long, v array<long>, note string, whitened int").repartition(5)
    model = X.fit(df, "v", 4)
    distinct = np.unique(x, axis=0)
    assert model.n == len(distinct) and model.identity_error < 1e-9
    got = {r.id: r for r in X.whiten(df, model, "v").collect()}
    assert len(got) == 301 and got[900].whitened == got[0].whitened and got[5].note == "kept"
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    want = (x - distinct.mean(0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs([got[i].whitened for i in range(300)]), np.abs(want), atol=1e-6)
    n, sums = len(distinct), [int(s) for s in distinct.sum(0)]
    assert all(got[i].deviation == sum((n * int(a) - s) ** 2 for a, s in zip(x[i], sums)) for i in range(300))


def test_no_and_equal_vectors(spark):
    schema = "v array<long>"
    assert X.fit(spark.createDataFrame([], schema), "v") is None
    same = spark.createDataFrame([([1, 2],)] * 5, schema)
    model = X.fit(same, "v")
    assert [tuple(r) for r in X.whiten(same, model, "v").select("whitened", "deviation").collect()] == [([], 0)] * 5
