"""Whitening against numpy's eigenvectors.  All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hostscope.llm import whitening


@pytest.mark.parametrize("spectrum", [
    np.arange(1, 41), np.geomspace(1e-9, 1e6, 30), [5, 5, 5, 2, 2, 1], [3] * 7, [0, 0, 0, 4], [2], [0, 0], [1e5, *[1e-3] * 20]])
def test_components_of_known_spectra(spectrum):
    spectrum = np.sort(np.array(spectrum, dtype=float))[::-1]
    n = len(spectrum)
    q, _ = np.linalg.qr(np.random.default_rng(n).standard_normal((n, n)))
    a = (q * spectrum) @ q.T
    a = (a + a.T) / 2
    values, vectors = whitening.principal_components(a, min(8, n))
    tolerance = 1e-13 * max(spectrum[0], 1e-300) * n
    assert np.allclose(values, spectrum[:8], rtol=0, atol=tolerance)
    assert np.allclose(vectors.T @ vectors, np.eye(min(8, n)), atol=1e-12)
    assert np.linalg.norm(a @ vectors - vectors * values) <= 10 * tolerance


def test_polar_factor_is_the_sign_of_the_spectrum():
    q, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((12, 12)))
    spectrum = np.array([5, 3, 1e-6, -1e-8, -2, -7, 9, 1, -1, 4, -4, 0.5])
    assert np.allclose(whitening.polar_factor((q * spectrum) @ q.T), (q * np.sign(spectrum)) @ q.T, atol=1e-7)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    data = (rng.standard_normal((500, 12)) @ rng.standard_normal((12, 12))).astype(np.float32)
    odd = [None, [], [1.0], [float("nan")] * 12, [float("inf")] * 12, [None] * 12, [1e30] * 12]
    rows = [(n, v.tolist(), "x") for n, v in enumerate(data)] + [(900 + n, v, None) for n, v in enumerate(odd)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string").repartition(5)
    got = whitening.whiten(whitening.integer_vectors(docs, F.col("embedding"))).collect()
    assert len(got) == 500 * 8
    x = np.floor(data.astype(float) * 1024).astype(int) + 100_000
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    whitened = np.zeros((500, 8))
    for r in got:
        whitened[r.vec_id, r.component - 1] = r.whitened
        assert r.n == 500 and r.identity_error < 1e-9
        assert r.deviation == int(((500 * x[r.vec_id] - x.sum(axis=0)) ** 2).sum())
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
    expected = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert np.allclose(np.abs(whitened), np.abs(expected), atol=1e-8)
    assert np.allclose(np.abs(whitened.T @ expected / 500), np.eye(8), atol=1e-8)


def test_vectors_without_variance_and_large_ones(spark):
    rows = lambda *x: spark.createDataFrame([(n, v) for n, v in enumerate(x)], "vec_id long, x array<long>")
    assert {(r.component, r.deviation, r.whitened, r.explained, r.identity_error) for r in whitening.whiten(rows([5, 6], [5, 6])).collect()} \
        == {(1, 0, 0.0, 0.0, 0.0), (2, 0, 0.0, 0.0, 0.0)}
    assert whitening.whiten(rows()).count() == 0
    big = [[0, 3], [2 ** 50, 4], [7, 5]]
    sums = [sum(v) for v in zip(*big)]
    got = {r.vec_id: int(r.deviation) for r in whitening.whiten(rows(*big)).collect()}
    assert got == {n: sum((3 * x - s) ** 2 for x, s in zip(v, sums)) for n, v in enumerate(big)}
