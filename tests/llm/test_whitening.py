"""Whitening against plain integer and floating-point arithmetic."""

from __future__ import annotations

import numpy as np
import pytest

from keelson.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, whitened string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], SCHEMA)


def test_whitened_vectors_have_unit_covariance(spark):
    r = np.random.default_rng(0)
    data = r.standard_normal((300, 6)) @ r.standard_normal((6, 6)) + 40
    odd = [None, [], [1.0] * 5, [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1e30] * 6]
    df = frame(spark, [*data.tolist(), *odd]).repartition(3)
    model = whitening.fit(df, "embedding", components=4)
    rows = {x["vec_id"]: x for x in whitening.whiten(df, model, "embedding").collect()}
    assert sorted(rows) == list(range(300)) and model.n == 300
    x = np.floor(data * 64).astype(np.int64)
    assert model.sums.tolist() == x.sum(axis=0).tolist()
    assert all(int(rows[i]["deviation"]) == int(((300 * x[i] - x.sum(axis=0)) ** 2).sum()) for i in rows)
    out = np.array([rows[i]["whitened"] for i in range(300)])
    assert np.abs(out.T @ out / 300 - np.eye(4)).max() < 1e-9 and model.identity_error < 1e-9
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert np.allclose(model.explained, values[:4] / values.sum(), rtol=1e-9)


@pytest.mark.parametrize("size", [1, 63, 64, 200])
def test_bit_planes_give_exact_products(size):
    x = np.random.default_rng(size).integers(0, 1 << 45, (size, 3))
    want = [[sum(int(a) * int(b) for a, b in zip(x[:, i], x[:, j])) for j in range(3)] for i in range(3)]
    assert whitening.cross_products(x).tolist() == want
    assert whitening.cross_products(x % 7).tolist() == ((x % 7).T @ (x % 7)).tolist()


def test_large_entries_stay_exact(spark):
    data = [[2.0**30 + i * i, -(2.0**30) + i] for i in range(5)]
    df = frame(spark, data)
    model = whitening.fit(df, "embedding", components=9)
    x = [[int(v * 64) for v in row] for row in data]
    sums = [sum(c) for c in zip(*x)]
    got = {r["vec_id"]: int(r["deviation"]) for r in whitening.whiten(df, model, "embedding").collect()}
    assert got == {i: sum((5 * v - s) ** 2 for v, s in zip(row, sums)) for i, row in enumerate(x)}
    assert len(model.variances) == 2 and model.identity_error < 1e-6


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_without_variance_there_are_no_axes(spark, vectors):
    model = whitening.fit(frame(spark, vectors), "embedding", components=3)
    assert len(model.variances) == 0
    assert all(r["whitened"] == [] for r in whitening.whiten(frame(spark, vectors), model, "embedding").collect())
