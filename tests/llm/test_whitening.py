"""Whitening against the full covariance of small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import whitening


@pytest.mark.parametrize("spectrum", [
    np.linspace(60, 58, 64), np.r_[400, 130, np.linspace(70, 50, 62)], np.r_[5, 5, 5, np.zeros(61)], np.geomspace(1e6, 1e-3, 200), np.ones(10), np.zeros(40),
], ids=["flat", "two large", "three directions", "steep", "small", "nothing"])
def test_leading_eigenvectors(spectrum):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(spectrum),) * 2))[0]
    matrix, passes = (turn * spectrum) @ turn.T, []
    wanted = min(16, len(spectrum))
    values, vectors = whitening.leading(lambda q: passes.append(1) or matrix @ q, len(spectrum), wanted)
    assert np.allclose(values, np.sort(spectrum)[::-1][:wanted], rtol=0, atol=1e-12 * max(spectrum[0], 1e-12))
    assert np.allclose(vectors.T @ vectors, np.eye(wanted), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-12 * max(spectrum[0], 1e-12)
    assert len(passes) < 250


def test_whitened_rows_equal_the_full_covariance(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((300, 40)) * np.linspace(3, 1, 40)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, vectors[0].tolist()) for i in range(50)]
    # made up: vectors that cannot be used
    rows += [(2000, None), (2001, []), (2002, [1.0] * 39 + [None]), (2003, [1.0] * 39 + [float("nan")]), (2004, [float("inf")] * 40), (2005, [1.0] * 7)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumns({"whitened": F.lit("x"), "block": F.lit(None).cast("int")})
    on_grid = whitening.on_grid(df, "embedding")
    model = whitening.fit(on_grid, "embedding")
    found = {r.vec_id: r for r in whitening.whiten(on_grid, model, "embedding").collect()}

    x = np.floor(vectors.astype(float) * 64).astype(np.int64) + 1_000_000
    centred = x - x.sum(0) / len(x)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    expected = centred @ axes[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    assert set(found) == {*range(300), *range(1000, 1050)} and model.n == 300
    got = np.array([found[i].whitened for i in range(300)])
    assert np.allclose(got * np.sign((got * expected).sum(0)), expected, atol=1e-9)
    exact = [sum((300 * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(0))) for row in x]
    assert [found[i].deviation for i in range(300)] == exact and found[1000].deviation == exact[0]
    assert model.identity_error < 1e-10 and abs(model.trace - values.sum()) < 1e-9 * values.sum()


def test_tables_with_little_in_them(spark):
    schema = "vec_id long, embedding array<double>"
    assert whitening.fit(whitening.on_grid(spark.createDataFrame([], schema), "embedding"), "embedding") is None
    for rows, components in ([(1, [1.0, 2.0]), (2, [1.0, 2.0])], 0), ([(1, [1.0, 2.0]), (2, [3.0, 1e300])], 1):
        df = whitening.on_grid(spark.createDataFrame(rows, schema), "embedding")
        model = whitening.fit(df, "embedding")
        assert [len(r.whitened) for r in whitening.whiten(df, model, "embedding").collect()] == [components] * 2


def test_embeddings(spark, sf0001):
    found = whitening.whitened_vectors(spark, sf0001)
    assert found.count() == 16 * 500 and found.select("identity_error").distinct().first()[0] < 1e-10
