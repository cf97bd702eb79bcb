"""Whitened components against a plain eigendecomposition."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import queries, whitening


def test_components_equal_eigenvectors(spark, sf001):
    rows = queries.whitened_vectors(spark, sf001).toPandas()
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").where("embedding IS NOT NULL").toPandas()
    x = np.floor(np.stack(table["embedding"]).astype(float) * 1024).astype(int) + 100_000
    n, s = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    plain = (x - s / n) @ vectors[:, :8] / np.sqrt(values[:8])
    got = rows.pivot(index="vec_id", columns="component", values="whitened").loc[table["vec_id"]]
    assert np.abs(np.abs(got) - np.abs(plain)).max().max() < 1e-6
    first = rows[rows["component"] == 1].set_index("vec_id").loc[table["vec_id"]]
    assert (first["deviation"] == ((n * x - s) ** 2).sum(axis=1)).all() and (rows["n"] == n).all()
    assert np.allclose(rows.groupby("component")["explained"].first(), values[:8] / values.sum())
    assert rows["identity_error"].max() < 1e-9


@pytest.mark.parametrize("vectors,components", [
    ([], 0), ([None, [], [None, 1]], 0), ([[5, 5]], 0), ([[5, 5]] * 4, 0),
    ([[1, 2, 3], [2, 4, 3], [3, 6, 3], [9, 18, 3]], 1),
    ([[1, 0], [0, 1], [3, 3], [7, 7, 7]], 2)],
    ids=["none", "unusable", "one", "equal", "dependent", "odd length"])
def test_odd_vectors(spark, vectors, components):
    rows = spark.createDataFrame([(v,) for v in vectors], "v array<long>")
    usable = whitening.usable_vectors(rows, "v")
    fit = whitening.fit_whitening(usable, "v")
    assert fit.directions.shape[1] == len(fit.explained) == components
    if components:
        white = np.array([r[0] for r in usable.select(fit.apply("v")).collect()])
        assert np.allclose(np.cov(white.T, bias=True), np.eye(components), atol=1e-9)
        assert usable.select(F.max(fit.deviation("v"))).first()[0] > 0


def test_nearly_dependent_dimensions_keep_their_variance(spark):
    base = np.random.default_rng(1).integers(-10**6, 10**6, (400, 3))
    base[:, 2] = base[:, 0] + base[:, 1] + np.arange(400) % 2
    rows = spark.createDataFrame([(r.tolist(),) for r in base], "v array<long>")
    fit = whitening.fit_whitening(rows, "v")
    exact = np.linalg.svd(base - base.mean(axis=0), compute_uv=False) ** 2
    assert np.allclose(fit.explained, exact / exact.sum(), rtol=1e-4) and fit.identity_error < 1e-4
