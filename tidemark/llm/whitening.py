"""Whitening vectors: uncorrelated components of unit variance, largest variance first.

The centred rows are a tall matrix X.  Shifted CholeskyQR factors it without holding it in one
place: a distributed pass sums the Gram matrix of the rows, its Cholesky factor R
orthogonalises them by a triangular solve, and further passes do the same to the solved rows
until their Gram matrix is the identity.  The product of the factors is the R of X = QR, and its
singular values and right singular vectors are those of X, far more exact than those of one
covariance matrix.  Only matrices of the vectors' dimension leave the executors.

Rows take part whose vector has the table's most common length and finite entries only.  Other
rows are dropped.  Repeated rows count each time.  Directions without variance give no
component, so equal rows or a single one give none; an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPONENTS = 8
PASSES = 5
SHIFT = 1e-12
# Variances below this share of the largest one are rounding errors.
NO_VARIANCE = 1e-14


@dataclass
class Whitening:
    """Means and components fitted to ``rows`` vectors; ``directions`` whitens centred rows."""

    rows: int
    sums: list[int]
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float

    def apply(self, vector: str) -> Column:
        """The whitened components of each vector of integers."""
        means, directions = np.array(self.sums) / max(self.rows, 1), self.directions

        @F.pandas_udf("array<double>")
        def whitened(vectors: pd.Series) -> pd.Series:
            rows = np.array(vectors.tolist(), float).reshape(len(vectors), -1)
            return pd.Series(list((rows - means) @ directions), dtype=object)

        return whitened(vector)

    def deviation(self, vector: str) -> Column:
        """Exact squared distance of a row from the mean, times the square of the row count."""
        pairs = F.arrays_zip(F.col(vector).alias("x"), F.array(*map(F.lit, self.sums)).alias("s"))
        far = F.transform(pairs, lambda p: (p["x"] * F.lit(self.rows) - p["s"]).cast("decimal(19,0)"))
        return F.aggregate(far, F.lit(0).cast("decimal(38,0)"),
                           lambda total, d: (total + d * d).cast("decimal(38,0)"))


def usable_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Rows with finite entries only, and a vector of the most common length (ties: shorter)."""
    finite = F.forall(vector, lambda c: F.coalesce(
        ~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    rows = rows.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)
    lengths = rows.groupBy(F.size(vector).alias("n")).agg(F.count("*").alias("rows"))
    common = lengths.orderBy(F.desc("rows"), "n").first()
    return rows.where(F.size(vector) == (common["n"] if common else 0))


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        if len(batch):
            yield batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def _as_rows(matrix: np.ndarray, kind) -> pa.RecordBatch:
    i, j = np.indices(matrix.shape)
    return pa.RecordBatch.from_arrays(
        [pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()),
         pa.array(matrix.ravel(), kind)], ["i", "j", "v"])


def _summed(rows: DataFrame, vector: str, partial, kind: str) -> np.ndarray:
    """The sum of a matrix that each partition computes; added up by Spark per entry."""
    parts = rows.select(vector).mapInArrow(partial, f"i int, j int, v {kind}")
    found = parts.groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
    if found.empty:
        return np.zeros((0, 0))
    total = np.zeros((found["i"].max() + 1, found["j"].max() + 1), found["v"].dtype)
    total[found["i"], found["j"]] = found["v"]
    return total


def column_sums(rows: DataFrame, vector: str) -> tuple[int, list[int]]:
    """Number of rows and exact sum of each dimension of vectors of integers."""

    def partial(batches):
        total = None
        for x in _matrices(batches):
            found = np.append(x.sum(axis=0), len(x))
            total = found if total is None else total + found
        if total is not None:
            yield _as_rows(total[None, :], pa.int64())

    total = _summed(rows, vector, partial, "long")
    return (int(total[0, -1]), [int(s) for s in total[0, :-1]]) if total.size else (0, [])


def gram(rows: DataFrame, vector: str, means: np.ndarray, factors: list[np.ndarray],
         directions: np.ndarray | None = None) -> np.ndarray:
    """Gram matrix of the centred rows after a triangular solve with each factor in turn."""

    def partial(batches):
        total = 0.0
        for x in _matrices(batches):
            x = x - means
            for r in factors:
                x = np.linalg.solve(r.T, x.T).T
            if directions is not None:
                x = x @ directions
            total = total + x.T @ x
        if np.ndim(total):
            yield _as_rows(total, pa.float64())

    return _summed(rows, vector, partial, "double")


def fit_whitening(rows: DataFrame, vector: str, components: int = COMPONENTS) -> Whitening:
    """Fit up to ``components`` components to all vectors of integers in ``rows``."""
    n, sums = column_sums(rows, vector)
    none = Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0)
    if n < 2:
        return none
    means, factors = np.array(sums) / n, []
    g = gram(rows, vector, means, factors)
    if not np.trace(g):
        return none
    # A pass whose rows are orthogonal already needs no further solve.
    while len(factors) < PASSES and np.abs(g - np.eye(len(g))).max() > 1e-10:
        shift = SHIFT * np.trace(g) * np.eye(len(g))
        factors.append(np.linalg.cholesky(g + shift).T)
        g = gram(rows, vector, means, factors)
    # The root of the last Gram matrix also exists where some dimensions depend on others.
    values, vectors = np.linalg.eigh(g)
    r = np.sqrt(np.clip(values, 0, None))[:, None] * vectors.T
    for factor in reversed(factors):
        r = r @ factor
    singular, right = np.linalg.svd(r)[1:]
    variances = singular ** 2 / n
    kept = min(components, int((variances > NO_VARIANCE * variances[0]).sum()))
    directions = right[:kept].T / np.sqrt(variances[:kept])
    covariance = gram(rows, vector, means, [], directions) / n
    return Whitening(n, sums, directions, variances[:kept] / variances.sum(),
                     float(np.abs(covariance - np.eye(kept)).max()))
