"""Whitening of embeddings: uncorrelated components of unit variance.

Mean and covariance are sums over all tasks; only matrices of the size of one
vector by itself reach Spark's driver. Its eigenvectors are found in single
precision first. Then the iterations of Ogita and Aishima correct them by
products of matrices in double precision, about doubling the right digits each
time. Eigenvalues too close to be told apart form a cluster, whose vectors span
the right space but point anywhere in it; a small eigenproblem inside that
space turns them.

Vectors that are null or hold null or non-finite entries take no part, nor do
those whose length isn't the most common one (of equally common ones the
longest). Components along which nothing varies come out as null.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 12


def usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """The rows whose vector is complete, finite and of the common length."""
    sound = vectors.where(F.col(vector_col).isNotNull() & F.forall(vector_col, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False))))
    common = sound.groupBy(F.size(vector_col).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return sound.where(F.size(vector_col) == (common["size"] if common else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def mean(vectors: DataFrame, vector_col: str) -> tuple[int, np.ndarray]:
    """Number of vectors and their sum in every dimension; sums of integers are exact up to 2**53."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(0)
        for batch in batches:
            if batch.num_rows:
                n, total = n + batch.num_rows, matrix(batch.column(0)).sum(axis=0) + (total if len(total) else 0)
        values = np.append(n, total)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["place", "value"])

    out = {r.place: r.value for r in vectors.select(vector_col).mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()}
    return int(out.get(0, 0)), np.array([out[k] for k in range(1, len(out))])


def covariance(vectors: DataFrame, vector_col: str, centre: np.ndarray) -> np.ndarray:
    """Mean product of the centred entries for every pair of dimensions."""
    d = len(centre)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros((d, d))
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column(0)) - centre
                n, total = n + len(x), total + x.T @ x
        values = np.append(n, total[np.triu_indices(d)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["place", "value"])

    rows = vectors.select(vector_col).mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    values = np.array([r.value for r in sorted(rows)])
    out = np.zeros((d, d))
    if len(values) and values[0]:
        out[np.triu_indices(d)] = values[1:] / values[0]
    return out + np.triu(out, 1).T


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and its unit eigenvectors as columns."""
    scale = float(np.abs(a).max(initial=0.0)) or 1.0
    a = a / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)[:, ::-1]
    one = np.eye(len(a))
    for _ in range(ROUNDS):
        r, s = one - x.T @ x, x.T @ a @ x
        s = (s + s.T) / 2
        value = np.diag(s) / (1 - np.diag(r))
        slack = 2 * (np.linalg.norm(s - np.diag(value), 2) + np.linalg.norm(a, 2) * np.linalg.norm(r, 2)) if len(a) else 0.0
        gap = value[None, :] - value[:, None]
        apart = np.abs(gap) > slack
        step = np.where(apart, (s + value[None, :] * r) / np.where(apart, gap, 1.0), r / 2)
        x = x + x @ step
        if not turn_clusters(a, x, value, slack) and np.abs(step).max(initial=0.0) < 1e-14:
            break
    x = x + x @ (one - x.T @ x) / 2
    value = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-value, kind="stable")
    return value[order] * scale, (x / np.linalg.norm(x, axis=0))[:, order]


def turn_clusters(a: np.ndarray, x: np.ndarray, value: np.ndarray, slack: float) -> bool:
    """Solves the eigenproblem inside the space of every cluster of eigenvalues; true if one had to turn."""
    order, turned = np.argsort(-value), False
    for group in np.split(order, np.flatnonzero(-np.diff(value[order]) > slack) + 1):
        if len(group) > 1:
            own = x[:, group]
            inner = own.T @ (a @ own - value[group].mean() * own)
            if np.abs(inner - np.diag(np.diag(inner))).max() > 1e-16:
                x[:, group], turned = own @ np.linalg.eigh((inner + inner.T) / 2)[1][:, ::-1], True
    return turned


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors summing to ``total``, and their components by falling variance."""

    n: int
    total: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    @property
    def centre(self) -> np.ndarray:
        return self.total / max(self.n, 1)

    def explained(self) -> np.ndarray:
        """Share of the whole variance along each component."""
        return self.values / self.trace if self.trace else self.values * 0.0


def fit(vectors: DataFrame, vector_col: str, components: int) -> Whitening:
    """The leading components of usable vectors; read twice, so pass a stored table."""
    n, total = mean(vectors, vector_col)
    v = covariance(vectors, vector_col, total / max(n, 1))
    values, x = eigenvectors(v)
    return Whitening(n, total, values[:components], x[:, :components], float(np.trace(v)))


def whiten(vectors: DataFrame, model: Whitening, vector_col: str, out_col: str = "whitened") -> DataFrame:
    """``vectors`` with their whitened components in place of the vector."""
    rest = [f for f in vectors.schema.fields if f.name not in (vector_col, out_col)]
    varies = model.values > 1e-12 * max(model.trace, 0.0)
    to = model.vectors * np.where(varies, 1 / np.sqrt(np.where(varies, model.values, 1.0)), np.nan)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                y = (matrix(batch.column(vector_col)) - model.centre) @ to
                lists = pa.FixedSizeListArray.from_arrays(pa.array(y.ravel(), from_pandas=True), y.shape[1]).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in rest), lists], [*(f.name for f in rest), out_col])

    schema = vectors.select(*(f"`{f.name}`" for f in rest)).withColumn(out_col, F.lit(None).cast("array<double>")).schema
    return vectors.select(*(f"`{f.name}`" for f in rest), vector_col).mapInArrow(run, schema)


def identity_error(vectors: DataFrame, model: Whitening, vector_col: str) -> float:
    """How far the covariance of the whitened vectors is from that of uncorrelated unit components."""
    moving = int((model.values > 1e-12 * max(model.trace, 0.0)).sum())
    if not model.n or not moving:
        return 0.0
    white = whiten(vectors.select(vector_col), model, vector_col).select(F.slice("whitened", 1, moving).alias("whitened"))
    n, total = mean(white, "whitened")
    return float(np.abs(covariance(white, "whitened", total / n) - np.eye(moving)).max())
