"""Whitening of vectors: their leading principal components, turned to unit variance.

Spark sums the centred products of all vectors. What is left is a small symmetric matrix, one row for each dimension, and the
driver finds its leading eigenvectors: Householder reflections make it tridiagonal, bisection by Sturm counts finds the
largest eigenvalues, and inverse iteration their vectors, kept apart where eigenvalues lie close together. The projection is
broadcast and applied to every vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.iterative import materialize
from tessera.sources.tables import read_table

SCALE, SHIFT = 1024, 100_000
LARGEST = float(1 << 30)
EPS = np.finfo(float).eps


@dataclass
class Axes:
    """What a table of ``n`` vectors taught: exact sums and leading components of its rounded vectors."""
    n: int
    sums: list[int]
    components: np.ndarray  # in columns
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, neighbouring diagonal and the reflections that turn a symmetric matrix into this form."""
    a, mirrors = a.copy(), []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        v /= np.linalg.norm(v) or 1.0
        mirrors.append(v)
        a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), mirrors


def count_below(diagonal: np.ndarray, beside: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each ``x``: the negative terms of its Sturm sequence."""
    tiny = EPS * EPS * max(1.0, np.abs(diagonal).max())
    q = diagonal[0] - x
    below = (q < 0).astype(int)
    for d, b in zip(diagonal[1:], beside):
        q = d - x - b * b / np.where(np.abs(q) < tiny, -tiny, q)
        below += q < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, the largest first, each halved in to the last bits."""
    reach = np.abs(np.pad(beside, (1, 0))) + np.abs(np.pad(beside, (0, 1)))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    while ((high - low) > 2 * EPS * np.maximum(np.abs(low), np.abs(high))).any():
        middle = (low + high) / 2
        if ((middle == low) | (middle == high)).all() or (high - low).max() < EPS * EPS * np.abs(diagonal).max():
            break
        # the i-th largest is at least x if at most the others below it lie under x
        above = count_below(diagonal, beside, middle) <= len(diagonal) - 1 - np.arange(k)
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The up to ``k`` largest eigenvalues above rounding errors, and their unit eigenvectors in columns."""
    size = len(matrix)
    diagonal, beside, mirrors = tridiagonal(matrix)
    norm = np.abs(matrix).sum(1).max()
    values = leading_eigenvalues(diagonal, beside, min(k, size)) if norm > 0 else np.zeros(0)
    values = values[values > size * EPS * norm]
    band = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    vectors, start = np.zeros((size, len(values))), np.random.default_rng(0)
    for i, value in enumerate(values):
        near = vectors[:, :i][:, values[:i] - value < 1e-3 * norm]
        z = start.normal(size=size)
        for _ in range(4):
            z = np.linalg.solve(band - (value + EPS * norm) * np.eye(size), z)
            for _ in range(2):
                z = z / np.linalg.norm(z)
                z = z - near @ (near.T @ z)
            z /= np.linalg.norm(z)
        vectors[:, i] = z
    for k, v in reversed(list(enumerate(mirrors))):
        vectors[k + 1:] -= 2 * np.outer(v, v @ vectors[k + 1:])
    return values, vectors


def _rounded(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch as whole numbers."""
    flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
    return (np.floor(flat * SCALE).astype(np.int64) + SHIFT).reshape(batch.num_rows, -1)


def _usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``(key, vector)`` of the vectors without null or non-finite entries, all of one length."""
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.filter(F.col("vector").isNotNull() & F.forall("vector", lambda c: c.isNotNull() & (F.abs(c) < LARGEST)))
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    return rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(size) - F.size("vector"))))


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, total = 0, 0
    for b in batches:
        n, total = n + b.num_rows, total + _rounded(b).sum(0)
    if n:
        yield pa.RecordBatch.from_pydict({"i": np.arange(len(total)), "n": np.full(len(total), n), "total": total})


def fit_axes(vectors: DataFrame, k: int = 8, key: str = "vec_id", vector: str = "embedding") -> Axes:
    """Learn the ``k`` leading components from all usable vectors (see ``whiten``)."""
    rows = _usable(vectors, key, vector)
    # one row for each dimension, and for each pair of dimensions below
    sums = (rows.mapInArrow(_sums, "i long, n long, total long").groupBy("i")
            .agg(F.sum("n"), F.sum(F.col("total").cast("decimal(38,0)"))).orderBy("i").collect())
    if not sums:
        return Axes(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    found = Axes(sums[0][1], [int(r[2]) for r in sums], np.zeros((len(sums), 0)), np.zeros(0), 0.0)
    mean = found.mean

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for b in batches:
            centred = _rounded(b) - mean
            total += centred.T @ centred
        i, j = np.triu_indices(len(mean))
        yield pa.RecordBatch.from_pydict({"i": i, "j": j, "v": total[i, j]})

    covariance = np.zeros((len(mean), len(mean)))
    for i, j, v in rows.mapInArrow(products, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v")).collect():
        covariance[i, j] = covariance[j, i] = v / found.n
    found.variances, found.components = leading_components(covariance, k)
    found.total_variance = float(np.trace(covariance))
    return found


def whiten(vectors: DataFrame, axes: Axes, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(<key>, whitened, deviation)`` for every usable vector of the table from which ``axes`` were learnt.

    An entry ``c`` is taken as the whole number ``floor(1024 c) + 100000``. ``whitened`` holds one coordinate for each
    component, with variance 1 over all vectors. ``deviation`` is the exact squared distance from the mean, times ``n``
    squared, or null if it has over 38 digits. Vectors that are null or hold a null, non-finite or huge entry (2^30 or more)
    go. Shorter vectors count as filled up with zeros. Directions without variance are no components, so equal vectors,
    or a single one, have none. Repeated rows and null keys stay as they are; other columns are ignored.
    """
    rows = _usable(vectors, key, vector)
    kind = vectors.schema[key].dataType.simpleString()
    shared = vectors.sparkSession.sparkContext.broadcast(axes)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        axes = shared.value
        n, mean, turn = axes.n, axes.mean, axes.components / np.sqrt(axes.variances)
        near = [round(s / n) for s in axes.sums] if n else []
        off = [s - n * m for s, m in zip(axes.sums, near)]
        for b in batches:
            x = _rounded(b)
            # n x - sum = n (x - near) - off, squared in whole numbers of 64 bits where they suffice
            u, r = x - np.array(near, np.int64), np.array(off, object)
            most = max(1, int(np.abs(u).max(initial=0)))
            if most * max(most, *map(abs, off), 1) * len(off) < 1 << 63:
                r = r.astype(np.int64)
            else:
                u = u.astype(object)
            squares, mixed, rest = (u * u).sum(1), u @ r, sum(o * o for o in off)
            deviation = [str(n * n * int(a) - 2 * n * int(c) + rest) for a, c in zip(squares, mixed)]
            yield pa.RecordBatch.from_arrays(
                [b.column("key"), pa.array(list((x - mean) @ turn), pa.list_(pa.float64())), pa.array(deviation)],
                ["key", "whitened", "deviation"])

    out = rows.mapInArrow(project, f"key {kind}, whitened array<double>, deviation string")
    return out.select(F.col("key").alias(key), "whitened", F.col("deviation").try_cast("decimal(38,0)").alias("deviation"))


def identity_error(whitened: DataFrame, k: int) -> float:
    """Largest difference between the covariance of ``whitened``, over all rows, and the identity matrix."""
    pairs = [F.abs(F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) - float(i == j))
             for i in range(k) for j in range(i, k)]
    return max(whitened.agg(*pairs).first(), default=0.0) if pairs else 0.0


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the eight leading components, one row for each."""
    vectors = read_table(spark, data_dir, "embeddings")
    axes = fit_axes(vectors, k=8)
    rows = materialize(whiten(vectors, axes))
    error = identity_error(rows, len(axes.variances))
    explained = F.lit((axes.variances / (axes.total_variance or 1)).tolist()).cast("array<double>")
    return (rows.select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
            .select("vec_id", (F.col("i") + 1).alias("component"), F.lit(axes.n).cast("long").alias("n"),
                    F.col("deviation").try_cast("long").alias("deviation"), "whitened",
                    F.get(explained, F.col("i")).alias("explained"), F.lit(error).alias("identity_error")))
