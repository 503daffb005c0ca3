"""Whiten embedding vectors along their principal components.

The covariance of the vectors is summed up by Spark; only its ``d x d`` matrix
reaches the driver.  There it is taken apart by spectral divide and conquer:
the polar factor of the covariance, shifted by a value inside its spectrum, is
+1 on the components above the shift and -1 on those below, which gives the
projectors onto both.  Each half is split again until single components are
left.  Polar factors come from the QR-based dynamically weighted Halley
iteration (QDWH), which needs about six steps whatever the matrix.  The
components are then broadcast, and every vector is projected on them.

Vectors take part as integers, so sums are exact and do not depend on how the
rows are dealt over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostscope.llm.tables import read

SCALE, SHIFT = 1024, 100_000
COMPONENTS = 8
# Larger entries have no exact integer form in double precision.
LARGEST = 2.0 ** 42
# Vectors turned into one matrix at a time.
ROWS = 4096
EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray, steps: int = 30) -> np.ndarray:
    """The orthogonal factor of the polar decomposition of a symmetric matrix, by QDWH with QR."""
    n = len(a)
    x = a / (np.linalg.norm(a) or 1.0)
    low = EPS  # lower bound of the singular values of x; a bound too low costs a step or two
    for _ in range(steps):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square ** 2)
        p = np.sqrt(1 + d) + 0.5 * np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d)))
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        basis, _ = np.linalg.qr(np.concatenate([np.sqrt(r) * x, np.eye(n)]))
        new = q / r * x + (p - q / r) / np.sqrt(r) * basis[:n] @ basis[n:].T
        new = (new + new.T) / 2
        low = min(low * (p + q * square) / (1 + r * square), 1.0)
        done = np.linalg.norm(new - x) < np.cbrt(EPS) and 1 - low < 1e-8
        x = new
        if done:
            break
    return x


def range_basis(projector: np.ndarray, rank: int) -> np.ndarray:
    """An orthonormal basis of what a projector of this rank keeps."""
    start = np.random.default_rng(rank).standard_normal((len(projector), rank))
    for _ in range(3):
        start, _ = np.linalg.qr(projector @ start)
    return start


def principal_components(covariance: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    scale = np.linalg.norm(covariance)

    def split(a: np.ndarray, basis: np.ndarray, wanted: int) -> list[tuple[float, np.ndarray]]:
        n = len(a)
        diagonal = np.diag(a)
        if n == 1 or np.linalg.norm(a - np.diag(diagonal)) <= EPS * scale:
            return sorted(((float(v), basis[:, k]) for k, v in enumerate(diagonal)), key=lambda c: -c[0])[:wanted]
        # Shifts to try: first the middle of the diagonal, then others between its ends and beyond.
        spread = np.linalg.norm(a - np.eye(n) * diagonal.mean(), 2)
        shifts = [np.median(diagonal), diagonal.mean(), *(diagonal.mean() + spread * np.linspace(-0.95, 0.95, 16))]
        for shift in shifts:
            factor = polar_factor(a - shift * np.eye(n))
            rank = round((n + np.trace(factor)) / 2)
            if not 0 < rank < n or np.linalg.norm(factor @ factor - np.eye(n)) > 1e-10 * n:
                continue  # no component on one side, or one exactly at the shift
            halves = [range_basis((np.eye(n) + sign * factor) / 2, size) for sign, size in ((1, rank), (-1, n - rank))]
            found: list[tuple[float, np.ndarray]] = []
            for half in halves:
                if len(found) < wanted:
                    part = half.T @ a @ half
                    found += split((part + part.T) / 2, basis @ half, wanted - len(found))
            return found
        # The components lie too close together to be told apart: any basis of them will do.
        return [(float(v), basis[:, k]) for k, v in enumerate(diagonal)][:wanted]

    found = split(covariance, np.eye(len(covariance)), wanted)
    vectors = np.stack([v / np.linalg.norm(v) for _, v in found], axis=1)
    values = np.einsum("dk,dk->k", vectors, covariance @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def integer_vectors(rows: DataFrame, vector: Column) -> DataFrame:
    """``rows`` with ``x``, the vector as integers, without the rows whose vector cannot take part.

    Those are null or empty vectors, vectors with a null, non-finite or
    enormous entry, and vectors of another length than most have.
    """
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST)) & (F.size(vector) > 0)
    integers = F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE) + SHIFT)
    rows = rows.withColumn("x", F.when(usable, integers)).where("x is not null")
    widths = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").limit(1).collect()
    return rows.where(F.size("x") == (widths[0].width if widths else 0))


def matrices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The vectors of every batch as rows of a matrix."""
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            part = batch.slice(start, ROWS)
            yield part, part.column(column).flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)


def summed(rows: DataFrame, size: int, values) -> np.ndarray:
    """The sum over all rows of ``values(matrix)``, an array of ``size`` doubles per task."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for _, x in matrices(batches, 0):
            total += values(x).ravel()
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], names=["part"])

    parts = rows.mapInArrow(partial, "part array<double>").select(F.posexplode("part").alias("at", "value"))
    total = np.zeros(size)
    for row in parts.groupBy("at").agg(F.sum("value").alias("value")).collect():
        total[row.at] = row.value
    return total


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector of ``vectors`` (vec_id, x of equal length) on the largest principal components.

    One row per vector and component: vec_id; component, from 1; n, the number
    of vectors; deviation, the exact sum over dimensions of ``(n * x - sum)^2``;
    whitened, the centred vector's coordinate over the component's standard
    deviation; explained, the component's share of the variance;
    identity_error, how far the covariance of all whitened values is from the
    identity at most.

    Along a component without variance all coordinates are 0, and so are the
    whitened values; such components are left out of identity_error.  Rows
    that repeat an id are vectors of their own.
    """
    vectors = vectors.select("vec_id", "x")
    sums = vectors.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("sum"), F.count("*").alias("n")).collect()
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if not sums:
        return vectors.sparkSession.createDataFrame([], schema)
    n, size = sums[0].n, len(sums)
    total = [r.sum for r in sorted(sums, key=lambda r: r.at)]
    whole = np.array([t // n for t in total])
    # What is left of the mean after its whole part, so that centring loses nothing.
    part = np.array([(t % n) / n for t in total])
    only_x = vectors.select("x")
    covariance = summed(only_x, size * size, lambda x: (c := (x - whole) - part).T @ c).reshape(size, size) / n
    values, axes = principal_components(covariance, min(components, size))
    varied = values > size * EPS * max(values[0], 0)
    weights = np.where(varied, axes / np.sqrt(np.where(varied, values, 1)), 0)
    k = len(values)
    moments = summed(only_x, k * k + k, lambda x: np.concatenate([(w := ((x - whole) - part) @ weights).T @ w, w.sum(axis=0)[None]])) / n
    second, mean = moments[:k * k].reshape(k, k), moments[k * k:]
    error = float(np.abs(second - np.outer(mean, mean) - np.diag(varied.astype(float))).max())
    explained = values / np.trace(covariance) if varied.any() else np.zeros(k)
    shared = vectors.sparkSession.sparkContext.broadcast((whole, part, weights, total))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, part, weights, total = shared.value
        rest = [t - n * int(w) for t, w in zip(total, whole)]  # below n each
        rests = sum(r * r for r in rest)
        halves = np.array([[r >> 31 for r in rest], [r & (1 << 31) - 1 for r in rest]]).T.astype(object)
        for batch, x in matrices(batches, 1):
            y = x - whole
            small = np.abs(y).max(initial=0) < 1 << 26 and n < 1 << 31
            exact = y if small else y.astype(object)
            squares = (exact * exact).sum(axis=1)
            cross = exact @ halves.astype(np.int64 if small else object)
            deviation = [Decimal(n * n * int(s) - 2 * n * ((int(h) << 31) + int(low)) + rests) for s, (h, low) in zip(squares, cross)]
            white = (y - part) @ weights
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(deviation, pa.decimal128(38, 0)), pa.array(white.tolist(), pa.list_(pa.float64()))],
                names=["vec_id", "deviation", "white"])

    rows = vectors.mapInArrow(project, "vec_id long, deviation decimal(38,0), white array<double>")
    return (rows.select("vec_id", "deviation", F.posexplode("white").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(F.array(*map(F.lit, explained.tolist())), F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))


def whiten_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings on their eight largest components; a deviation beyond 64 bits is null."""
    rows = integer_vectors(read(spark, sf_dir, "embeddings").where("vec_id is not null"), F.col("embedding"))
    return whiten(rows).withColumn("deviation", F.expr("try_cast(deviation as bigint)"))
