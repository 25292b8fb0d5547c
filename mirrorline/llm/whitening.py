"""Whitening of embeddings, with a covariance that is exact until its last division.

Entries become whole numbers (steps of 1/256), and each distinct vector counts once. Cross-covariances come from
variances alone, by polarisation: 2 cov(a, b) = var(a + b) - var(a) - var(b). So the only thing summed over the
vectors is the square of every centred dimension and of every sum of two. Values are centred on the whole number
nearest to the mean, which keeps squares small; what is left of the mean is taken off on the driver, in integers of any
size. Its work depends on the number of dimensions only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.llm.texts import stored
from mirrorline.sources import read_parquet_table

STEPS = 256  # per unit
COMPONENTS = 4
SAFE = float(2**62)


def steps(vector: Column) -> Column:
    """The vector in whole steps, or null if it is null or empty or holds a null, a NaN or an infinite entry."""
    whole = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.when(whole & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)))


def matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def exact(values: np.ndarray, largest: float) -> np.ndarray:
    """``values``, as Python's unbounded integers if results up to ``largest`` might not fit 64 bits."""
    return values if largest < SAFE else values.astype(object)


def totals(vectors: DataFrame, dimensions: int, sums: Callable[[np.ndarray], Iterator[np.ndarray]]) -> list[int]:
    """Exact totals over all vectors (column ``x``) of what ``sums`` gives for each batch, in its order."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[int] = []
        for batch in batches:
            new = [int(v) for part in sums(matrix(batch.column(0), dimensions)) for v in part]
            found = [a + b for a, b in zip(found, new)] if found else new
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(found)), pa.int32()), pa.array(map(Decimal, found), pa.decimal128(38, 0))], ["place", "total"]
        )

    parts = vectors.select("x").mapInArrow(partial, "place int, total decimal(38,0)")
    return [int(r.total) for r in parts.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()]


def covariance(vectors: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """Covariance of all dimensions over ``n`` vectors with the given ``sums``, each entry rounded once."""
    dimensions = len(sums)
    centre = [(2 * s + n) // (2 * n) for s in sums]
    rest = [s - n * c for s, c in zip(sums, centre)]  # sums of the centred values, at most half of n

    def squares(x: np.ndarray) -> Iterator[np.ndarray]:
        y = exact(x, np.abs(x).max(initial=0) * 4.0) - np.array(centre, object if max(map(abs, centre)) > SAFE else np.int64)
        y = exact(y, float(np.abs(y).max(initial=0)) ** 2 * 4.0 * len(y))
        yield (y * y).sum(axis=0)
        for i in range(dimensions - 1):
            pair_sums = y[:, i + 1 :] + y[:, i : i + 1]
            yield (pair_sums * pair_sums).sum(axis=0)

    found = totals(vectors, dimensions, squares)
    variances = [n * q - r * r for q, r in zip(found, rest)]  # times n squared, like all that follows
    result, at = np.diag([v / (n * n) for v in variances]), dimensions
    for i in range(dimensions):
        for j in range(i + 1, dimensions):
            of_sum = n * found[at] - (rest[i] + rest[j]) ** 2
            result[i, j] = result[j, i] = (of_sum - variances[i] - variances[j]) / (2 * n * n)
            at += 1
    return result


@dataclass(frozen=True)
class Whitening:
    """The fitted vectors' number and sums, and the leading components: unit eigenvectors, variances and shares of variance."""

    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, x: Column) -> Column:
        """``deviation`` and ``whitened`` of each vector of steps.

        ``deviation`` is the sum of squares of n * x - sums over the dimensions, null if it does not fit 64 bits;
        ``whitened`` holds the vector's place on each component, in standard deviations from the mean.
        """

        def transform(vectors: pa.Array) -> pa.Array:
            values, dimensions = matrix(vectors, len(self.sums)), len(self.sums)
            reach = float(np.abs(values).max(initial=0)) * self.n + max(map(abs, self.sums), default=0)
            far = exact(values, reach**2 * dimensions) * self.n - np.array(self.sums, np.int64 if reach < SAFE else object)
            deviation = [int(d) if d < 2**63 else None for d in (far * far).sum(axis=1)]
            places = (far.astype(np.float64) / self.n) @ self.components.T / np.sqrt(self.variances)
            ends = np.arange(len(values) + 1, dtype=np.int32) * len(self.variances)
            whitened = pa.ListArray.from_arrays(pa.array(ends), pa.array(places.ravel()))
            return pa.StructArray.from_arrays([pa.array(deviation, pa.int64()), whitened], ["deviation", "whitened"])

        # Not deterministic for Spark's planner, or it would run again for each field of the struct.
        return F.arrow_udf(transform, "struct<deviation:bigint,whitened:array<double>>").asNondeterministic()(x)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Components of distinct vectors of steps (``x``), all of one length. Directions without variance are left out."""
    first = vectors.select(F.size("x")).first()
    n = vectors.count()
    if first is None:
        return Whitening(0, (), np.empty((0, 0)), np.empty(0), np.empty(0))
    sums = totals(vectors, first[0], lambda x: iter([exact(x, np.abs(x).max(initial=0) * float(len(x))).sum(axis=0)]))
    spread = covariance(vectors, n, sums)
    values, axes = np.linalg.eigh(spread)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > max(values[-1], 0.0) * len(values) * np.finfo(float).eps]
    return Whitening(n, tuple(sums), axes[:, order].T, values[order], values[order] / np.trace(spread))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity: its largest absolute difference."""
    places = vectors.select(model.apply(F.col("x")).alias("r")).select("r.whitened")
    pairs = [(i, j) for i in range(len(model.variances)) for j in range(i, len(model.variances))]
    spread = [F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - float(i == j) for i, j in pairs]
    return max(map(abs, places.agg(*spread).first()), default=0.0) if pairs else 0.0


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding on the four directions of largest variance, in standard deviations; one row per direction.

    Vectors that are null or hold null or non-finite entries are left out, and so are those that are not as long as most
    distinct ones are. Without any variance there are no rows.
    """
    rows = read_parquet_table(spark, folder, "embeddings").select("vec_id", steps(F.col("embedding")).alias("x")).where("x is not null")
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    length = distinct.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    of_length = F.size("x") == (length.d if length else 0)
    vectors = distinct.where(of_length)
    model = fit(vectors)
    error = identity_error(vectors, model)
    result = rows.where(of_length).select("vec_id", model.apply(F.col("x")).alias("r"))
    placed = result.select("vec_id", "r.deviation", F.posexplode("r.whitened").alias("place", "whitened"))
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return placed.select(
        "vec_id",
        (F.col("place") + 1).cast("int").alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("place")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )
