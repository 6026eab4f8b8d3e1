"""Whiten embeddings with covariances that are exact.

Squares of whole numbers add up without rounding. The covariance of two dimensions
follows from three variances, those of each dimension and of their sum:
2 cov(a, b) = var(a + b) - var(a) - var(b). So Spark only adds up squares of
centred values. The driver assembles one matrix, as large as the dimensions
squared, whose eigenvectors are the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.plans.sizing import run_folder, save_and_reload

STEPS, OFFSET = 1024, 100_000
"""An entry c becomes the whole number floor(STEPS * c) + OFFSET."""
LARGEST = 1 << 42
"""Entries from this size on count as not finite."""
COMPONENTS = 8
ROWS = 2048
"""Vectors that are worked on at once."""
LEAST_VARIANCE = 1e-12
"""Components with less of the strongest one's variance are rounding noise."""


@dataclass(frozen=True)
class Whitening:
    """The exact mean of ``n`` vectors, ``centre + rest / n``, and their strongest components with their variances."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    all_variance: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors projected on the components, each of which gets variance 1."""
        return ((vectors - self.centre).astype(float) - self.rest / self.n) @ self.components / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> list[int]:
        """The sum over dimensions of (n * x - sum of x)^2 for each vector x, exactly."""
        centred = _exact(vectors - self.centre)
        squares, mixed = (centred**2).sum(1).astype(object), (centred * _exact(self.rest)).sum(1).astype(object)
        return list(self.n * (self.n * squares - 2 * mixed) + sum(int(r) ** 2 for r in self.rest))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their eight strongest components, one row for each vector and component.

    ``deviation`` is null where it doesn't fit into a long; ``deviation_exact`` always has it.
    """
    found = whiten(spark.read.parquet(f"{folder}/embeddings.parquet")).withColumnRenamed("deviation", "deviation_exact")
    deviation = F.col("deviation_exact").try_cast("long").alias("deviation")
    return found.select("vec_id", "component", "n", deviation, "whitened", "explained", "identity_error", "deviation_exact")


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Columns vec_id, component, n, deviation, whitened, explained, identity_error for each vector and component.

    ``deviation`` is the exact squared distance of n times the vector from the sum
    of all n; ``explained`` the component's share of all variance;
    ``identity_error`` the largest difference between the measured covariance of
    all whitened values and the identity.

    Vectors that are null, empty or hold null or non-finite entries are left out,
    as are those of another width than most (of equally common widths the
    smallest counts). Components without variance are left out, so equal vectors
    give no rows. Repeated and null ids keep rows of their own.
    """
    entries = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS) + OFFSET)
    usable = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    whole = vectors.where((F.size("embedding") > 0) & usable).select("vec_id", entries.alias("whole"), F.size("embedding").alias("width"))
    whole = save_and_reload(whole, f"{run_folder(vectors.sparkSession, 'whitening')}/whole")
    common = whole.groupBy("width").count().orderBy(F.desc("count"), "width").first()
    whole = whole.where(F.col("width") == (common.width if common else 0)).select("vec_id", "whole")
    fit = fit_whitening(whole, common.width, components) if common else None
    used = len(fit.variances) if fit else 0
    error = _identity_error(whole, fit) if used else 0.0

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _matrices(batches):
            if used:
                columns = {
                    "vec_id": ids.take(pa.array(np.repeat(np.arange(len(x)), used))),
                    "component": pa.array(np.tile(np.arange(1, used + 1, dtype=np.int32), len(x))),
                    "n": pa.array(np.full(len(x) * used, fit.n)),
                    "deviation": pa.array([Decimal(d) for d in fit.deviations(x) for _ in range(used)], pa.decimal128(38)),
                    "whitened": pa.array(fit.apply(x).ravel()),
                    "explained": pa.array(np.tile(fit.variances / fit.all_variance, len(x))),
                    "identity_error": pa.array(np.full(len(x) * used, error)),
                }
                yield pa.RecordBatch.from_pydict(columns)

    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation decimal(38, 0), whitened double, explained double, identity_error double"
    return whole.mapInArrow(project, schema)


def fit_whitening(whole: DataFrame, width: int, components: int = COMPONENTS) -> Whitening:
    """Mean and components of the vectors ``whole``, lists of ``width`` whole numbers.

    Values are centred on the whole part of their mean before they are squared,
    and what that leaves of the mean is taken off exactly afterwards.
    """
    n, *sums = _totals(whole, lambda x: np.append(len(x), _exact(x).sum(0)), "decimal(38, 0)")
    centre = np.array([s // n for s in sums])
    rest = [s % n for s in sums]

    def squares(x: np.ndarray) -> np.ndarray:
        y = _exact(x - centre)
        return np.concatenate([((y[:, : width - k] + y[:, k:]) ** 2).sum(0) for k in range(width)])

    pairs = [(a, a + k) for k in range(width) for a in range(width - k)]
    # n^2 times the variance of each sum of two dimensions; a dimension added to itself has four times its own.
    variance = {(a, b): n * q - (rest[a] + rest[b]) ** 2 for (a, b), q in zip(pairs, _totals(whole, squares, "decimal(38, 0)"), strict=True)}
    covariance = np.empty((width, width))
    for a, b in pairs:
        covariance[a, b] = covariance[b, a] = (4 * variance[a, b] - variance[a, a] - variance[b, b]) / (8 * n * n)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    used = values > LEAST_VARIANCE * values[0]
    return Whitening(n, centre, np.array(rest), values[used], vectors[:, used], float(np.trace(covariance)))


def _identity_error(whole: DataFrame, fit: Whitening) -> float:
    """The largest difference between the covariance of the whitened vectors and the identity."""

    def products(x: np.ndarray) -> np.ndarray:
        scores = fit.apply(x)
        return (scores.T @ scores).ravel()

    sums = np.array(_totals(whole, products, "double")).reshape(len(fit.variances), -1)
    return float(np.abs(sums / fit.n - np.eye(len(sums))).max())


def _totals(whole: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """The sum of ``measure`` over all vectors. Each task adds up its own, so only one list per task is shuffled."""
    exact = kind != "double"

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(x).astype(object if exact else float) for _, x in _matrices(batches))
        if not np.isscalar(total):
            values = pa.array([Decimal(int(v)) for v in total], pa.decimal128(38)) if exact else pa.array(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), values], ["place", "value"])

    sums = whole.mapInArrow(add, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return [int(r.value) if exact else r.value for r in sums.orderBy("place").collect()]


def _matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and vectors of up to ``ROWS`` rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            yield part.column("vec_id"), part.column("whole").flatten().to_numpy().reshape(part.num_rows, -1)


def _exact(values: np.ndarray) -> np.ndarray:
    """The same whole numbers, as Python's unbounded ones where squares of their sums could overflow."""
    return values if np.abs(values).max(initial=0) < 1 << 24 else values.astype(object)
