"""Whitens embeddings: rotates and scales them so that their components are uncorrelated and vary alike.

Entries become whole numbers (64 steps a unit), so sums over any number of rows are exact and don't
depend on the order in which tasks finish. Two passes gather the sums and the centred products, a few
numbers per pair of dimensions; the eigenvectors of this small covariance matrix are found by spectral
divide and conquer; and the resulting matrix goes to all tasks, which whiten every row by itself.

Vectors that are null, empty, or hold null, NaN, infinite or huge entries (over 2^50) are left out, and so
are those of another length than most. Repeated rows count as often as they occur. Directions in which
the vectors don't vary at all (up to rounding) have no component. The matrix is gathered on Spark's driver:
its size is the vectors' length squared, whatever the number of rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidepool.llm.spectral import eigenvectors
from tidepool.operators.aggregate import vector_sum

STEPS, SHIFT = 64, 1_000_000
_HUGE = 2.0**50
# Least variance of a component, as a share of the greatest.
MIN_VARIANCE = 1e-11


def fixed_point(df: DataFrame, vector: str = "embedding", row_id: str = "vec_id") -> DataFrame:
    """The usable vectors as whole numbers: id, x."""
    entries = F.col(f"`{vector}`").cast("array<double>")
    usable = df.select(F.col(f"`{row_id}`").alias("id"), entries.alias("v")).filter(F.forall("v", lambda c: c.isNotNull() & (F.abs(c) <= _HUGE)) & (F.size("v") > 0))
    length = usable.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    whole = F.transform("v", lambda c: F.floor(c * STEPS) + SHIFT)
    return usable.filter(F.size("v") == (length["length"] if length else 0)).select("id", whole.alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def covariance(df: DataFrame, column: str, centre: np.ndarray, n: int) -> np.ndarray:
    """Mean products of the column's entries, over `n` rows, after subtracting `centre`. Each task sends one matrix."""
    size = len(centre)

    def products(batches):
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column(0)) - centre
                total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"i": np.arange(size, dtype=np.int32), "products": list(total)})

    parts = df.select(column).mapInArrow(products, "i int, products array<double>")
    sums = vector_sum(parts, "products", size, "i").orderBy("i").collect()  # one row for each dimension
    return np.array([row["sum_vec"] for row in sums]) / n


@dataclass(frozen=True)
class Whitening:
    """`n` vectors with sums `sums` per dimension; `variances` and unit `components` (columns) by falling
    variance; and the `total` variance over all dimensions."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total: float


def fit_whitening(fixed: DataFrame) -> Whitening | None:
    """The components of all vectors of `fixed_point`, or None if there are none."""
    first = fixed.select(F.size("x")).first()
    if first is None:
        return None
    sums = fixed.agg(F.count("*"), *(F.sum(F.get("x", F.lit(i))) for i in range(first[0]))).first()
    n, sums = sums[0], np.array(sums[1:], np.int64)
    spread = covariance(fixed, "x", sums / n, n)
    variances, components = eigenvectors(spread)
    varies = variances > MIN_VARIANCE * max(variances[0], 0)
    return Whitening(n, sums, variances[varies], components[:, varies], float(np.trace(spread)))


def whiten(fixed: DataFrame, fitted: Whitening, components: int | None = None) -> DataFrame:
    """Each vector's first whitened components, and its squared distance from the mean, times n squared, as a
    whole number (null where a long can't hold it): id, whitened, deviation."""
    matrix = (fitted.components / np.sqrt(fitted.variances))[:, :components]
    shared = fixed.sparkSession.sparkContext.broadcast((fitted.n, fitted.sums, matrix))

    def transform(batches):
        n, sums, matrix = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("x"))
            about = ((float(n) * x - sums) ** 2).sum(axis=1)
            off = n * x - sums  # wraps around only where `about` is too large as well
            exact = pa.array((off * off).sum(axis=1), mask=about >= 2.0**63 * (1 - 1e-9))
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "whitened": list((x - sums / n) @ matrix), "deviation": exact})

    id_type = fixed.schema["id"].dataType.simpleString()
    return fixed.mapInArrow(transform, f"id {id_type}, whitened array<double>, deviation long")


def identity_error(whitened: DataFrame, n: int, components: int) -> float:
    """How far the whitened vectors' covariance is from the identity matrix, at the worst entry."""
    return float(np.abs(covariance(whitened, "whitened", np.zeros(components), n) - np.eye(components)).max())
