"""Vectors of whole numbers, for operators whose sums and distances must be exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Squared distances of vectors with up to 8,192 such components fit into 64 bits.
LARGEST = 2**24

TOTALS = "place int, total long"


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd, F.lit(False))


def whole_vectors(vectors: DataFrame, scale: int, *columns: str) -> DataFrame:
    """``columns`` and ``vector``: floor(``scale`` * x) for each component x of ``embedding``.

    Vectors that are null or hold null or non-finite components are left out.  A component beyond
    ``LARGEST`` ends the job with an error, as distances to it could not be exact.
    """

    def whole(x: Column) -> Column:
        scaled = F.floor(x.cast("double") * scale)
        return F.when(F.abs(scaled) <= LARGEST, scaled).otherwise(F.raise_error(F.lit("vector component is too large"))).cast("int")

    kept = vectors.where(finite(F.col("embedding")))
    return kept.select(*columns, F.transform("embedding", whole).alias("vector"))


def first_vectors(rows: DataFrame, order: Column, n: int) -> np.ndarray:
    """The vectors of the ``n`` ids that come first by ``order``, a function of ``vec_id``.

    An id with several rows counts once, with its smallest vector.
    """
    ids = rows.select("vec_id").distinct().orderBy(order).limit(n).withColumnRenamed("vec_id", "_id")
    found = rows.join(F.broadcast(ids), F.col("vec_id").eqNullSafe(F.col("_id")))
    first = [r.vector for r in found.groupBy("vec_id").agg(F.min("vector").alias("vector")).orderBy(order).collect()]
    for vector in first:
        _check_length(len(vector), len(first[0]))
    return np.array(first, np.int64)


def _check_length(found: int, expected: int) -> None:
    if found != expected:
        raise ValueError(f"expected vectors of {expected} components, found {found}")


def as_matrix(vectors: pa.ListArray, length: int) -> np.ndarray:
    """One row for each vector; all must have ``length`` components."""
    for found in vectors.value_lengths().unique().to_pylist():
        _check_length(found, length)
    return vectors.flatten().to_numpy().astype(np.int64).reshape(-1, length)


def totals_batch(totals: np.ndarray) -> pa.RecordBatch:
    """A task's sums as rows (see ``TOTALS``), for ``add_totals``."""
    place = np.flatnonzero(totals)
    return pa.RecordBatch.from_arrays([pa.array(place, pa.int32()), pa.array(totals.ravel()[place], pa.int64())], ["place", "total"])


def add_totals(parts: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """All tasks' sums added up, as Python integers; their number depends on ``shape`` only."""
    totals = np.zeros(shape, object)
    for row in parts.groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        totals.flat[row.place] = int(row.total)
    return totals
