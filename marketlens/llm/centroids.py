"""Cluster vectors around centroids, looking again only at vectors whose centroid may have changed.

A vector's gap is how much nearer its centroid is than the next one.  It shrinks by no more than the
centroids move, so the vector needs no look until its cluster's drift, the sum of these moves, has used the
gap up.  Each cluster keeps a heap of the drifts at which its vectors expire: a table sorted by them, so
that a range read pops those that are due and skips the rest of the file.  Popped vectors are compared with
all centroids and go to a new table.  Old tables stay as they are, since a popped vector is told by its
expiry: drift never falls.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import landed
from marketlens.llm.whole_numbers import TOTALS, add_totals, as_matrix, first_vectors, totals_batch, whole_vectors
from marketlens.sources.tables import read_table

#: Gaps and moves are counted in such parts of one, gaps rounded down and moves up.
UNIT = 1_024
NEVER = 2**62


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors**2).sum(1)[:, None] - 2 * vectors @ centroids.T + (centroids**2).sum(1)


def drift_of(moves: np.ndarray) -> np.ndarray:
    """How much each cluster's gaps can shrink: its centroid's move and the largest of the others'."""
    if len(moves) < 2:
        return moves
    second, first = np.sort(moves)[-2:]
    return moves + np.where(np.arange(len(moves)) == moves.argmax(), second, first)


def _looked_at(rows: DataFrame, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    """Each vector with its nearest centroid and the drift at which it must be looked at again."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distance = squared_distances(as_matrix(batch["vector"], centroids.shape[1]), centroids)
            cluster = distance.argmin(1)
            each = np.arange(len(distance))
            least = np.sqrt(distance[each, cluster])
            distance[each, cluster] = NEVER
            gap = np.sqrt(distance.min(1)) - least if len(centroids) > 1 else np.full(len(distance), NEVER / UNIT / 2)
            # At least 1: with no move at all, even a tie stays as it is.
            expires = drift[cluster] + np.maximum(1, np.floor(gap * UNIT).astype(np.int64) - 2)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], batch["cluster"], pa.array(cluster, pa.int32()), pa.array(expires)],
                ["vec_id", "vector", "was", "cluster", "expires"],
            )

    kind = rows.schema["vec_id"].dataType.simpleString()
    looked = rows.mapInArrow(look, f"vec_id {kind}, vector array<int>, was int, cluster int, expires long")
    return landed(looked.sortWithinPartitions("cluster", "expires"), "clusters")


def _changes(rows: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """What vectors that came to a cluster or left it add to its sums and, at the end, to its count."""

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((shape[0], shape[1] + 1), np.int64)
        for batch in batches:
            vectors = as_matrix(batch["vector"], shape[1])
            vectors = np.append(vectors, np.ones((len(vectors), 1), np.int64), 1)
            was, cluster = batch["was"].to_numpy(), batch["cluster"].to_numpy()
            np.add.at(totals, cluster, vectors)
            np.subtract.at(totals, was[was >= 0], vectors[was >= 0])
        yield totals_batch(totals)

    moved = rows.where("was <> cluster").select("vector", "was", "cluster")
    return add_totals(moved.mapInArrow(change, TOTALS), (shape[0], shape[1] + 1))


def _expiring(drift: np.ndarray, after: np.ndarray | None = None) -> Column:
    """Rows that the drift has reached, since it was ``after``; without ``after``, those it has not."""
    cases = []
    for cluster, now in enumerate(drift.tolist()):
        due = F.col("expires") > now if after is None else (F.col("expires") > int(after[cluster])) & (F.col("expires") <= now)
        cases.append((F.col("cluster") == cluster) & due)
    return reduce(Column.__or__, cases)


def clustered(vectors: DataFrame, k: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """``vec_id``, ``cluster`` and squared ``distance`` of each vector, ``cluster_inertia``, ``inertia`` and
    ``centroid_sha256``.

    ``vectors`` holds ``vec_id`` and ``embedding``; component x counts as floor(``scale`` * x).  The first
    centroids are the vectors of the ``k`` ids with the smallest SHA-256 of "``seed``:id".  Each round puts
    every vector to its nearest centroid, the lower number if several are, and moves each centroid to the
    floor of its vectors' mean; one without vectors stays.  The inertias are the distances' sums over the
    cluster and over all.

    Left out are null vectors, those with null or non-finite components, and those without exactly
    ``dimensions`` components.  Repeated rows each count, but an id is a first centroid once; a null id is
    hashed as an empty text.  An empty table gives an empty result.
    """
    rows = whole_vectors(vectors.where(F.size("embedding") == dimensions), scale, "vec_id")
    named = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    centroids = first_vectors(rows, named, k)
    if not len(centroids):
        nothing = "cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        return vectors.sparkSession.createDataFrame([], f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, {nothing}")

    drift = np.zeros(len(centroids), np.int64)
    heaps = [_looked_at(rows.withColumn("cluster", F.lit(-1)), centroids, drift)]
    totals = 0
    for _ in range(rounds):
        totals = totals + _changes(heaps[-1], centroids.shape)
        count = totals[:, -1:]
        moved = np.where(count > 0, totals[:, :-1] // np.maximum(count, 1), centroids).astype(np.int64)
        step = np.sqrt(((moved - centroids) ** 2).sum(1))
        centroids, before = moved, drift
        drift = drift + drift_of(np.where(step > 0, np.ceil(step * UNIT) + 1, 0).astype(np.int64))
        due = [heap.where(_expiring(drift, before)).select("vec_id", "vector", "cluster") for heap in heaps]
        heaps.append(_looked_at(reduce(DataFrame.union, due), centroids, drift))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            off = as_matrix(batch["vector"], dimensions) - centroids[batch["cluster"].to_numpy()]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["cluster"], pa.array((off**2).sum(1))], ["vec_id", "cluster", "distance"])

    kept = reduce(DataFrame.union, [heap.where(_expiring(drift)).select("vec_id", "vector", "cluster") for heap in heaps])
    kind = rows.schema["vec_id"].dataType.simpleString()
    found = landed(kept.mapInArrow(measure, f"vec_id {kind}, cluster int, distance long"), "distances")
    inertia = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}

    def of_cluster(values: list) -> Column:
        return F.get(F.array(*map(F.lit, values)), F.col("cluster"))

    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return found.select(
        "vec_id",
        "cluster",
        "distance",
        of_cluster([inertia.get(c, 0) for c in range(len(centroids))]).cast("long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        of_cluster(names).alias("centroid_sha256"),
    )


def vector_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every vector of 64 components, among 16."""
    return clustered(read_table(spark, tables_dir, "embeddings"))
