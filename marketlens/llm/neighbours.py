"""Approximate nearest neighbours by graph searches in shards of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketlens.llm.common import landed
from marketlens.llm.graph_index import GraphIndex
from marketlens.sources.tables import read_table


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, not zero, and all components finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = 20_000, beam: int = 160) -> DataFrame:
    """The ``k`` nearest ``vectors`` found for each of ``queries``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables hold ``vec_id`` and ``embedding``.  A query's own ``vec_id`` is no candidate.  ``score``
    is the Euclidean distance in double precision; equal ones stand by ``vec_id``.  Vectors that are
    null, zero or hold null or non-finite numbers take no part, and vectors of different lengths never
    meet.  Equal vectors are one point of the graph, which stands for the k + 1 smallest of their ids:
    more can't be among the nearest.  Each shard builds its graph and then reads the queries in batches,
    so its memory does not grow with their number.
    """
    points = vectors.where(usable(F.col("embedding"))).select("vec_id", F.col("embedding").cast("array<float>").alias("vector"))
    place = F.row_number().over(W.partitionBy("vector").orderBy("vec_id"))
    points = points.distinct().withColumn("place", place).where(F.col("place") <= k + 1)
    points = landed(points.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "points")
    lengths = {r.length: r["count"] for r in points.groupBy(F.size("vector").alias("length")).count().collect()}
    shards = {length: -(-n // shard_rows) for length, n in lengths.items()}
    if not shards:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    count = F.element_at(F.create_map(*[F.lit(x) for pair in shards.items() for x in pair]), F.size("vector"))
    asked = queries.where(usable(F.col("embedding"))).select(
        F.col("embedding").cast("array<float>").alias("vector"), F.array("vec_id").alias("ids"), F.lit(1).alias("asks")
    )
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.coalesce(count, F.lit(0)) - 1))).where(count.isNotNull())
    parts = points.select("vector", "ids", F.lit(0).alias("asks"), F.pmod(F.xxhash64("vector"), count).cast("int").alias("shard"))
    rows = parts.unionByName(asked).withColumn("length", F.size("vector"))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, index, waiting = None, None, []
        for batch in batches:
            key = np.stack([batch[c].to_numpy() for c in ("length", "shard", "asks")], 1)
            for part in np.split(np.arange(len(key)), np.flatnonzero((np.diff(key, axis=0) != 0).any(1)) + 1):
                if not len(part):
                    continue
                length, shard, asks = key[part[0]].tolist()
                if now != (length, shard):
                    now, index, waiting = (length, shard), None, []
                some = batch.slice(part[0], len(part))
                found = some["vector"].flatten().to_numpy().reshape(-1, length), some["ids"].to_pylist()
                if not asks:
                    waiting.append(found)
                elif waiting or index:
                    if index is None:
                        index, ids = GraphIndex(np.concatenate([v for v, _ in waiting])), [i for _, more in waiting for i in more]
                        waiting = []
                    for at in range(0, len(part), 512):
                        yield _answers(index, ids, found[0][at : at + 512], found[1][at : at + 512], k, beam)

    dealt = rows.repartition("length", "shard").sortWithinPartitions("length", "shard", "asks")
    found = dealt.mapInArrow(answer, "query_id long, vec_id long, score double")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _answers(index: GraphIndex, ids: list, queries: np.ndarray, own: list, k: int, beam: int) -> pa.RecordBatch:
    near, _ = index.search(queries, min(beam, len(ids)))
    exact = index.points[near].astype(np.float64) - queries[:, None, :]
    score = np.sqrt((exact**2).sum(2))
    score[near < 0] = np.inf
    rows = []
    for query, (mine,), points, scores in zip(range(len(own)), own, near, score, strict=True):
        some = []
        for place in np.argsort(scores, kind="stable"):
            # Points at one distance compete by id, so a distance is always finished.
            if not np.isfinite(scores[place]) or (len(some) >= k and scores[place] > some[-1][0]):
                break
            some += [(float(scores[place]), i) for i in ids[points[place]] if i != mine]
        rows += [(mine, i, s) for s, i in sorted(some)[:k]]
    return pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], t) for c, t in enumerate((pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, among all."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
