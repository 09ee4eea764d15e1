"""Sinks for streaming results: per-batch tables that a replay overwrites, complete snapshots, update logs.

``foreachBatch`` can run a micro-batch again after a failure, so every write here is keyed by the batch
id and replaces, never adds to, what an earlier attempt of that batch wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows into ``<path>/batch_id=<id>``, replacing an earlier attempt of it."""
    (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", *(partition_by or []))
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All stored batches with their ``batch_id``; empty when no batch has been stored yet."""
    full = None if schema is None else schema + ", batch_id bigint"
    return read_stored(spark, path, full)


def read_stored(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """A Parquet result table written by a streaming query; empty (with ``schema``) when the query has
    not written anything yet, e.g. because its source was empty."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except Exception as e:
        if schema is not None and "PATH_NOT_FOUND" in str(e):
            return spark.createDataFrame([], schema)
        raise


def read_newest(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The rows of the newest stored batch: the current result of a query that stores all of it each time.

    Earlier results stay, so a reader always finds a whole one, also while the next is being written.
    """
    batches = read_batches(spark, path, schema)
    newest = batches.agg(F.max("batch_id")).first()[0]
    return batches.where(F.col("batch_id") == F.lit(newest)).drop("batch_id")


def latest_per_key(updates: DataFrame, keys: list[str], order: str = "batch_id") -> DataFrame:
    """The newest row per key of an update log (rows of later batches win)."""
    cols = [c for c in updates.columns if c not in keys and c != order]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_row"))
    return latest.select(*keys, *[F.col("_row").getField(c).alias(c) for c in cols])


def compact_updates(spark: SparkSession, log_path: str, keys: list[str], schema: str, snapshot_path: str) -> int:
    """Fold an update log into a snapshot: the newest row per key, tagged with the last batch id folded.

    Returns that batch id.  The log is left in place; readers combine the snapshot with the batches
    after it (see :func:`current_from_snapshot`), so a long-running query's current table no longer
    needs every batch ever written.
    """
    log = read_batches(spark, log_path, schema)
    bound = log.agg(F.max("batch_id")).first()[0]
    if bound is None:
        bound = -1
    folded = latest_per_key(log.where(F.col("batch_id") <= bound), keys).withColumn(
        "batch_id", F.lit(int(bound)).cast("bigint")
    )
    folded.write.mode("errorifexists").parquet(snapshot_path)
    return int(bound)


def current_from_snapshot(
    spark: SparkSession, log_path: str, snapshot_path: str, keys: list[str], schema: str
) -> DataFrame:
    """The newest row per key from the newest snapshot and the log batches written after it."""
    snapshot = read_stored(spark, snapshot_path, schema + ", batch_id bigint")
    bound = snapshot.agg(F.max("batch_id")).first()[0]
    later = read_batches(spark, log_path, schema)
    if bound is not None:
        snapshot = snapshot.where(F.col("batch_id") == F.lit(int(bound)))
        later = later.where(F.col("batch_id") > F.lit(int(bound)))
    return latest_per_key(snapshot.unionByName(later), keys)
