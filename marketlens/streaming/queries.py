"""Structured Streaming queries: per-batch counts, SQL per batch, running counts, update logs, archives.

Every ``start_*`` function takes a streaming DataFrame, a result location and a checkpoint location and
returns the started ``StreamingQuery``.  The checkpoint holds source offsets (file lists or Kafka
offsets) and aggregation state, so a stopped query restarted with the same checkpoint resumes without
losing or repeating input.  Sinks replace a replayed batch's output instead of adding to it.

A batch here is an interval of the rows' own arrival time (``window`` of ``interval``), which is what a
fixed-interval trigger cuts on a live source.  When a replay cuts one interval across two micro-batches
the stored partial counts of that interval are added up by the readers below.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.text import split_words
from marketlens.session import ROCKSDB_PROVIDER
from marketlens.streaming.sinks import current_from_snapshot, latest_per_key, read_batches, write_batch


def interval_start(time: str, interval: str) -> Column:
    """Start of the fixed ``interval`` (e.g. '2 seconds', aligned to the epoch) holding ``time``."""
    return F.window(F.col(time), interval).getField("start")


def batch_words(
    lines: DataFrame, interval: str, value: str = "value", time: str = "arrived", word: str = "word"
) -> DataFrame:
    """(batch_start, word) for every space-separated token of every line."""
    return lines.select(
        interval_start(time, interval).alias("batch_start"), F.explode(split_words(value)).alias(word)
    )


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming aggregation state in RocksDB (off-heap, spills to local disk) for large key sets.

    Takes effect for queries started afterwards with a new checkpoint.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


# Session setting with an interval such as "2 seconds": queries then start a batch that often and run until
# they are stopped.  Without it they end when they have read what is there.
EVERY_CONF = "marketlens.stream.every"


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None):
    every = df.sparkSession.conf.get(EVERY_CONF, None)
    default = {"processingTime": every} if every else {"availableNow": True}
    return df.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or default))


def start_batches(
    stream: DataFrame, store: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Hand each micro-batch and its id to ``store``, which must replace what an earlier attempt stored."""
    return _writer(stream, checkpoint, trigger).foreachBatch(store).start()


def start_per_batch(
    stream: DataFrame,
    compute: Callable[[DataFrame], DataFrame],
    out_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Apply ``compute`` to each micro-batch on its own and store the result under its batch id.

    Nothing is carried between batches.  A replayed batch overwrites its own output.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(compute(batch), out_path, batch_id)

    return _writer(stream, checkpoint, trigger).foreachBatch(per_batch).start()


def start_batch_sql(
    stream: DataFrame,
    prepare: Callable[[DataFrame], DataFrame],
    sql: str,
    view: str,
    out_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Expose each prepared micro-batch as the temporary view ``view`` and run ``sql`` over it.

    The view lives in the batch's own session, so concurrent queries using the same view name do not
    see each other's rows.  The result is stored under the batch id.
    """

    def compute(batch: DataFrame) -> DataFrame:
        prepare(batch).createOrReplaceTempView(view)
        return batch.sparkSession.sql(sql)

    return start_per_batch(stream, compute, out_path, checkpoint, trigger)


def _start_with_state_partitions(writer, spark: SparkSession, state_partitions: int | None) -> StreamingQuery:
    """Start a stateful query; ``state_partitions`` fixes its number of state partitions.

    A stateful query takes that number from ``spark.sql.shuffle.partitions`` when it first starts and
    keeps it in its checkpoint, so it is set only around ``start`` and restored afterwards.
    """
    if state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(int(state_partitions)))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def start_complete_table(
    aggregated: DataFrame,
    out_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Run a streaming aggregate in complete mode, storing the whole result under each batch's id.

    ``read_newest`` gives the current result.
    """
    writer = (
        _writer(aggregated, checkpoint, trigger)
        .outputMode("complete")
        .foreachBatch(lambda df, batch_id: write_batch(df, out_path, batch_id))
    )
    return _start_with_state_partitions(writer, aggregated.sparkSession, state_partitions)


def start_update_log(
    aggregated: DataFrame,
    out_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Run a streaming aggregate in update mode, storing each batch's changed rows under its batch id."""
    writer = (
        _writer(aggregated, checkpoint, trigger)
        .outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(df, out_path, batch_id))
    )
    return _start_with_state_partitions(writer, aggregated.sparkSession, state_partitions)


def start_running_table(
    aggregated: DataFrame,
    keys: list[str],
    schema: str,
    out_path: str,
    checkpoint: str,
    fold_every: int = 100,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the whole result of a streaming aggregate readable while each batch writes only its changed rows.

    Every ``fold_every`` batches the changes are folded into a snapshot, so ``running_table`` reads one snapshot
    and the batches since.  Repeated attempts replace what they wrote.
    """

    def store(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed, f"{out_path}/changes", batch_id)
        if (batch_id + 1) % fold_every == 0:
            write_batch(running_table(changed.sparkSession, out_path, keys, schema), f"{out_path}/snapshots", batch_id)

    writer = _writer(aggregated, checkpoint, trigger).outputMode("update").foreachBatch(store)
    return _start_with_state_partitions(writer, aggregated.sparkSession, state_partitions)


def running_table(spark: SparkSession, out_path: str, keys: list[str], schema: str) -> DataFrame:
    """The complete current result that ``start_running_table`` stores."""
    return current_from_snapshot(spark, f"{out_path}/changes", f"{out_path}/snapshots", keys, schema)


def start_append_table(
    stream: DataFrame,
    out_path: str,
    checkpoint: str,
    partition_by: list[str] | None = None,
    trigger: dict | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Append rows to a file table; each batch commits atomically through the sink's metadata log."""
    w = _writer(stream, checkpoint, trigger).format(fmt).outputMode("append").option("path", out_path)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.start()


def start_sink(
    stream: DataFrame,
    output_mode: str,
    fmt: str,
    checkpoint: str,
    trigger: dict | None = None,
    **options: str,
) -> StreamingQuery:
    """Start any built-in sink (``console`` while developing, ``kafka``, ``parquet``, ...) with a checkpoint.

    ``output_mode`` is ``append`` for record streams, ``complete`` or ``update`` for aggregates.
    """
    return _writer(stream, checkpoint, trigger).outputMode(output_mode).format(fmt).options(**options).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query to consume what is available, then stop it; a failed query raises."""
    if query.isActive:
        query.processAllAvailable()
    query.stop()
    err = query.exception()
    if err is not None:
        raise err


def run(spark: SparkSession, query: StreamingQuery) -> None:
    """Run a query to the end of its input, or until it is stopped when the session names an interval."""
    if spark.conf.get(EVERY_CONF, None):
        query.awaitTermination()
    else:
        run_to_end(query)


def run_together(*queries: StreamingQuery) -> None:
    """Keep queries running side by side until one stops or fails; then stop the others too."""
    try:
        while all(query.isActive for query in queries):
            queries[0].awaitTermination(1)
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        if (error := query.exception()) is not None:
            raise error


def interval_counts(spark: SparkSession, out_path: str, count: str = "count") -> DataFrame:
    """(batch_start, word, count) from stored per-batch counts, adding up an interval cut in two."""
    stored = read_batches(spark, out_path, f"batch_start timestamp_ntz, word string, {count} bigint")
    return stored.groupBy("batch_start", "word").agg(F.sum(count).cast("bigint").alias(count))


def current_table(spark: SparkSession, out_path: str, keys: list[str], schema: str) -> DataFrame:
    """The current state of an update log: the newest row per key."""
    return latest_per_key(read_batches(spark, out_path, schema), keys)
