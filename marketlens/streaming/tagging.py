"""Streaming form of the side-feed tagging: two queries that run side by side.

The side query reduces each batch to the number of records at each instant, stored by time span, and keeps the
running totals of all spans.  The main query tags a record once the side feed has passed its instant, as no
earlier side record can come then; until that it waits, and goes along with the next batch.  To count, a
batch reads the totals of earlier spans and the instants of its own.  Both feeds must deliver their records in order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.text import tag_with_count
from marketlens.operators.asof import count_at_or_before
from marketlens.streaming.queries import interval_start, start_batches
from marketlens.streaming.sinks import read_batches, write_batch

SPAN = "1 minute"
INSTANTS = "arrived timestamp_ntz, n bigint, span timestamp_ntz"
TOTALS = "span timestamp_ntz, n bigint, last timestamp_ntz"
TAGS = "seq bigint, arrived timestamp_ntz, value string, tag string"


def _instant(value: dt.datetime | None) -> Column:
    """A literal that no time zone moves."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def _newest_totals(spark: SparkSession, side_table: str, before: int | None = None) -> tuple[DataFrame, int]:
    """The newest totals of all spans, and the side batch that they include last; -1 if there are none."""
    totals = read_batches(spark, f"{side_table}/totals", TOTALS)
    if before is not None:
        totals = totals.where(F.col("batch_id") < before)
    newest = totals.agg(F.max("batch_id")).first()[0]
    newest = -1 if newest is None else newest
    return totals.where(F.col("batch_id") == newest).drop("batch_id"), newest


def start_side_landing(side: DataFrame, side_table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Count the side records at each instant into ``side_table``."""

    def land(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("arrived").agg(F.count(F.lit(1)).alias("n")).withColumn("span", interval_start("arrived", SPAN))
        write_batch(counts, f"{side_table}/instants", batch_id, ["span"])
        landed = read_batches(batch.sparkSession, f"{side_table}/instants", INSTANTS).where(F.col("batch_id") == batch_id)
        new = landed.groupBy("span").agg(F.sum("n").alias("n"), F.max("arrived").alias("last"))
        earlier, _ = _newest_totals(batch.sparkSession, side_table, batch_id)
        totals = earlier.unionByName(new).groupBy("span").agg(F.sum("n").alias("n"), F.max("last").alias("last"))
        write_batch(totals, f"{side_table}/totals", batch_id)

    return start_batches(side, land, checkpoint, trigger)


def _tagged(rows: DataFrame, side_table: str, wait: bool) -> DataFrame:
    """``rows`` with their tags; those that the side feed has not passed have none if they shall ``wait``."""
    spark = rows.sparkSession
    totals, newest = _newest_totals(spark, side_table)
    passed = totals.agg(F.max("last")).first()[0]
    ready: Column = F.coalesce(F.col("arrived") < _instant(passed), F.col("arrived").isNull()) if wait else F.lit(True)
    first = rows.where(ready).agg(F.min(interval_start("arrived", SPAN))).first()[0]
    earlier = totals.where(F.col("span") < _instant(first)).agg(F.sum("n")).first()[0] or 0
    instants = read_batches(spark, f"{side_table}/instants", INSTANTS)
    recent = instants.where((F.col("batch_id") <= newest) & (F.col("span") >= _instant(first)))
    counted = count_at_or_before(rows, recent, "arrived", weight="n")
    number = F.when(F.col("arrived").isNull(), 0).otherwise(F.col("n") + earlier)
    return counted.select("seq", "arrived", "value", F.when(ready, tag_with_count("value", number)).alias("tag"))


def start_main_tagging(
    main: DataFrame, side_table: str, out_path: str, checkpoint: str, wait: bool = True, trigger: dict | None = None
) -> StreamingQuery:
    """Tag main records with the side records at or before each; ``read_tags`` gives the result.

    Without ``wait`` the side feed counts as complete up to now, and every record is tagged at once.
    """

    def tag(batch: DataFrame, batch_id: int) -> None:
        stored = read_batches(batch.sparkSession, out_path, TAGS)
        waiting = stored.where((F.col("batch_id") == batch_id - 1) & F.col("tag").isNull())
        columns = ["seq", "arrived", "value"]
        # A batch is written whole, so a repeated attempt replaces what waited as well as what was tagged.
        write_batch(_tagged(waiting.select(columns).unionByName(batch.select(columns)), side_table, wait), out_path, batch_id)

    return start_batches(main, tag, checkpoint, trigger)


def finish_tags(spark: SparkSession, side_table: str, out_path: str) -> None:
    """Tag the records that still wait, once the side feed is complete up to now."""
    stored = read_batches(spark, out_path, TAGS)
    newest = stored.agg(F.max("batch_id")).first()[0]
    last = stored.where(F.col("batch_id") == F.lit(newest)).drop("batch_id")
    if last.where("tag is null").isEmpty():
        return
    tags = _tagged(last.where("tag is null"), side_table, wait=False)
    write_batch(last.where("tag is not null").unionByName(tags), out_path, newest)


def read_tags(spark: SparkSession, out_path: str) -> DataFrame:
    """(seq, tag) of all records tagged so far."""
    return read_batches(spark, out_path, TAGS).where("tag is not null").select("seq", "tag")
