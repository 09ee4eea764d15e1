"""Helpers that several corpus operators share."""

from __future__ import annotations

import math
from collections.abc import Callable
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketlens.sources.tables import read_table
from marketlens.workspace import new_run_dir

#: A word is a run of characters other than the six ASCII blanks.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"

ORDER_BITS = 40


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


#: Folder for the tables of the ``settled`` call that is running; outside of one, each table has its own.
_FOLDER: ContextVar[str | None] = ContextVar("folder", default=None)


def landed(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back, so that a lost executor costs a
    read and not the work before it.  The table stays there, unless ``settled`` drops it."""
    folder = _FOLDER.get()
    path = f"{folder}/{name}-{uuid4().hex[:12]}" if folder else new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(spark: SparkSession, build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store the result of ``build`` and drop every table that was ``landed`` on the way to it.

    ``build`` must not hand out other DataFrames that read those tables.  A remote session can't reach the
    file system and leaves them.
    """
    folder = new_run_dir(spark, "steps")
    token = _FOLDER.set(folder)
    try:
        result = build()
    finally:
        _FOLDER.reset(token)
    stored = landed(result, name)
    if hasattr(spark, "_jvm"):
        steps = spark._jvm.org.apache.hadoop.fs.Path(folder)
        steps.getFileSystem(spark._jsc.hadoopConfiguration()).delete(steps, True)
    return stored


def seeded_order(*cols: str | Column, seed: int = 0) -> Column:
    """A long from 0 to 2**40 - 1 that shuffles rows the same way in every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 64 - ORDER_BITS)


def running_total(
    df: DataFrame, group: list[str], amount: str, order: str, ties: list[str], rows: int, out: str
) -> DataFrame:
    """Add ``out``: the sum of ``amount`` over the earlier rows of the same group.

    Rows stand by ``order`` (see ``seeded_order``), then by ``ties``.  Each group is cut into about
    sqrt(``rows``) ranges of ``order``, and the ranges' sums are added up first, so no task holds a
    whole group.  The result does not depend on the number of ranges.  ``group`` columns must not be
    null.
    """
    ranges = max(1, math.isqrt(rows))
    cut = df.withColumn("_range", F.shiftright(F.col(order) * F.lit(ranges), ORDER_BITS))

    def before(column: str, window: W) -> Column:
        return F.coalesce(F.sum(column).over(window.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))

    sums = cut.groupBy(*group, "_range").agg(F.sum(amount).alias("_sum"))
    starts = sums.select(
        *group, "_range", before("_sum", W.partitionBy(*group).orderBy("_range")).alias("_earlier")
    )
    inside = W.partitionBy(*group, "_range").orderBy(order, *ties)
    return (
        cut.withColumn(out, before(amount, inside))
        .join(starts, [*group, "_range"])
        .withColumn(out, F.col(out) + F.col("_earlier"))
        .drop("_range", "_earlier")
    )
