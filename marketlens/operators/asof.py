"""As-of counts: for each main row, how many side rows came at or before it.

1. Side rows are reduced to (instant, rows at that instant) and main rows to their distinct instants,
   so a burst at one instant becomes one row.
2. A running sum over sorted ranges of instants, side rows first on ties, counts the side rows so far.
3. Main rows get their count back by an equi-join on the instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import tag_with_count
from marketlens.operators.running import running_sum


def count_at_or_before(
    main: DataFrame, side: DataFrame, order: str = "arrived", out: str = "n", weight: str | None = None
) -> DataFrame:
    """``main`` with ``out`` = number of ``side`` rows whose ``order`` is <= the main row's.

    ``weight`` names a column that tells how many rows a side row stands for.

    A side row at the same instant as a main row counts as earlier; repeated side rows count each time.
    A main row without an instant gets 0.
    """
    side_n = side.groupBy(order).agg(F.sum(F.col(weight) if weight else F.lit(1)).alias("_n")).select(order, F.lit(0).alias("_kind"), "_n")
    main_t = main.select(order).distinct().select(order, F.lit(1).alias("_kind"), F.lit(0).cast("bigint").alias("_n"))
    instants = side_n.unionByName(main_t).where(F.col(order).isNotNull())
    counted = (
        running_sum(instants, "_n", [order, "_kind"], "_so_far")
        .where(F.col("_kind") == 1)
        .select(order, F.col("_so_far").cast("bigint").alias(out))
    )
    return main.join(counted, order, "left").withColumn(out, F.coalesce(F.col(out), F.lit(0).cast("bigint")))


def tag_asof(
    main: DataFrame,
    side: DataFrame,
    order: str = "arrived",
    key: str = "seq",
    value: str = "value",
) -> DataFrame:
    """(key, tag) with tag = value + '----' + side rows at or before the main row."""
    counted = count_at_or_before(main, side, order)
    return counted.select(key, tag_with_count(value, "n").alias("tag"))


def tag_snapshot(main: DataFrame, side_rows: int, key: str = "seq", value: str = "value") -> DataFrame:
    """(key, tag) with tag = value + '----' + the total number of side rows."""
    return main.select(key, tag_with_count(value, F.lit(int(side_rows))).alias("tag"))
