"""Running sums over ordered rows without a task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, amount: str, order: list[str], out: str, group: list[str] | None = None) -> DataFrame:
    """``df`` with ``out`` = sum of ``amount`` over the rows of its group up to and including this one.

    Rows stand by ``order``, which must tell the rows of a group apart.  They are cut into as many sorted
    ranges as the shuffle has partitions, so the ranges grow in number with the data.  The sums of the
    ranges (a few rows per range) give each range its start; a window inside the range adds the rest.
    ``group`` columns must not be null.

    The ranges are checkpointed once in the shared checkpoint folder, because the range numbers must be the
    same in both passes.
    """
    group = group or []
    ranged = df.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id()).checkpoint()

    earlier_ranges = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy(*group, "_range")
        .agg(F.sum(amount).alias("_range_sum"))
        .select(*group, "_range", F.coalesce(F.sum("_range_sum").over(earlier_ranges), F.lit(0)).alias("_start"))
    )
    so_far = Window.partitionBy(*group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.withColumn(out, F.sum(amount).over(so_far))
        .join(starts, [*group, "_range"])
        .withColumn(out, F.col(out) + F.col("_start"))
        .drop("_range", "_start")
    )
