"""Key-value enrichment from a wide-column cell export: newest cell per key, lookups with a default.

A cell is (row_key, family, qualifier, value, version).  A lookup replaces each key with the value of one
cell, or a default when the key has no such cell.  It is an equi-join, so a stream of keys is enriched
in bulk per micro-batch rather than by one remote read per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_VALUE = "00"


def latest_cells(cells: DataFrame) -> DataFrame:
    """The newest version of each (row_key, family, qualifier), with its value and version.

    ``max_by`` keeps one (value, version) pair per cell in the partial aggregate, so a key with many
    versions is reduced before the shuffle.
    """
    return cells.groupBy("row_key", "family", "qualifier").agg(
        F.max_by("value", "version").alias("value"), F.max("version").alias("version")
    )


def cell_values(cells: DataFrame, family: str = "cf", qualifier: str = "ok") -> DataFrame:
    """(row_key, value) of the newest version of one column of every row."""
    one = cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    return one.groupBy("row_key").agg(F.max_by("value", "version").alias("cell_value"))


def lookup(
    keys: DataFrame,
    cells: DataFrame,
    key: str = "row_key",
    family: str = "cf",
    qualifier: str = "ok",
    default: str = DEFAULT_VALUE,
    out: str = "result",
    version_out: str | None = None,
) -> DataFrame:
    """Every input row once, plus ``out`` = the key's cell value or ``default``.

    ``version_out`` names a further column for the version of that value (null on a miss).

    Cells are first narrowed to the keys present (a semi join against the distinct input keys, small per
    micro-batch), so only the cells that can match are reduced to their newest version.  An empty-string
    value is a hit; a null key always misses.
    """
    wanted = keys.select(F.col(key).alias("row_key")).where(F.col("row_key").isNotNull()).distinct()
    one = cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier)).join(
        wanted, "row_key", "left_semi"
    )
    newest = one.groupBy("row_key").agg(
        F.max_by("value", "version").alias("_cell"), F.max("version").alias("_version")
    )
    joined = keys.join(newest, keys[key] == newest["row_key"], "left")
    version = [F.col("_version").alias(version_out)] if version_out else []
    value = F.coalesce(F.col("_cell"), F.lit(default)).alias(out)
    return joined.select(*[keys[c] for c in keys.columns], value, *version)


def key_bucket(key: Column, buckets: int) -> Column:
    """The hash bucket of a row key, 0 .. buckets-1."""
    return F.pmod(F.xxhash64(key), F.lit(int(buckets))).cast("int")
