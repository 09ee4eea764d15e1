"""An index of the newest cells that follows a growing cell export.

The export is a folder of cell files to which new ones are added.  The index takes in each file once: the
newest cell of each row key in the new files becomes a part, stored by hash bucket of the key.  A lookup
reads the buckets of its keys from all parts and takes the newest version.  So a batch costs its own buckets and
the files that came since the last batch, not the whole export.

    <path>/cells/part=<part>/key_bucket=<b>/   newest cells of the part's files
    <path>/parts/                              the files that each part holds; a part counts once it is listed here

Nothing is changed or deleted.  If a file of the export was replaced or is gone, or if there are many parts, all
cells are gathered in a new part under a new ``epoch``, and only the newest epoch is read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.lookup import DEFAULT_VALUE, key_bucket
from marketlens.sources.tables import SCHEMAS
from marketlens.streaming.sinks import read_stored

PARTS_SCHEMA = "file string, changed timestamp, length bigint, part string, epoch bigint"
NEWEST_SCHEMA = "row_key string, value string, version bigint, part string, key_bucket int"
FILE = ["file", "changed", "length"]


class CellIndex:
    """The index at ``path`` of one column (``family``, ``qualifier``) of the cell files at ``cells_path``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        cells_path: str,
        family: str = "cf",
        qualifier: str = "ok",
        buckets: int = 64,
        most_parts: int = 30,
    ):
        self.spark, self.path, self.cells_path = spark, path, cells_path
        self.family, self.qualifier = family, qualifier
        self.buckets, self.most_parts = buckets, most_parts

    def _parts(self) -> tuple[DataFrame, int]:
        """The files taken in, of the newest epoch, and its number."""
        parts = read_stored(self.spark, f"{self.path}/parts", PARTS_SCHEMA)
        epoch = parts.agg(F.max("epoch")).first()[0]
        return parts.where(F.col("epoch") == F.lit(epoch)), epoch or 0

    def refresh(self) -> int:
        """Take in the files that are new since the last time; returns their number."""
        # The file list alone: contents are read only if their column is.
        files = self.spark.read.format("binaryFile").load(self.cells_path)
        files = files.select(F.col("path").alias("file"), F.col("modificationTime").alias("changed"), "length")
        known, epoch = self._parts()
        new = files.join(known, FILE, "left_anti")
        paths = [r.file for r in new.select("file").collect()]
        parts = known.select("part").distinct().count()
        anew = not known.join(files, FILE, "left_anti").isEmpty()
        if anew or (paths and parts >= self.most_parts):
            epoch, new = epoch + 1, files
            paths = [r.file for r in files.select("file").collect()]
        if paths:
            part = f"p{uuid.uuid4().hex}"
            self._newest(paths).write.partitionBy("key_bucket").parquet(f"{self.path}/cells/part={part}")
            listed = new.select(*FILE, F.lit(part).alias("part"), F.lit(epoch).cast("bigint").alias("epoch"))
            listed.where(F.col("file").isin(paths)).coalesce(1).write.mode("append").parquet(f"{self.path}/parts")
        return len(paths)

    def _newest(self, paths: list[str]) -> DataFrame:
        cells = self.spark.read.schema(SCHEMAS["profile_cells"]).parquet(*paths)
        newest = (
            cells.where((F.col("family") == self.family) & (F.col("qualifier") == self.qualifier))
            .groupBy("row_key")
            .agg(F.max_by("value", "version").alias("value"), F.max("version").alias("version"))
            .withColumn("key_bucket", key_bucket(F.col("row_key"), self.buckets))
        )
        # One file for each bucket, or several where a bucket is large.
        return newest.hint("rebalance", "key_bucket")

    def lookup(
        self, keys: DataFrame, key: str = "row_key", default: str = DEFAULT_VALUE, out: str = "result", version_out: str | None = None
    ) -> DataFrame:
        """Every row of ``keys`` once, with the newest value of its cell as ``out``, or ``default``.

        ``version_out`` names a further column for that value's version (null on a miss).  An empty value is a hit;
        a null key always misses.  At most ``buckets`` numbers are collected, to read only those folders.
        """
        wanted = keys.select(F.col(key).alias("_key")).where(F.col("_key").isNotNull()).distinct()
        needed = [r[0] for r in wanted.select(key_bucket(F.col("_key"), self.buckets)).distinct().collect()]
        parts = [r.part for r in self._parts()[0].select("part").distinct().collect()]
        cells = self.spark.createDataFrame([], NEWEST_SCHEMA)
        if parts and needed:
            root = f"{self.path}/cells"
            stored = self.spark.read.schema(NEWEST_SCHEMA).option("basePath", root).parquet(*[f"{root}/part={part}" for part in parts])
            cells = stored.where(F.col("key_bucket").isin(needed))
        newest = (
            cells.join(wanted, F.col("row_key") == F.col("_key"), "left_semi")
            .groupBy(F.col("row_key").alias("_cell_key"))
            .agg(F.max_by("value", "version").alias("_value"), F.max("version").alias("_version"))
        )
        version = [F.col("_version").alias(version_out)] if version_out else []
        joined = keys.join(newest, keys[key] == newest["_cell_key"], "left")
        return joined.select(*[keys[c] for c in keys.columns], F.coalesce("_value", F.lit(default)).alias(out), *version)
