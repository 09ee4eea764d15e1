"""Streaming sources: landed tables and folders of text lines read as file streams.

A file stream tracks which files it has consumed in its checkpoint, so a restarted query resumes where
it stopped, and many files are read in parallel; it replaces a single-socket text source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from marketlens.sources.tables import SCHEMAS, table_path

# A first start over a large table takes several batches, so that a stop loses one of them and not all.
BYTES_PER_BATCH = 256 << 30


def table_stream(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read table ``name`` of a tables folder as a stream.

    The table may be one file or a folder of part files; files added to the folder later arrive in later
    micro-batches.  A batch takes ``max_files_per_trigger`` files, or ``BYTES_PER_BATCH`` when not given.
    """
    # A stream reads a single file only through a pattern; this one matches nothing but the table itself.
    path = table_path(tables_dir, name)
    return _limited(spark, max_files_per_trigger).schema(SCHEMAS[name]).parquet(f"{path[:-1]}[{path[-1]}]")


def _limited(spark: SparkSession, max_files: int | None) -> DataStreamReader:
    if max_files:
        return spark.readStream.option("maxFilesPerTrigger", max_files)
    return spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH)


def parquet_stream(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a folder of Parquet files as a stream with a declared schema."""
    return _limited(spark, max_files_per_trigger).schema(schema).parquet(path)


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Newline-delimited text files in a folder as a stream of ``value`` lines."""
    return _limited(spark, max_files_per_trigger).text(path)
