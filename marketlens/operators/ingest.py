"""Validated landing of the raw behaviour log: valid rows by day, the rest in a quarantine table."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.behavior import DEFAULT_CODES, day_range
from marketlens.sources.tables import BEHAVIOR_SCHEMA

LOG_START = "2014-11-18"
LOG_END = "2014-12-19"


def valid_behavior(
    start: str | dt.date = LOG_START, end: str | dt.date = LOG_END, codes: dict[str, int] | None = None
) -> Column:
    """A row is valid with both ids, a known code, a category and a time in [start, end)."""
    known = list((codes or DEFAULT_CODES).values())
    return F.coalesce(
        F.col("user_id").isNotNull()
        & F.col("item_id").isNotNull()
        & F.col("behavior_type").isin(known)
        & F.col("item_category").isNotNull()
        & day_range("time", start, end, "left"),
        F.lit(False),
    )


def mark_valid(events: DataFrame, start=LOG_START, end=LOG_END, codes=None) -> DataFrame:
    """Every row once, with ``day`` (calendar date of time) and ``valid``."""
    return events.withColumns(
        {"day": F.to_date(F.col("time")), "valid": valid_behavior(start, end, codes)}
    )


@dataclass
class IngestReport:
    valid_path: str
    quarantine_path: str
    valid_rows: int
    invalid_rows: int


VALID_DIR = "status=valid"
QUARANTINE_DIR = "status=quarantine"


def ingest_behavior(
    spark: SparkSession,
    source_path: str,
    target: str,
    overwrite: bool = False,
    start=LOG_START,
    end=LOG_END,
) -> IngestReport:
    """Read the raw log with its declared schema, land valid rows by day and quarantine the rest.

    One scan and one write: rows are written partitioned by ``status`` and ``day``, so
    ``<target>/status=valid`` is the valid table partitioned by day (a late row lands in its own day)
    and ``<target>/status=quarantine`` is the quarantine table, each readable on its own.  An existing
    target is refused unless ``overwrite``.  Row counts are read back from the written
    files' footers.
    """
    mode = "overwrite" if overwrite else "errorifexists"
    marked = mark_valid(spark.read.schema(BEHAVIOR_SCHEMA).parquet(source_path), start, end)
    status = F.when(F.col("valid"), F.lit("valid")).otherwise(F.lit("quarantine"))
    # Rebalancing gathers each day into few files and, by measured size, splits a busy day across tasks.
    # Counts come from the files: an Observation would stay in the session, and models fitted later in that
    # session could not be sent to executors.
    (
        marked.select(*BEHAVIOR_SCHEMA.fieldNames(), "day", status.alias("status"))
        .hint("rebalance", "status", "day")
        .write.mode(mode)
        .partitionBy("status", "day")
        .parquet(target)
    )
    valid_path, quarantine_path = f"{target}/{VALID_DIR}", f"{target}/{QUARANTINE_DIR}"
    return IngestReport(valid_path, quarantine_path, _rows(spark, valid_path), _rows(spark, quarantine_path))


def _rows(spark: SparkSession, path: str) -> int:
    try:
        return spark.read.schema(_LANDED).parquet(path).count()
    except Exception as e:  # no file of that status was written
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return 0
        raise


_LANDED = T.StructType([*BEHAVIOR_SCHEMA.fields, T.StructField("day", T.DateType())])


def read_ingested(spark: SparkSession, report: IngestReport) -> DataFrame:
    """Both landed tables as one frame: the six columns, ``day`` and ``valid``."""
    cols = [f.name for f in BEHAVIOR_SCHEMA.fields]
    parts = []
    tables = (
        (report.valid_path, True, report.valid_rows),
        (report.quarantine_path, False, report.invalid_rows),
    )
    for path, flag, n in tables:
        if n:
            parts.append(spark.read.schema(_LANDED).parquet(path).select(*cols, "day", F.lit(flag).alias("valid")))
    if not parts:
        return spark.createDataFrame([], T.StructType([*_LANDED.fields, T.StructField("valid", T.BooleanType())]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
