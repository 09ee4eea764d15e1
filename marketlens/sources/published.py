"""Names for results that are replaced: readers of a name find the newest output, and no output is ever deleted.

A name is a small table of the places published under it, to which each run adds its own when its output is whole.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

PLACES_SCHEMA = "path string, published_at timestamp"


def publish(spark: SparkSession, name: str, path: str) -> None:
    """Make ``path`` what readers of ``name`` (a folder of its own) find from now on."""
    place = spark.createDataFrame([(path,)], "path string").select("path", F.current_timestamp().alias("published_at"))
    place.write.mode("append").parquet(name)


def published(spark: SparkSession, name: str) -> str:
    """The newest path published under ``name``; ``FileNotFoundError`` when there is none."""
    try:
        newest = spark.read.schema(PLACES_SCHEMA).parquet(name).agg(F.max_by("path", "published_at")).first()[0]
    except Exception as e:  # the name's folder does not exist yet
        raise FileNotFoundError(f"nothing published at {name}") from e
    if newest is None:
        raise FileNotFoundError(f"nothing published at {name}")
    return newest
