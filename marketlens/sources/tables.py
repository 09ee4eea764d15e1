"""Table readers and writers: Parquet, CSV, text and catalog tables.

Every reader takes a declared schema where one is known, so no job pays for schema inference and a
changed file cannot silently change column types.  Writers default to refusing an existing target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schemas of the tables the jobs read.
BEHAVIOR_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("behavior_type", T.IntegerType()),
        T.StructField("user_geohash", T.StringType()),
        T.StructField("item_category", T.LongType()),
        T.StructField("time", T.TimestampNTZType()),
    ]
)

ITEM_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("item_geohash", T.StringType()),
        T.StructField("item_category", T.LongType()),
    ]
)

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("created", T.TimestampNTZType()),
        T.StructField("text", T.StringType()),
        T.StructField("label", T.DoubleType()),
    ]
)

LINE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("arrived", T.TimestampNTZType()),
        T.StructField("value", T.StringType()),
    ]
)

# The columns a Kafka source delivers.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

CELL_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("version", T.LongType()),
    ]
)

BASKET_SCHEMA = T.StructType(
    [T.StructField("basket_id", T.LongType()), T.StructField("line", T.StringType())]
)

VECTOR_SCHEMA = T.StructType(
    [
        T.StructField("vec_id", T.LongType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "behavior_log": BEHAVIOR_SCHEMA,
    "item_catalog": ITEM_SCHEMA,
    "item_reviews": REVIEW_SCHEMA,
    "query_lines": LINE_SCHEMA,
    "json_lines": LINE_SCHEMA,
    "main_feed": LINE_SCHEMA,
    "side_feed": LINE_SCHEMA,
    "kafka_messages": MESSAGE_SCHEMA,
    "profile_cells": CELL_SCHEMA,
    "basket_lines": BASKET_SCHEMA,
    "feature_vectors": VECTOR_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables (``<dir>/<name>.parquet``)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a tables folder, with its declared schema when it has one."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a Parquet table; the schema is taken from the files unless one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    timestamp_format: str | None = None,
    escaped_breaks: bool = False,
) -> DataFrame:
    """Read headed CSV files; ``escaped_breaks`` as they were written (see ``write_csv``).

    With a schema the header only names columns and types come from the schema; without one the types
    are inferred from the values, which costs an extra pass over the files.
    """
    # Unquoted empty fields are nulls; a quoted empty field ("") is the empty string.  The reader turns
    # any field equal to nullValue into null, so nullValue must differ from the empty string for the two
    # to stay apart: a NUL character, which does not occur in text fields.
    reader = spark.read.option("header", True).option("nullValue", "\u0000")
    if timestamp_format is not None:
        reader = reader.option("timestampNTZFormat", timestamp_format).option(
            "timestampFormat", timestamp_format
        )
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    df = reader.csv(path)
    return _replace_in_text(df, [(b, a) for a, b in reversed(_BREAKS)]) if escaped_breaks else df


# Line breaks and their escapes.  The backslash goes first, so that every one left belongs to an escape.
_BREAKS = [("\\", "\\b"), ("\n", "\\n"), ("\r", "\\r")]


def _replace_in_text(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    def replaced(name: str) -> Column:
        text = F.col(f"`{name}`")
        for old, new in pairs:
            text = F.replace(text, F.lit(old), F.lit(new))
        return text.alias(name)

    return df.select(
        *[replaced(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`") for f in df.schema]
    )


def write_parquet(
    df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None
) -> None:
    """Write Parquet; by default refuse to write over an existing target."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    timestamp_format: str | None = None,
    escape_breaks: bool = False,
) -> None:
    """Write headed CSV: nulls as empty fields, empty strings quoted so they read back as empty.

    ``escape_breaks`` writes line breaks in texts as ``\\n`` and ``\\r``, and a backslash as ``\\b``.  Each row
    is then one line, and readers can still split large files.
    """
    if escape_breaks:
        df = _replace_in_text(df, _BREAKS)
    writer = df.write.mode(mode).option("header", True).option("nullValue", "").option("emptyValue", '""')
    writer = writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if timestamp_format is not None:
        writer = writer.option("timestampNTZFormat", timestamp_format).option(
            "timestampFormat", timestamp_format
        )
    writer.csv(path)


def write_text_lines(df: DataFrame, column: str, path: str, mode: str = "errorifexists") -> None:
    """Write one line per row holding ``column``; ``mode="overwrite"`` replaces an earlier output."""
    df.select(F.col(column).cast("string").alias("value")).write.mode(mode).text(path)


def register_catalog_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> str:
    """Register files at ``path`` as an external table ``name`` in the current database; return its
    qualified name.

    With a Hive metastore configured the table persists across sessions.  An existing external table of
    the same name is re-pointed; a managed table of that name is left alone and reported, because
    dropping it would delete its data.  Temporary views of the same name are not touched.
    """
    db = spark.catalog.currentDatabase()
    qualified = f"`{db}`.`{name}`"
    if spark.catalog.tableExists(f"{db}.{name}"):
        table = spark.catalog.getTable(f"{db}.{name}")
        if (table.tableType or "").upper() == "MANAGED":
            raise RuntimeError(f"a managed table named {name} already exists; refusing to replace it")
        spark.sql(f"DROP TABLE {qualified}")
    spark.catalog.createTable(f"{db}.{name}", path=path, source=fmt)
    return qualified


def first_rows(spark: SparkSession, name: str, n: int = 1) -> DataFrame:
    """Any ``n`` rows of a catalog table through SQL, in no particular order."""
    return spark.sql(f"select * from {name} limit {int(n)}")
