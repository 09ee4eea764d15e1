"""Jobs that land tables: profiles, training sets, the purchase model, validated ingest, CSV and catalog I/O.

Each takes ``(spark, tables_dir)``, writes under a fresh folder of the session's work root and returns
what it wrote, read back from storage, so the result is what a downstream job would see.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.behavior import MEASURES
from marketlens.operators import behavior as B
from marketlens.operators import ingest as I
from marketlens.operators import models as M
from marketlens.operators import training as TR
from marketlens.sources.tables import (
    BEHAVIOR_SCHEMA,
    first_rows,
    read_csv,
    read_parquet,
    read_table,
    register_catalog_table,
    table_path,
    write_csv,
    write_parquet,
)
from marketlens.workspace import new_run_dir

TRAINING_SCHEMA = (
    "user_id bigint, item_id bigint, is_buy int, is_car int, is_favor int, is_browse int, label int"
)
PROFILE_SCHEMA = (
    "user_id bigint, item_id bigint, item_category bigint, is_buy bigint, is_car bigint, "
    "is_favor bigint, is_browse bigint, grain string"
)
CSV_TIME_FORMAT = "yyyy-MM-dd HH"

log = logging.getLogger(__name__)


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "behavior_log")


def write_profiles(events: DataFrame, path: str) -> None:
    """Write the four profile grains as four Parquet tables ``<path>/grain=<name>`` in one pass.

    The grouping-sets aggregate reads the log once; the write splits its output by grain.  The target
    must not exist.
    """
    write_parquet(B.all_profiles(events), path, mode="errorifexists", partition_by=["grain"])


def behavior_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time measures at the user, item, category and category-user grains, written and read back."""
    path = new_run_dir(spark, "behavior_profiles")
    write_profiles(_events(spark, tables_dir), path)
    return read_parquet(spark, path, PROFILE_SCHEMA).select(
        "grain", "user_id", "item_id", "item_category", *MEASURES
    )


def write_training_set(events: DataFrame, path: str, **params) -> None:
    """Write the labelled training set as Parquet; an existing target is refused."""
    write_parquet(TR.training_set(events, **params), path, mode="errorifexists")


def read_training_set(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, TRAINING_SCHEMA)


def _landed_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = new_run_dir(spark, "training_set")
    write_training_set(_events(spark, tables_dir), path)
    return read_training_set(spark, path)


# Session setting with the path of a landed training set for the jobs below to read instead of a new one.
TRAINING_SET_CONF = "marketlens.training_set"


def _training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = spark.conf.get(TRAINING_SET_CONF, None)
    return read_training_set(spark, path) if path else _landed_training_set(spark, tables_dir)


def training_set_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows of 2014-11-18 and 2014-11-19 labelled with 2014-11-20 purchases, landed as Parquet."""
    return _landed_training_set(spark, tables_dir)


def positive_examples_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the landed training set labelled 1."""
    return TR.positive_examples(_training_set(spark, tables_dir))


def training_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed training set with a reproducible 90/10 hold-out flag (seed 12345)."""
    return TR.training_split(_training_set(spark, tables_dir), seed=12345, test_fraction=0.1)


def training_set_by_pair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user-item pair: summed feature weights and the label-day purchase flag."""
    return TR.training_set_by_pair(_events(spark, tables_dir))


def purchase_model(
    training: DataFrame, seed: int = 12345, test_fraction: float = 0.1, split: str = "hash"
) -> DataFrame:
    """Fit the purchase classifier on the kept rows and return the held-out rows it gets wrong.

    ``split="hash"`` (default) holds out rows by a hash of their values and the seed, so a retried task
    or a rerun holds out the same rows; ``split="random"`` uses ``randomSplit`` with the seed.
    """
    if split == "random":
        train, test = TR.random_holdout(training, seed, test_fraction)
    else:
        flagged = TR.training_split(training, seed, test_fraction)
        train = flagged.where(~F.col("is_test")).drop("is_test")
        test = flagged.where(F.col("is_test")).drop("is_test")
    if train.isEmpty():
        if test.isEmpty():
            schema = T.StructType([*training.schema.fields, T.StructField("prediction", T.DoubleType())])
            return training.sparkSession.createDataFrame([], schema)
        raise ValueError("no training rows left to fit the purchase model on")
    model = M.purchase_pipeline().fit(train)
    scored = model.transform(test)
    return M.misclassified(scored).select(*training.columns, "prediction")


def purchase_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out training rows the purchase model misclassifies."""
    return purchase_model(_training_set(spark, tables_dir))


def behavior_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the behaviour log: valid rows by day, invalid rows quarantined; both read back."""
    base = new_run_dir(spark, "behavior_ingest")
    report = I.ingest_behavior(spark, table_path(tables_dir, "behavior_log"), f"{base}/landed")
    log.info(
        "behaviour log landed: %d valid rows at %s, %d quarantined at %s",
        report.valid_rows,
        report.valid_path,
        report.invalid_rows,
        report.quarantine_path,
    )
    return I.read_ingested(spark, report)


def behavior_csv_roundtrip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the behaviour log as headed CSV (hours as ``yyyy-MM-dd HH``) and read it back by schema."""
    path = new_run_dir(spark, "behavior_csv")
    write_csv(_events(spark, tables_dir), path, timestamp_format=CSV_TIME_FORMAT, escape_breaks=True)
    return read_csv(spark, path, BEHAVIOR_SCHEMA, timestamp_format=CSV_TIME_FORMAT, escaped_breaks=True)


def catalog_first_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the item catalogue as the catalog table ``item_catalog`` and select one row through SQL."""
    qualified = register_catalog_table(spark, "item_catalog", table_path(tables_dir, "item_catalog"))
    return first_rows(spark, qualified, 1)


# DuckDB statements stating what some of the jobs above return.
TRAINING_SET_SQL = """
WITH f AS (
  SELECT DISTINCT user_id, item_id,
         CASE WHEN behavior_type = 4 THEN 4 ELSE 0 END AS is_buy,
         CASE WHEN behavior_type = 3 THEN 3 ELSE 0 END AS is_car,
         CASE WHEN behavior_type = 2 THEN 2 ELSE 0 END AS is_favor,
         CASE WHEN behavior_type = 1 THEN 1 ELSE 0 END AS is_browse
  FROM behavior_log
  WHERE time >= TIMESTAMP '2014-11-18 00:00:00' AND time < TIMESTAMP '2014-11-20 00:00:00'),
l AS (
  SELECT DISTINCT user_id, item_id, CASE WHEN behavior_type = 4 THEN 1 ELSE 0 END AS label
  FROM behavior_log
  WHERE time >= TIMESTAMP '2014-11-20 00:00:00' AND time < TIMESTAMP '2014-11-21 00:00:00')
SELECT DISTINCT f.user_id, f.item_id, f.is_buy, f.is_car, f.is_favor, f.is_browse, coalesce(l.label, 0) AS label
FROM f LEFT JOIN l ON f.user_id = l.user_id AND f.item_id = l.item_id
"""

POSITIVE_EXAMPLES_SQL = f"SELECT * FROM ({TRAINING_SET_SQL}) WHERE label = 1"

TRAINING_SPLIT_SQL = f"""
SELECT *,
       ('0x' || substr(md5(concat_ws('|', '12345', user_id::VARCHAR, item_id::VARCHAR, is_buy::VARCHAR,
                                     is_car::VARCHAR, is_favor::VARCHAR, is_browse::VARCHAR, label::VARCHAR)),
                       1, 8))::UBIGINT / 4294967296.0 < 0.1 AS is_test
FROM ({TRAINING_SET_SQL})
"""

TRAINING_SET_BY_PAIR_SQL = """
WITH f AS (
  SELECT user_id, item_id,
         sum(CASE WHEN behavior_type = 4 THEN 4 ELSE 0 END)::BIGINT AS is_buy,
         sum(CASE WHEN behavior_type = 3 THEN 3 ELSE 0 END)::BIGINT AS is_car,
         sum(CASE WHEN behavior_type = 2 THEN 2 ELSE 0 END)::BIGINT AS is_favor,
         sum(CASE WHEN behavior_type = 1 THEN 1 ELSE 0 END)::BIGINT AS is_browse
  FROM behavior_log
  WHERE time >= TIMESTAMP '2014-11-18 00:00:00' AND time < TIMESTAMP '2014-11-20 00:00:00'
  GROUP BY user_id, item_id),
b AS (
  SELECT DISTINCT user_id, item_id FROM behavior_log
  WHERE time >= TIMESTAMP '2014-11-20 00:00:00' AND time < TIMESTAMP '2014-11-21 00:00:00'
    AND behavior_type = 4)
SELECT f.*, CASE WHEN b.user_id IS NULL THEN 0 ELSE 1 END AS label
FROM f LEFT JOIN b ON f.user_id = b.user_id AND f.item_id = b.item_id
"""

# With the strong elastic-net penalty and rare purchases the model predicts 0 for every row, so its
# errors are exactly the held-out rows labelled 1.
PURCHASE_MODEL_SQL = f"""
SELECT user_id, item_id, is_buy, is_car, is_favor, is_browse, label, 0.0 AS prediction
FROM ({TRAINING_SPLIT_SQL}) WHERE is_test AND label = 1
"""

PROFILES_SQL = """
WITH m AS (
  SELECT user_id, item_id, item_category,
         (behavior_type = 4)::INT AS b, (behavior_type = 3)::INT AS c,
         (behavior_type = 2)::INT AS f, (behavior_type = 1)::INT AS w
  FROM behavior_log)
SELECT 'user' AS grain, user_id, NULL::BIGINT AS item_id, NULL::BIGINT AS item_category,
       count(*) FILTER (WHERE b = 1), count(*) FILTER (WHERE c = 1), count(*) FILTER (WHERE f = 1),
       count(*) FILTER (WHERE w = 1)
FROM m GROUP BY user_id
UNION ALL
SELECT 'item', NULL, item_id, NULL, count(*) FILTER (WHERE b = 1), count(*) FILTER (WHERE c = 1),
       count(*) FILTER (WHERE f = 1), count(*) FILTER (WHERE w = 1)
FROM m GROUP BY item_id
UNION ALL
SELECT 'category', NULL, NULL, item_category, count(*) FILTER (WHERE b = 1), count(*) FILTER (WHERE c = 1),
       count(*) FILTER (WHERE f = 1), count(*) FILTER (WHERE w = 1)
FROM m GROUP BY item_category
UNION ALL
SELECT 'user_category', user_id, NULL, item_category, count(*) FILTER (WHERE b = 1),
       count(*) FILTER (WHERE c = 1), count(*) FILTER (WHERE f = 1), count(*) FILTER (WHERE w = 1)
FROM m GROUP BY item_category, user_id
"""

INGEST_SQL = """
SELECT *, CAST(time AS DATE) AS day,
       coalesce(user_id IS NOT NULL AND item_id IS NOT NULL AND behavior_type IN (1, 2, 3, 4)
                AND item_category IS NOT NULL
                AND time >= TIMESTAMP '2014-11-18 00:00:00' AND time < TIMESTAMP '2014-12-19 00:00:00',
                false) AS valid
FROM behavior_log
"""

CSV_ROUNDTRIP_SQL = "SELECT * FROM behavior_log"
