"""Behaviour-log jobs over a folder of Parquet tables: one function per job, each ``(spark, tables_dir)``.

Each returns a DataFrame; jobs that must land a table first (profiles, training sets, ingest) write it
under the session's work folder and return it read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import behavior as B
from marketlens.sources.tables import read_table


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "behavior_log")


def _items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "item_catalog")


def category_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue categories with their size and each user's measures over 2014-11-19 .. 2014-11-28."""
    return B.category_features(_items(spark, tables_dir), _events(spark, tables_dir))


def category_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows per item category."""
    return B.category_counts(_items(spark, tables_dir))


def period_behavior_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures per user and category over the ten days after 2014-11-18."""
    return B.period_behavior(_events(spark, tables_dir)).select(
        "user_id", "item_category", *B.MEASURES
    )


def user_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time measures per user."""
    return B.user_profile(_events(spark, tables_dir))


def item_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time measures per item."""
    return B.item_profile(_events(spark, tables_dir))


def category_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time measures per category."""
    return B.category_profile(_events(spark, tables_dir))


def user_category_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time measures per category and user."""
    return B.user_category_profile(_events(spark, tables_dir))


def behavior_distinct_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The behaviour log without exact repeats."""
    return B.behavior_distinct(_events(spark, tables_dir))


def behavior_time_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actions per user, category, code and hour."""
    return B.behavior_time_counts(_events(spark, tables_dir))


def behavior_sets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted sets of codes and per-hour counts per user and category."""
    return B.behavior_sets(B.behavior_time_counts(_events(spark, tables_dir)))


def favored_not_bought_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs favoured but not bought in the ten-day range."""
    period = B.period_behavior(_events(spark, tables_dir))
    return B.favored_not_bought(period).select("user_id", "item_category", *B.MEASURES)


def daily_category_behavior_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and category: measures and distinct users."""
    return B.daily_category_behavior(_events(spark, tables_dir))


def uncatalogued_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity in categories the catalogue lacks."""
    return B.uncatalogued_activity(_items(spark, tables_dir), _events(spark, tables_dir))


def group_cardinality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue categories, active categories and user-category pairs in the ten-day range."""
    return B.group_cardinality(_items(spark, tables_dir), _events(spark, tables_dir))


def approx_category_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users and exact rows per category."""
    return B.approx_category_users(_events(spark, tables_dir))



# DuckDB statements stating what the jobs above return, over views named after the tables.
_MEASURE_SQL = """
    count(*) FILTER (WHERE behavior_type = 4) AS is_buy,
    count(*) FILTER (WHERE behavior_type = 3) AS is_car,
    count(*) FILTER (WHERE behavior_type = 2) AS is_favor,
    count(*) FILTER (WHERE behavior_type = 1) AS is_browse"""

_IN_RANGE_SQL = "time >= TIMESTAMP '2014-11-19 00:00:00' AND time < TIMESTAMP '2014-11-29 00:00:00'"

PERIOD_BEHAVIOR_SQL = f"""
SELECT user_id, item_category,{_MEASURE_SQL}
FROM behavior_log WHERE {_IN_RANGE_SQL}
GROUP BY user_id, item_category
"""

CATEGORY_FEATURES_SQL = f"""
WITH counts AS (SELECT item_category, count(*) AS count FROM item_catalog GROUP BY item_category),
     act AS ({PERIOD_BEHAVIOR_SQL})
SELECT c.item_category, c.count, a.user_id, a.is_buy, a.is_car, a.is_favor, a.is_browse
FROM counts c LEFT JOIN act a ON c.item_category = a.item_category
"""

CATEGORY_COUNTS_SQL = "SELECT item_category, count(*) AS count FROM item_catalog GROUP BY item_category"

USER_PROFILE_SQL = f"SELECT user_id,{_MEASURE_SQL} FROM behavior_log GROUP BY user_id"
ITEM_PROFILE_SQL = f"SELECT item_id,{_MEASURE_SQL} FROM behavior_log GROUP BY item_id"
CATEGORY_PROFILE_SQL = f"SELECT item_category,{_MEASURE_SQL} FROM behavior_log GROUP BY item_category"
USER_CATEGORY_PROFILE_SQL = (
    f"SELECT item_category, user_id,{_MEASURE_SQL} FROM behavior_log GROUP BY item_category, user_id"
)

BEHAVIOR_DISTINCT_SQL = "SELECT DISTINCT * FROM behavior_log"

BEHAVIOR_TIME_COUNTS_SQL = """
SELECT user_id, item_category, behavior_type, time, count(behavior_type) AS count
FROM behavior_log GROUP BY user_id, item_category, behavior_type, time
"""

BEHAVIOR_SETS_SQL = f"""
WITH t AS ({BEHAVIOR_TIME_COUNTS_SQL})
SELECT user_id, item_category,
       list_sort(list_distinct(list(behavior_type))) AS behavior_types,
       list_sort(list_distinct(list(count))) AS counts
FROM t GROUP BY user_id, item_category
"""

FAVORED_NOT_BOUGHT_SQL = f"SELECT * FROM ({PERIOD_BEHAVIOR_SQL}) WHERE is_buy = 0 AND is_favor > 0"

DAILY_CATEGORY_BEHAVIOR_SQL = f"""
SELECT strftime(time, '%Y%m%d') AS day, item_category,{_MEASURE_SQL},
       count(DISTINCT user_id) AS users
FROM behavior_log WHERE time IS NOT NULL
GROUP BY day, item_category
"""

UNCATALOGUED_ACTIVITY_SQL = """
SELECT item_category, count(*) AS rows, count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items
FROM behavior_log
WHERE item_category IS NOT NULL
  AND item_category NOT IN (SELECT item_category FROM item_catalog)
GROUP BY item_category
"""

GROUP_CARDINALITY_SQL = f"""
SELECT (SELECT count(DISTINCT item_category) FROM item_catalog) AS catalog_categories,
       (SELECT count(*) FROM (SELECT DISTINCT item_category FROM behavior_log WHERE {_IN_RANGE_SQL}))
           AS range_categories,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, item_category FROM behavior_log WHERE {_IN_RANGE_SQL}))
           AS range_user_categories
"""
