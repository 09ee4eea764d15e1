"""Jobs about purchases over a folder of tables, each ``(spark, tables_dir)``: funnel and recommendations."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import forecast as FC
from marketlens.operators import models as M
from marketlens.operators import purchases as P
from marketlens.operators.ingest import valid_behavior
from marketlens.sources.tables import read_parquet, read_table, write_parquet
from marketlens.workspace import new_run_dir


def conversion_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, how many user-item pairs go from browsing to the cart to a purchase, over valid rows."""
    return P.conversion_funnel(read_table(spark, tables_dir, "behavior_log").where(valid_behavior()))


def also_bought_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each item's page, the ten other items that most of its buyers also bought."""
    return P.also_bought(P.purchases(read_table(spark, tables_dir, "behavior_log")))


def user_recommendations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten items on sale for each buyer, from what buyers of the same items also bought.

    Purchases are written once, as several steps read them.
    """
    path = new_run_dir(spark, "purchases")
    write_parquet(P.purchases(read_table(spark, tables_dir, "behavior_log")), path)
    bought = read_parquet(spark, path, "user_id bigint, item_id bigint")
    return P.user_recommendations(bought, P.also_bought(bought), read_table(spark, tables_dir, "item_catalog"))


#: The log's first and last whole day.
FIRST_DAY, LAST_DAY = dt.date(2014, 11, 18), dt.date(2014, 12, 18)


def next_day_purchases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each recently active user buys an item on sale, on the log's last day and the day after.

    The last day is a back-test and tells what was ``bought``; for the day after that is null.  Each day has
    its own model, learned from earlier days only, saved, and loaded again to score.  A day without earlier
    ones to learn from has no forecast.
    """
    base = new_run_dir(spark, "next_day_purchases")
    events, items = (read_table(spark, tables_dir, name) for name in ("behavior_log", "item_catalog"))
    pairs = FC.pair_days(events.join(items.select("item_id"), "item_id", "left_semi"))
    write_parquet(pairs, f"{base}/pairs")
    pairs = read_parquet(spark, f"{base}/pairs", pairs.schema)
    first = FIRST_DAY + dt.timedelta(days=FC.DAYS_BEFORE)
    forecasts = []
    for day in (LAST_DAY, LAST_DAY + dt.timedelta(days=1)):
        model, known_rows = f"{base}/model-{day}", FC.rows_before(pairs, first, day).cache()
        if known_rows.isEmpty():
            continue
        FC.forecast_pipeline().fit(known_rows).write().save(model)
        known_rows.unpersist()
        scored = M.positive_probability(M.load_model(model).transform(pairs.where(F.col("day") == F.lit(day))))
        known = F.when(F.col("day") <= F.lit(LAST_DAY), F.col("bought"))
        forecasts.append(scored.select("day", "user_id", "item_id", "probability", known.alias("bought")))
    none = "day date, user_id bigint, item_id bigint, probability double, bought boolean"
    return reduce(DataFrame.unionByName, forecasts) if forecasts else spark.createDataFrame([], none)


# DuckDB statements stating what the jobs above return.
CONVERSION_FUNNEL_SQL = """
WITH v AS (
  SELECT * FROM behavior_log
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND item_category IS NOT NULL AND behavior_type IN (1, 2, 3, 4)
    AND time >= TIMESTAMP '2014-11-18 00:00:00' AND time < TIMESTAMP '2014-12-19 00:00:00'),
b AS (SELECT item_category, user_id, item_id, min(time) AS browse FROM v WHERE behavior_type = 1 GROUP BY ALL),
c AS (SELECT item_category, user_id, item_id, min(time) AS cart FROM v JOIN b USING (item_category, user_id, item_id)
      WHERE behavior_type = 3 AND time >= browse GROUP BY ALL),
p AS (SELECT item_category, user_id, item_id, min(time) AS buy, max(time) AS last_buy
      FROM v JOIN b USING (item_category, user_id, item_id) WHERE behavior_type = 4 AND time >= browse GROUP BY ALL),
s AS (SELECT item_category, count(*) AS browsed, count(cart) AS carted,
             count(*) FILTER (WHERE last_buy >= cart) AS cart_bought, count(buy) AS bought,
             avg(epoch(buy) - epoch(browse)) / 3600 AS hours_to_buy
      FROM b LEFT JOIN c USING (item_category, user_id, item_id) LEFT JOIN p USING (item_category, user_id, item_id)
      GROUP BY item_category)
SELECT item_category, coalesce(browsed, 0), coalesce(carted, 0), coalesce(cart_bought, 0), coalesce(bought, 0), hours_to_buy
FROM (SELECT DISTINCT item_category FROM v) LEFT JOIN s USING (item_category)
"""

_ALSO_BOUGHT = """
p AS (SELECT DISTINCT user_id, item_id FROM behavior_log WHERE behavior_type = 4),
n AS (SELECT a.item_id, b.item_id AS other_item_id, count(*) AS buyers
      FROM p a JOIN p b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL),
also AS (SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY buyers DESC, other_item_id) AS rank,
                other_item_id, buyers FROM n QUALIFY rank <= 10)
"""

ALSO_BOUGHT_SQL = f"WITH {_ALSO_BOUGHT} SELECT * FROM also"

USER_RECOMMENDATIONS_SQL = f"""
WITH {_ALSO_BOUGHT},
c AS (SELECT p.user_id, other_item_id AS item_id, sum(buyers)::BIGINT AS score FROM p JOIN also USING (item_id)
      WHERE other_item_id IN (SELECT item_id FROM item_catalog)
        AND (p.user_id, other_item_id) NOT IN (SELECT (user_id, item_id) FROM p)
      GROUP BY ALL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank, item_id, score
FROM c QUALIFY rank <= 10
"""
