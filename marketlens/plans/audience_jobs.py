"""Jobs about users and searches over a folder of tables, each ``(spark, tables_dir)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import audience as A
from marketlens.operators import search as S
from marketlens.operators.ingest import valid_behavior
from marketlens.plans.stream_jobs import stream_dirs
from marketlens.plans.text_jobs import REVIEW_TOKENS_SQL
from marketlens.sources.streams import table_stream
from marketlens.sources.tables import read_table
from marketlens.streaming import queries as Q

#: The last whole day of the behaviour log.
LAST_DAY = dt.date(2014, 12, 18)


def user_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the users first seen on a day, how many are active again on each later day of the log."""
    return A.user_retention(read_table(spark, tables_dir, "behavior_log").where(valid_behavior()), LAST_DAY)


def area_supply_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each area, the ten categories that most users there want while nothing of the kind is on sale there."""
    events = read_table(spark, tables_dir, "behavior_log").where(valid_behavior())
    return A.supply_gaps(events, read_table(spark, tables_dir, "item_catalog"))


CARTS = "user_id bigint, item_id bigint, carted array<timestamp_ntz>, last_time timestamp_ntz"


def cart_reminders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow the behaviour log and remind users of items on sale that they left in the cart for a day.

    A batch stores the open carts of the pairs it touches.  A late purchase stores its pair anew, without the
    carts that it settles, and so takes their reminders back.
    """
    out, ck = stream_dirs(spark, "cart_reminders")
    carts = A.open_carts(table_stream(spark, tables_dir, "behavior_log").where(valid_behavior()))
    Q.run(spark, Q.start_running_table(carts, ["user_id", "item_id"], CARTS, out, ck))
    stored = Q.running_table(spark, out, ["user_id", "item_id"], CARTS)
    return A.due_reminders(stored, read_table(spark, tables_dir, "item_catalog"))


def item_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every search that users typed with the ten items whose reviews match it best."""
    return S.match_items(read_table(spark, tables_dir, "query_lines"), read_table(spark, tables_dir, "item_reviews"))


WORD_SEARCHES = "window_start timestamp_ntz, word string, searches bigint"


def trending_searches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every five minutes of the search stream, the ten words that rose most clearly over the five before.

    Counts are kept for each interval, so late lines correct its list and the next one's.
    """
    out, ck = stream_dirs(spark, "trending_searches")
    counts, keys = S.searches_by_word(table_stream(spark, tables_dir, "query_lines")), ["window_start", "word"]
    Q.run(spark, Q.start_running_table(counts, keys, WORD_SEARCHES, out, ck))
    return S.trending_words(Q.running_table(spark, out, keys, WORD_SEARCHES))


# DuckDB statements stating what the jobs above return.
_VALID = """
v AS (SELECT * FROM behavior_log
      WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND item_category IS NOT NULL AND behavior_type IN (1, 2, 3, 4)
        AND time >= TIMESTAMP '2014-11-18 00:00:00' AND time < TIMESTAMP '2014-12-19 00:00:00')
"""

USER_RETENTION_SQL = f"""
WITH {_VALID},
d AS (SELECT DISTINCT user_id, time::DATE AS day FROM v),
f AS (SELECT user_id, min(day) AS first_day FROM d GROUP BY user_id),
u AS (SELECT first_day, count(*) AS users FROM f GROUP BY first_day),
g AS (SELECT first_day, users, unnest(range(0, DATE '2014-12-18' - first_day + 1))::INTEGER AS days_since FROM u),
a AS (SELECT first_day, (day - first_day)::INTEGER AS days_since, count(*) AS active FROM d JOIN f USING (user_id) GROUP BY ALL)
SELECT first_day, days_since, users, coalesce(active, 0) FROM g LEFT JOIN a USING (first_day, days_since)
"""

AREA_SUPPLY_GAPS_SQL = f"""
WITH {_VALID},
w AS (SELECT lower(user_geohash[:5]) AS area, item_category, count(DISTINCT user_id) AS users FROM v
      WHERE behavior_type IN (3, 4) AND length(user_geohash) >= 5 GROUP BY ALL),
s AS (SELECT DISTINCT lower(item_geohash[:5]) AS area, item_category FROM item_catalog WHERE length(item_geohash) >= 5)
SELECT area, row_number() OVER (PARTITION BY area ORDER BY users DESC, item_category) AS rank, item_category, users
FROM w ANTI JOIN s USING (area, item_category) QUALIFY rank <= 10
"""

CART_REMINDERS_SQL = f"""
WITH {_VALID},
c AS (SELECT DISTINCT user_id, item_id, time AS carted_at, time + INTERVAL 24 HOUR AS due_at FROM v WHERE behavior_type = 3)
SELECT * FROM c
WHERE due_at <= (SELECT max(time) FROM v) AND item_id IN (SELECT item_id FROM item_catalog)
  AND NOT EXISTS (FROM v WHERE v.user_id = c.user_id AND v.item_id = c.item_id AND time <= due_at
                  AND ((behavior_type = 4 AND time >= carted_at) OR (behavior_type = 3 AND time > carted_at)))
"""

TRENDING_SEARCHES_SQL = """
WITH w AS (SELECT DISTINCT seq, time_bucket(INTERVAL 5 MINUTE, arrived) AS window_start, unnest(string_split(lower(value), ' ')) AS word
           FROM query_lines),
n AS (SELECT window_start, word, count(*) AS searches FROM w WHERE word <> '' GROUP BY ALL),
t AS (SELECT n.window_start, n.word, n.searches, coalesce(p.searches, 0) AS previous
      FROM n LEFT JOIN n p ON p.word = n.word AND p.window_start = n.window_start - INTERVAL 5 MINUTE),
r AS (SELECT *, (searches - previous) ** 2 / (searches + previous) AS trend FROM t WHERE searches > previous)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY trend DESC, word) AS rank, word, searches, previous, trend
FROM r QUALIFY rank <= 10
"""

ITEM_SEARCH_SQL = f"""
WITH tok AS ({REVIEW_TOKENS_SQL}),
tf AS (SELECT item_id, token AS word, count(*) AS tf FROM tok JOIN item_reviews USING (review_id) WHERE token <> '' GROUP BY ALL),
m AS (SELECT count(DISTINCT item_id) AS m FROM item_reviews WHERE text IS NOT NULL),
idf AS (SELECT word, ln((any_value(m) + 1) / (count(*) + 1)) AS idf FROM tf, m GROUP BY word),
i AS (SELECT item_id, word, tf * idf AS w FROM tf JOIN idf USING (word)),
l AS (SELECT item_id, sqrt(sum(w * w)) AS item_length FROM i GROUP BY item_id),
s AS (SELECT DISTINCT value AS search FROM query_lines),
q AS (SELECT search, word, count(*) AS tf
      FROM (SELECT search, unnest(regexp_split_to_array(lower(search), '[ \\t\\n\\x0B\\f\\r]')) AS word FROM s) WHERE word <> '' GROUP BY ALL),
k AS (SELECT search, count(*) AS n, sqrt(sum((tf * idf) ** 2)) AS length FROM q LEFT JOIN idf USING (word) GROUP BY search),
c AS (SELECT search, item_id, count(*) AS found, sum(q.tf * idf * w) AS product
      FROM q JOIN idf USING (word) JOIN i USING (word) GROUP BY ALL),
r AS (SELECT search, item_id, round(product / nullif(length * item_length, 0), 6) AS score
      FROM c JOIN k USING (search) JOIN l USING (item_id) WHERE found = n)
SELECT search, row_number() OVER (PARTITION BY search ORDER BY score DESC, item_id) AS rank, item_id, score
FROM r WHERE score > 0 QUALIFY rank <= 10
"""
