"""Basket mining and correlation jobs over a folder of tables, each ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.behavior import MEASURES
from marketlens.operators import behavior as B
from marketlens.operators import mining as MN
from marketlens.operators import stats as ST
from marketlens.sources.tables import read_table

MIN_SUPPORT = 0.5
MIN_CONFIDENCE = 0.6


def _baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MN.baskets_from_lines(read_table(spark, tables_dir, "basket_lines"))


def _model(spark: SparkSession, tables_dir: str):
    return MN.fit_fpgrowth(_baskets(spark, tables_dir), MIN_SUPPORT, MIN_CONFIDENCE)


def frequent_itemsets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item sets in at least half of all baskets, with their basket counts."""
    return MN.frequent_itemsets(_model(spark, tables_dir))


def association_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-consequent rules of those item sets with confidence at least 0.6."""
    return MN.association_rules(_model(spark, tables_dir))


def basket_predict_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items the rules suggest for each basket that it does not yet hold."""
    baskets = _baskets(spark, tables_dir)
    model = MN.fit_fpgrowth(baskets, MIN_SUPPORT, MIN_CONFIDENCE)
    return MN.basket_predict(model, baskets)


def rules_from_itemsets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules with confidence at least 0.8 derived from the frequent item-set table alone."""
    return MN.rules_from_itemsets(frequent_itemsets_job(spark, tables_dir), 0.8)


def pearson_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation between the five vector components."""
    return ST.pearson_matrix(read_table(spark, tables_dir, "feature_vectors"), "features", 5)


def spearman_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spearman rank correlation between the five vector components."""
    return ST.spearman_matrix(read_table(spark, tables_dir, "feature_vectors"), "features", 5)


def profile_correlation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation between the four per-user behaviour measures."""
    profile = B.user_profile(read_table(spark, tables_dir, "behavior_log"))
    return ST.pearson_rows(profile, [F.col(m) for m in MEASURES], MEASURES)


# DuckDB statements stating what the jobs above return.
_BASKETS_SQL = """
SELECT basket_id,
       list_distinct(CASE WHEN line = '' THEN ['']
                          WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                          ELSE string_split(rtrim(line, ' '), ' ') END) AS items
FROM basket_lines
"""

# Level-wise enumeration: extend each frequent set by a larger frequent item and keep it while it is
# still contained in at least ceil(0.5 * N) baskets.
FREQUENT_ITEMSETS_SQL = f"""
WITH RECURSIVE b AS ({_BASKETS_SQL}),
minc AS (SELECT ceil(0.5 * count(*)) AS m FROM basket_lines),
f1 AS (SELECT item FROM (SELECT unnest(items) AS item FROM b) GROUP BY item
       HAVING count(*) >= (SELECT m FROM minc)),
sets(items) AS (
  SELECT [item] FROM f1
  UNION ALL
  SELECT list_append(s.items, f1.item) FROM sets s JOIN f1 ON f1.item > s.items[-1]
  WHERE (SELECT count(*) FROM b WHERE list_has_all(b.items, list_append(s.items, f1.item)))
        >= (SELECT m FROM minc))
SELECT items, (SELECT count(*) FROM b WHERE list_has_all(b.items, sets.items)) AS freq FROM sets
"""

ASSOCIATION_RULES_SQL = f"""
WITH s AS ({FREQUENT_ITEMSETS_SQL}),
n AS (SELECT count(*) AS n FROM basket_lines),
r AS (
  SELECT list_filter(s.items, lambda x: x <> c) AS antecedent, [c] AS consequent, s.freq AS sf
  FROM (SELECT items, freq, unnest(items) AS c FROM s WHERE len(items) >= 2) s)
SELECT r.antecedent, r.consequent, r.sf / a.freq AS confidence,
       (r.sf / a.freq) / (one.freq / n.n) AS lift, r.sf / n.n AS support
FROM r JOIN s a ON a.items = r.antecedent JOIN s one ON one.items = r.consequent, n
WHERE r.sf / a.freq >= 0.6
"""

BASKET_PREDICT_SQL = f"""
WITH b AS ({_BASKETS_SQL}), rules AS ({ASSOCIATION_RULES_SQL})
SELECT b.basket_id, list_sort(b.items) AS items,
       coalesce((SELECT list_sort(list_distinct(list(r.consequent[1]))) FROM rules r
                 WHERE list_has_all(b.items, r.antecedent) AND NOT list_contains(b.items, r.consequent[1])),
                []::VARCHAR[]) AS prediction
FROM b
"""

RULES_FROM_ITEMSETS_SQL = f"""
SELECT antecedent, consequent, confidence FROM ({ASSOCIATION_RULES_SQL}) WHERE confidence >= 0.8
"""

PEARSON_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT {i} AS i, {j} AS j, 1.0 AS value"
    if i == j
    else f"SELECT {i}, {j}, corr(features[{i + 1}], features[{j + 1}]) FROM feature_vectors"
    " WHERE features IS NOT NULL"
    for i in range(5)
    for j in range(5)
)

_RANKS_SQL = ", ".join(
    f"(rank() OVER (ORDER BY features[{k + 1}]) + count(*) OVER (PARTITION BY features[{k + 1}]) - 1"
    f" + rank() OVER (ORDER BY features[{k + 1}])) / 2.0 AS r{k}"
    for k in range(5)
)

SPEARMAN_MATRIX_SQL = (
    f"WITH ranks AS (SELECT {_RANKS_SQL} FROM feature_vectors WHERE features IS NOT NULL) "
    + " UNION ALL ".join(
        f"SELECT {i} AS i, {j} AS j, 1.0 AS value" if i == j else f"SELECT {i}, {j}, corr(r{i}, r{j}) FROM ranks"
        for i in range(5)
        for j in range(5)
    )
)

PROFILE_CORRELATION_SQL = "WITH p AS (SELECT user_id, " + ", ".join(
    f"count(*) FILTER (WHERE behavior_type = {code}) AS {m}" for m, code in zip(MEASURES, (4, 3, 2, 1))
) + " FROM behavior_log GROUP BY user_id) " + " UNION ALL ".join(
    f"SELECT '{a}' AS i, '{b}' AS j, 1.0 AS value" if a == b else f"SELECT '{a}', '{b}', corr({a}, {b}) FROM p"
    for a in MEASURES
    for b in MEASURES
)
