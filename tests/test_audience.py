"""Retention, supply gaps, cart reminders and searches: DuckDB statements, small rows and late ones."""

from __future__ import annotations

import datetime as dt

import pytest
from oracle import assert_same_rows, duck, shuffled_rows

from marketlens.operators import audience as A
from marketlens.operators import search as S
from marketlens.operators import text as X
from marketlens.plans import audience_jobs as aj

JOBS = [
    (aj.user_retention_job, aj.USER_RETENTION_SQL),
    (aj.area_supply_gaps_job, aj.AREA_SUPPLY_GAPS_SQL),
    (aj.cart_reminders_job, aj.CART_REMINDERS_SQL),
    (aj.trending_searches_job, aj.TRENDING_SEARCHES_SQL),
    (aj.item_search_job, aj.ITEM_SEARCH_SQL),
]


@pytest.mark.parametrize(("job", "sql"), JOBS)
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_job_matches_duckdb(spark, data_root, tables, job, sql):
    assert_same_rows(job(spark, f"{data_root}/{tables}"), duck(f"{data_root}/{tables}"), sql, digits=5)


def test_late_purchase_takes_a_reminder_back(spark):
    def at(day: int, hour: int = 0) -> dt.datetime:
        return dt.datetime(2014, 12, day, hour)

    schema = "user_id long, item_id long, behavior_type int, time timestamp_ntz"
    rows = [(1, 10, 3, at(1)), (1, 10, 3, at(1)), (2, 10, 3, at(1)), (2, 10, 3, at(2)), (3, 11, 3, at(1)), (4, 10, 3, at(4)), (9, 9, 1, at(4))]
    items = spark.createDataFrame([(10,), (10,)], "item_id long")

    def reminders(log: list) -> list:
        return sorted(tuple(r)[:3] for r in A.due_reminders(A.open_carts(spark.createDataFrame(log, schema)), items).collect())

    assert reminders(rows) == [(1, 10, at(1)), (2, 10, at(2))]
    assert reminders([*rows, (1, 10, 4, at(2))]) == [(2, 10, at(2))]
    assert reminders([]) == []


def test_search_ignores_case_order_and_blanks(spark):
    reviews = spark.createDataFrame([(1, "red warm Coat"), (1, None), (2, "red shoe"), (3, "blue"), (None, "red coat")], "item_id long, text string")
    searches = spark.createDataFrame([("red coat",), ("Coat  RED",), ("red coat",), ("coat green",), ("",), (None,)], "value string")
    found = {(r.search, r.rank, r.item_id): r.score for r in S.match_items(searches, reviews).collect()}
    assert set(found) == {("red coat", 1, 1), ("Coat  RED", 1, 1)} and len(set(found.values())) == 1


def test_only_best_matches_of_a_search_are_shuffled(spark):
    """Each of 60 searches matches 600 items; pairs of a search and an item stay where they arise."""
    reviews = spark.range(1200).selectExpr("id AS item_id", "if(id < 600, concat('coat ', repeat('red ', int(id % 7) + 1)), 'shoe') AS text")
    searches = spark.range(60).selectExpr("concat(repeat('coat ', int(id) + 1), 'red') AS value")
    rows, moved = shuffled_rows(S.match_items(searches, reviews))
    assert len(rows) == 60 * 10 and moved < 10_000
    # One coat and one red match best where both words come once.
    assert [r.item_id for r in sorted(rows, key=lambda r: r.rank) if r.search == "coat red"] == list(range(0, 70, 7))
    assert sorted(S.match_items(searches, reviews, items_at_once=50).collect()) == sorted(rows)


def test_sentiment_counts_a_review_in_each_category_of_its_item(spark):
    judged = spark.createDataFrame([(1, True, True), (1, False, False), (2, False, True), (None, True, False)], "item_id long, labelled boolean, positive boolean")
    items = spark.createDataFrame([(1, 7), (1, 7), (1, 8)], "item_id long, item_category long")
    rows = {r.item_category: tuple(r)[1:] for r in X.sentiment_by_category(judged, items).collect()}
    assert rows == {7: (2, 1, 1), 8: (2, 1, 1), None: (2, 1, 1)}
