"""Funnel and recommendations: hand-made rows, DuckDB statements, and the choice of review model."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest
from oracle import assert_same_rows, duck, shuffled_rows

from marketlens.operators import forecast as FC
from marketlens.operators import purchases as P
from marketlens.plans import purchase_jobs as pj
from marketlens.plans import stream_jobs as sj

JOBS = [
    (pj.conversion_funnel_job, pj.CONVERSION_FUNNEL_SQL),
    (pj.also_bought_job, pj.ALSO_BOUGHT_SQL),
    (pj.user_recommendations_job, pj.USER_RECOMMENDATIONS_SQL),
    (sj.message_landing_job, sj.MESSAGE_LANDING_SQL),
]


@pytest.mark.parametrize(("job", "sql"), JOBS)
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_job_matches_duckdb(spark, data_root, tables, job, sql):
    assert_same_rows(job(spark, f"{data_root}/{tables}"), duck(f"{data_root}/{tables}"), sql)


def test_funnel_steps_follow_each_other(spark):
    def at(hour: int) -> dt.datetime:
        return dt.datetime(2014, 12, 1, hour)

    rows = [
        # cart before the first browse: browsed and bought, not carted
        (1, 10, 3, at(1)), (1, 10, 1, at(2)), (1, 10, 4, at(5)),
        # all steps within one hour, and a repeated row
        (2, 10, 1, at(3)), (2, 10, 3, at(3)), (2, 10, 4, at(3)), (2, 10, 4, at(3)),
        # bought before the cart only
        (3, 10, 1, at(1)), (3, 10, 4, at(2)), (3, 10, 3, at(4)),
        # bought and never browsed
        (4, 10, 4, at(1)),
    ]
    log = spark.createDataFrame([(*r, 7) for r in rows], "user_id long, item_id long, behavior_type int, time timestamp_ntz, item_category long")
    assert [tuple(r) for r in P.conversion_funnel(log).collect()] == [(7, 3, 2, 1, 3, (3 + 0 + 1) / 3)]


def test_recommendations_from_common_buyers(spark):
    bought = spark.createDataFrame([(1, 10), (1, 11), (2, 10), (2, 11), (2, 12), (3, 10), (4, 99)], "user_id long, item_id long")
    also = P.also_bought(bought, most=2)
    assert sorted(tuple(r) for r in also.collect()) == [
        (10, 1, 11, 2), (10, 2, 12, 1), (11, 1, 10, 2), (11, 2, 12, 1), (12, 1, 10, 1), (12, 2, 11, 1),
    ]
    items = spark.createDataFrame([(12,), (12,), (10,)], "item_id long")  # 11 is not on sale
    got = P.user_recommendations(bought, also, items)
    assert sorted(tuple(r) for r in got.collect()) == [(1, 1, 12, 2), (3, 1, 12, 1)]


def test_pairs_bought_together_are_not_shuffled(spark, monkeypatch):
    """One user who bought 600 items makes 359,400 pairs; the rows that move grow with the purchases only."""
    pairs = [(1, i) for i in range(600)] + [(u, i) for u in range(2, 60) for i in range(u, 600, u)]
    bought = spark.createDataFrame(pairs, "user_id long, item_id long")
    rows, moved = shuffled_rows(P.also_bought(bought))
    assert moved < 50_000
    buyers = {}
    for u, i in pairs:
        buyers.setdefault(i, set()).add(u)
    want = []
    for i in buyers:
        best = sorted((-len(buyers[i] & buyers[o]), o) for o in buyers if o != i)[:10]
        want += [(i, rank, o, -n) for rank, (n, o) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in rows) == sorted(want)
    # The same rows if pairs are counted a few items at a time.
    monkeypatch.setattr(P, "PAIRS_AT_ONCE", 1000)
    table = pa.table({"basket": [[3, 1, 2], [1, 2], [2, 3]], "part": [[1, 3], [1], [3]]})
    assert P._bought_together(10, table).to_pydict() == {"item_id": [1, 1, 3, 3], "rank": [1, 2, 1, 2], "other_item_id": [2, 3, 2, 1], "buyers": [2, 1, 2, 1]}
    monkeypatch.setattr(P, "PAIRS_AT_ONCE", 1)
    assert P._bought_together(1, table).to_pydict() == {"item_id": [1, 3], "rank": [1, 1], "other_item_id": [2, 2], "buyers": [2, 2]}


def test_recommendations_shuffle_no_pairs_of_items(spark):
    """A user who bought 600 items brings recommendations to one who shares an item, without all pairs being moved."""
    bought = spark.createDataFrame([(1, i) for i in range(600)] + [(2, 5)], "user_id long, item_id long")
    items = spark.range(600).withColumnRenamed("id", "item_id")
    rows, moved = shuffled_rows(P.user_recommendations(bought, P.also_bought(bought), items))
    assert sorted(tuple(r) for r in rows) == [(2, rank, i, 1) for rank, i in enumerate([0, 1, 2, 3, 4, 6, 7, 8, 9, 10], 1)]
    assert moved < 100_000


def test_forecast_ranks_purchases_first(spark, data_root):
    rows = pj.next_day_purchases_job(spark, f"{data_root}/sf0.1").toPandas()
    pairs = duck(f"{data_root}/sf0.1").execute("""
        SELECT DISTINCT d, user_id, item_id FROM behavior_log, (VALUES (DATE '2014-12-18'), (DATE '2014-12-19')) t(d)
        WHERE time::DATE IN (d - 1, d - 2) AND item_id IN (SELECT item_id FROM item_catalog)""").fetchall()
    assert sorted(zip(rows["day"], rows["user_id"], rows["item_id"], strict=True)) == sorted(pairs)
    tested = rows[rows["day"] == dt.date(2014, 12, 18)]
    assert rows["bought"].isna().sum() == len(rows) - len(tested)
    bought = tested["bought"].astype(bool)
    ranks, n = tested["probability"].rank(), bought.sum()
    auc = (ranks[bought].sum() - n * (n + 1) / 2) / (n * (len(tested) - n))
    assert auc >= 0.7
    assert bought.mean() / 2 <= tested["probability"].mean() <= 2 * bought.mean()


def test_forecast_does_not_see_its_own_day(spark):
    log = [(1, 10, 1, dt.datetime(2014, 12, 1, 20)), (1, 10, 4, dt.datetime(2014, 12, 2, 9)), (1, 11, 4, None)]
    got = FC.pair_days(spark.createDataFrame(log, "user_id long, item_id long, behavior_type int, time timestamp_ntz"))
    rows = {r.day.day: (r.is_browse_1 > 0, r.is_buy_1 > 0, r.hours_ago, r.bought) for r in got.collect()}
    assert rows == {2: (True, False, 4.0, True), 3: (False, True, 15.0, False), 4: (False, False, 39.0, False)}
