"""Behaviour aggregations: a hand-built log with odd rows, and DuckDB statements over the sf0.01 tables."""

from __future__ import annotations

import datetime as dt

import pytest
from oracle import assert_same_rows, duck

from marketlens.operators import behavior as B
from marketlens.operators import training as TR
from marketlens.plans import behavior_jobs as bj
from marketlens.plans import training_jobs as tj

SCHEMA = "user_id bigint, item_id bigint, behavior_type int, user_geohash string, item_category bigint, time timestamp_ntz"


def _t(s: str) -> dt.datetime:
    return dt.datetime.strptime(s, "%Y-%m-%d %H")


@pytest.fixture(scope="module")
def log(spark):
    # A made-up behaviour log, including deliberately odd rows.
    rows = [
        (1, 10, 1, None, 100, _t("2014-11-18 09")),
        (1, 10, 1, None, 100, _t("2014-11-19 09")),
        (1, 10, 3, None, 100, _t("2014-11-19 10")),
        (1, 10, 1, None, 100, _t("2014-11-20 08")),
        (1, 10, 4, None, 100, _t("2014-11-20 09")),
        (2, 11, 2, "gh", 100, _t("2014-11-19 23")),
        (2, 20, 4, None, 200, _t("2014-11-28 23")),
        (2, 20, 1, None, 200, _t("2014-11-29 00")),
        (3, 40, 1, None, 400, _t("2014-11-19 12")),
        (3, 40, None, None, 400, _t("2014-11-19 13")),
        # odd rows: unknown code, null category, null time, an exact repeat
        (4, 50, 9, None, 100, _t("2014-11-21 00")),
        (4, 51, 2, None, None, _t("2014-11-21 00")),
        (5, 52, 4, None, 100, None),
        (2, 11, 2, "gh", 100, _t("2014-11-19 23")),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame(
        [(10, None, 100), (11, None, 100), (20, None, 200), (30, None, 300), (30, "x", 300)],
        "item_id bigint, item_geohash string, item_category bigint",
    )


def test_category_features_keeps_idle_categories_and_drops_uncatalogued(log, catalog):
    got = sorted(B.category_features(catalog, log).collect(), key=lambda r: (r[0], r[2] or -1))
    assert [tuple(r) for r in got] == [
        (100, 2, 1, 1, 1, 0, 2),
        (100, 2, 2, 0, 0, 2, 0),
        (100, 2, 4, 0, 0, 0, 0),
        (200, 1, 2, 1, 0, 0, 0),
        (300, 2, None, None, None, None, None),
    ]


def test_profiles_have_equal_totals_at_every_grain(log):
    prof = B.all_profiles(log).groupBy("grain").sum("is_buy", "is_car", "is_favor", "is_browse").collect()
    totals = {r[0]: tuple(r[1:]) for r in prof}
    assert set(totals) == {"user", "item", "category", "user_category"}
    assert len(set(totals.values())) == 1
    assert totals["user"] == (3, 1, 3, 5)


def test_user_profile_counts_unknown_codes_as_zero(log):
    got = {r.user_id: tuple(r[1:]) for r in B.user_profile(log).collect()}
    assert got[4] == (0, 0, 1, 0)
    assert got[3] == (0, 0, 0, 1)


def test_training_set_carries_both_labels(log):
    got = sorted(tuple(r) for r in TR.training_set(log).collect())
    assert got == sorted(
        [
            (1, 10, 0, 0, 0, 1, 0),
            (1, 10, 0, 0, 0, 1, 1),
            (1, 10, 0, 3, 0, 0, 0),
            (1, 10, 0, 3, 0, 0, 1),
            (2, 11, 0, 0, 2, 0, 0),
            (3, 40, 0, 0, 0, 0, 0),
            (3, 40, 0, 0, 0, 1, 0),
        ]
    )


def test_training_split_is_a_function_of_the_row(log):
    ts = TR.training_set(log)
    a = {tuple(r) for r in TR.training_split(ts).collect()}
    b = {tuple(r) for r in TR.training_split(ts.repartition(3)).collect()}
    assert a == b


def test_behavior_sets_are_sorted_and_null_free(log):
    got = {(r[0], r[1]): (r[2], r[3]) for r in B.behavior_sets(B.behavior_time_counts(log)).collect()}
    assert got[(1, 100)] == ([1, 3, 4], [1])
    assert got[(3, 400)] == ([1], [0, 1])
    assert got[(2, 100)] == ([2], [2])


ORACLE_JOBS = [
    ("category_features", bj.category_features_job, bj.CATEGORY_FEATURES_SQL),
    ("category_counts", bj.category_counts_job, bj.CATEGORY_COUNTS_SQL),
    ("period_behavior", bj.period_behavior_job, bj.PERIOD_BEHAVIOR_SQL),
    ("user_profile", bj.user_profile_job, bj.USER_PROFILE_SQL),
    ("item_profile", bj.item_profile_job, bj.ITEM_PROFILE_SQL),
    ("category_profile", bj.category_profile_job, bj.CATEGORY_PROFILE_SQL),
    ("user_category_profile", bj.user_category_profile_job, bj.USER_CATEGORY_PROFILE_SQL),
    ("behavior_distinct", bj.behavior_distinct_job, bj.BEHAVIOR_DISTINCT_SQL),
    ("behavior_time_counts", bj.behavior_time_counts_job, bj.BEHAVIOR_TIME_COUNTS_SQL),
    ("behavior_sets", bj.behavior_sets_job, bj.BEHAVIOR_SETS_SQL),
    ("favored_not_bought", bj.favored_not_bought_job, bj.FAVORED_NOT_BOUGHT_SQL),
    ("daily_category_behavior", bj.daily_category_behavior_job, bj.DAILY_CATEGORY_BEHAVIOR_SQL),
    ("uncatalogued_activity", bj.uncatalogued_activity_job, bj.UNCATALOGUED_ACTIVITY_SQL),
    ("group_cardinality", bj.group_cardinality_job, bj.GROUP_CARDINALITY_SQL),
    ("behavior_profiles", tj.behavior_profiles_job, tj.PROFILES_SQL),
    ("training_set", tj.training_set_job, tj.TRAINING_SET_SQL),
    ("positive_examples", tj.positive_examples_job, tj.POSITIVE_EXAMPLES_SQL),
    ("training_set_by_pair", tj.training_set_by_pair_job, tj.TRAINING_SET_BY_PAIR_SQL),
    ("training_split", tj.training_split_job, tj.TRAINING_SPLIT_SQL),
    ("purchase_model", tj.purchase_model_job, tj.PURCHASE_MODEL_SQL),
    ("behavior_ingest", tj.behavior_ingest_job, tj.INGEST_SQL),
    ("behavior_csv_roundtrip", tj.behavior_csv_roundtrip_job, tj.CSV_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("name,job,sql", ORACLE_JOBS, ids=[j[0] for j in ORACLE_JOBS])
def test_job_matches_duckdb(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


def test_jobs_handle_odd_tables(spark, data_root):
    """Nulls, repeats and repeated keys: results still equal their statements."""
    odd = f"{data_root}/odd"
    con = duck(odd)
    for _, job, sql in ORACLE_JOBS[:14]:
        assert_same_rows(job(spark, odd), con, sql)


def test_approx_users_within_error(spark, sf001):
    got = {r[0]: (r[1], r[2]) for r in bj.approx_category_users_job(spark, sf001).collect()}
    exact = {
        r[0]: (r[1], r[2])
        for r in duck(sf001)
        .execute("SELECT item_category, count(DISTINCT user_id), count(*) FROM behavior_log GROUP BY 1")
        .fetchall()
    }
    assert got.keys() == exact.keys()
    close = 0
    for k, (users, rows) in got.items():
        d, n = exact[k]
        assert rows == n
        assert abs(users - d) <= 0.15 * d + 1
        close += abs(users - d) <= 0.05 * d + 1
    assert close >= 0.95 * len(got)


def test_purchase_model_lists_only_misclassified_training_rows(spark, sf001):
    wrong = tj.purchase_model_job(spark, sf001).collect()
    training = {tuple(r) for r in duck(sf001).execute(tj.TRAINING_SET_SQL).fetchall()}
    for r in wrong:
        assert tuple(r[:7]) in training
        assert r.prediction != r.label


def test_purchase_pipeline_rejects_the_label_as_feature():
    from marketlens.operators.models import purchase_pipeline

    with pytest.raises(ValueError):
        purchase_pipeline(features=["is_buy", "label"])


def test_catalog_first_rows_returns_a_catalogue_row(spark, sf001):
    rows = tj.catalog_first_rows_job(spark, sf001).collect()
    assert len(rows) == 1
    catalogue = {tuple(r) for r in duck(sf001).execute("SELECT * FROM item_catalog").fetchall()}
    assert tuple(rows[0]) in catalogue


def test_training_split_share(spark, sf001):
    rows = tj.training_split_job(spark, sf001).collect()
    n = len(rows)
    share = sum(r.is_test for r in rows) / n
    se = (0.1 * 0.9 / n) ** 0.5
    assert abs(share - 0.1) <= 3 * se


def test_day_ranges_do_not_depend_on_the_session_time_zone(spark, sf001):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        con = duck(sf001)
        for _, job, sql in [ORACLE_JOBS[i] for i in (0, 2, 11, 15, 18, 20)]:
            assert_same_rows(job(spark, sf001), con, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_purchase_model_errors_are_the_held_out_positives(spark, sf001):
    training = {tuple(r) for r in duck(sf001).execute(tj.TRAINING_SET_SQL).fetchall()}
    split = tj.training_split_job(spark, sf001)
    held_out_positives = {tuple(r[:7]) for r in split.where("is_test AND label = 1").collect()}
    wrong = tj.purchase_model_job(spark, sf001).collect()
    assert {tuple(r[:7]) for r in wrong} == held_out_positives
    assert all(r.prediction == 0.0 for r in wrong) and held_out_positives <= training


def test_purchase_model_with_a_random_split(spark, sf001):
    from marketlens.plans.training_jobs import purchase_model

    training = TR.training_set(bj._events(spark, sf001))
    rows = {tuple(r) for r in training.collect()}
    for r in purchase_model(training, split="random").collect():
        assert tuple(r[:7]) in rows and r.prediction != r.label


def test_jobs_read_a_named_training_set(spark, log, sf0001, scratch):
    tj.write_training_set(log, f"{scratch}/set")
    spark.conf.set(tj.TRAINING_SET_CONF, f"{scratch}/set")
    try:
        got = tj.positive_examples_job(spark, sf0001).collect()
    finally:
        spark.conf.unset(tj.TRAINING_SET_CONF)
    assert sorted(got) == sorted(TR.positive_examples(TR.training_set(log)).collect())


def test_training_set_with_one_label_per_pair(log):
    got = sorted(tuple(r) for r in TR.training_set(log, max_label=True).collect())
    assert got == sorted(
        [
            (1, 10, 0, 0, 0, 1, 1),
            (1, 10, 0, 3, 0, 0, 1),
            (2, 11, 0, 0, 2, 0, 0),
            (3, 40, 0, 0, 0, 0, 0),
            (3, 40, 0, 0, 0, 1, 0),
        ]
    )


def test_code_mapping_is_a_parameter(log):
    from marketlens.functions.behavior import SWAPPED_CODES

    default = {r.user_id: tuple(r[1:]) for r in B.user_profile(log).collect()}
    swapped = {r.user_id: tuple(r[1:]) for r in B.user_profile(log, SWAPPED_CODES).collect()}
    assert default[2] == (1, 0, 2, 1) and swapped[2] == (1, 2, 0, 1)


@pytest.fixture(scope="module")
def plain_log(spark):
    # A made-up ten-row log: an idle category (300), an uncatalogued one (400), a null code, and a pair
    # with both labels on the label day.
    rows = [
        (1, 10, 1, None, 100, _t("2014-11-18 09")),
        (1, 10, 1, None, 100, _t("2014-11-19 09")),
        (1, 10, 3, None, 100, _t("2014-11-19 10")),
        (1, 10, 1, None, 100, _t("2014-11-20 08")),
        (1, 10, 4, None, 100, _t("2014-11-20 09")),
        (2, 11, 2, None, 100, _t("2014-11-19 23")),
        (2, 20, 4, None, 200, _t("2014-11-28 23")),
        (2, 20, 1, None, 200, _t("2014-11-29 00")),
        (3, 40, 1, None, 400, _t("2014-11-19 12")),
        (3, 40, None, None, 400, _t("2014-11-19 13")),
    ]
    items = spark.createDataFrame(
        [(10, None, 100), (11, None, 100), (20, None, 200), (30, None, 300)],
        "item_id bigint, item_geohash string, item_category bigint",
    )
    return spark.createDataFrame(rows, SCHEMA), items


def test_profile_fixture(plain_log):
    log, items = plain_log
    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    assert rows(B.user_profile(log)) == [(1, 1, 1, 0, 3), (2, 1, 0, 1, 1), (3, 0, 0, 0, 1)]
    assert rows(B.item_profile(log)) == [(10, 1, 1, 0, 3), (11, 0, 0, 1, 0), (20, 1, 0, 0, 1), (40, 0, 0, 0, 1)]
    assert rows(B.category_profile(log)) == [(100, 1, 1, 1, 3), (200, 1, 0, 0, 1), (400, 0, 0, 0, 1)]
    assert rows(B.user_category_profile(log)) == [
        (100, 1, 1, 1, 0, 3),
        (100, 2, 0, 0, 1, 0),
        (200, 2, 1, 0, 0, 1),
        (400, 3, 0, 0, 0, 1),
    ]
    features = sorted((tuple(r) for r in B.category_features(items, log).collect()), key=repr)
    assert features == sorted(
        [(100, 2, 1, 1, 1, 0, 2), (100, 2, 2, 0, 0, 1, 0), (200, 1, 2, 1, 0, 0, 0), (300, 1, None, None, None, None, None)],
        key=repr,
    )
