"""Item sets, rules, basket completion and correlation matrices."""

from __future__ import annotations

import pytest
from oracle import assert_same_rows, duck
from pyspark.ml.linalg import Vectors

from marketlens.operators import mining as MN
from marketlens.operators import stats as ST
from marketlens.plans import mining_jobs as mj


@pytest.fixture(scope="module")
def sample_model(spark):
    lines = spark.createDataFrame([(0, "1 2 5"), (1, "1 2 3 5"), (2, "1 2")], "basket_id long, line string")
    baskets = MN.baskets_from_lines(lines)
    return baskets, MN.fit_fpgrowth(baskets, 0.5, 0.6)


def test_sample_itemsets(sample_model):
    _, model = sample_model
    got = {tuple(r.items): r.freq for r in MN.frequent_itemsets(model).collect()}
    assert got == {("1",): 3, ("2",): 3, ("1", "2"): 3, ("5",): 2, ("1", "5"): 2, ("2", "5"): 2, ("1", "2", "5"): 2}


def test_sample_rules_and_predictions(sample_model):
    baskets, model = sample_model
    rules = {(tuple(r.antecedent), tuple(r.consequent)): round(r.confidence, 4) for r in MN.association_rules(model).collect()}
    assert len(rules) == 9
    assert rules[(("1", "2"), ("5",))] == round(2 / 3, 4)
    assert rules[(("1", "5"), ("2",))] == 1.0
    preds = {r.basket_id: r.prediction for r in MN.basket_predict(model, baskets).collect()}
    assert preds == {0: [], 1: [], 2: ["5"]}


def test_rules_from_supplied_itemsets_keep_the_inclusive_threshold(spark):
    sets = spark.createDataFrame([(["a"], 15), (["b"], 35), (["a", "b"], 12)], "items array<string>, freq bigint")
    got = [(r.antecedent, r.consequent, r.confidence) for r in MN.rules_from_itemsets(sets, 0.8).collect()]
    assert got == [(["a"], ["b"], 0.8)]


def test_rules_from_itemsets_equal_mined_rules_above_threshold(sample_model):
    _, model = sample_model
    mined = {
        (tuple(r.antecedent), tuple(r.consequent)): r.confidence
        for r in MN.association_rules(model).collect()
        if r.confidence >= 0.8
    }
    derived = {
        (tuple(r.antecedent), tuple(r.consequent)): r.confidence
        for r in MN.rules_from_itemsets(MN.frequent_itemsets(model), 0.8).collect()
    }
    assert mined == derived


def test_sample_correlations(spark):
    rows = [
        Vectors.sparse(4, [(0, 1.0), (3, -2.0)]).toArray().tolist(),
        [4.0, 5.0, 0.0, 3.0],
        [6.0, 7.0, 0.0, 8.0],
        Vectors.sparse(4, [(0, 9.0), (3, 1.0)]).toArray().tolist(),
    ]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "vec_id long, features array<double>")
    p = {(r.i, r.j): r.value for r in ST.pearson_matrix(df, "features").collect()}
    s = {(r.i, r.j): r.value for r in ST.spearman_matrix(df, "features").collect()}
    assert round(p[(0, 1)], 6) == 0.055641 and round(p[(1, 3)], 6) == 0.913596
    assert round(s[(0, 1)], 6) == 0.105409 and round(s[(1, 3)], 6) == 0.948683
    assert p[(2, 0)] is None and s[(0, 2)] is None
    assert p[(2, 2)] == 1.0 and s[(2, 2)] == 1.0
    assert all(p[(i, j)] == p[(j, i)] for i in range(4) for j in range(4))


MINING_JOBS = [
    ("frequent_itemsets", mj.frequent_itemsets_job, mj.FREQUENT_ITEMSETS_SQL),
    ("association_rules", mj.association_rules_job, mj.ASSOCIATION_RULES_SQL),
    ("basket_predict", mj.basket_predict_job, mj.BASKET_PREDICT_SQL),
    ("rules_from_itemsets", mj.rules_from_itemsets_job, mj.RULES_FROM_ITEMSETS_SQL),
    ("pearson_matrix", mj.pearson_matrix_job, mj.PEARSON_MATRIX_SQL),
    ("spearman_matrix", mj.spearman_matrix_job, mj.SPEARMAN_MATRIX_SQL),
    ("profile_correlation", mj.profile_correlation_job, mj.PROFILE_CORRELATION_SQL),
]


@pytest.mark.parametrize("name,job,sql", MINING_JOBS, ids=[j[0] for j in MINING_JOBS])
def test_mining_job_matches_duckdb(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


def test_mining_on_odd_baskets(spark, data_root):
    odd = f"{data_root}/odd"
    con = duck(odd)
    for _, job, sql in MINING_JOBS[:4]:
        assert_same_rows(job(spark, odd), con, sql)


def test_spearman_with_ties_a_constant_and_missing_arrays(spark):
    # Ranks of the first component: 1.5, 1.5, 3, 4; of the second: 4, 2.5, 2.5, 1; the third is constant.
    rows = [([1.0, 9.0, 0.0],), ([1.0, 5.0, 0.0],), ([2.0, 5.0, 0.0],), ([7.0, 1.0, 0.0],), (None,), ([3.0, None, 0.0],)]
    df = spark.createDataFrame(rows, "features array<double>").repartition(5)
    got = {(r.i, r.j): r.value for r in ST.spearman_matrix(df, "features", 3).collect()}
    assert len(got) == 9 and [got[k, k] for k in range(3)] == [1.0, 1.0, 1.0]
    assert got[0, 1] == got[1, 0] == pytest.approx(-3.75 / 4.5)
    assert got[0, 2] is None and got[2, 1] is None


def test_rules_stay_distributed_under_their_rarest_item(spark, sample_model):
    baskets, model = sample_model
    index = MN.rule_index(MN.association_rules(model), MN.frequent_itemsets(model))
    assert {(tuple(r.antecedent), r.item) for r in index.collect()} >= {(("1", "5"), "5"), (("2", "5"), "5"), (("1", "2"), "1")}
    assert index.count() == MN.association_rules(model).count()
    odd = spark.createDataFrame([(1, ["5"]), (2, []), (3, ["x", "5", "1"])], "basket_id long, items array<string>")
    got = {r.basket_id: (r["items"], r.prediction) for r in MN.suggest_items(index, odd).collect()}
    assert got == {1: (["5"], ["1", "2"]), 2: ([], []), 3: (["1", "5", "x"], ["2"])}
