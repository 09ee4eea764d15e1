"""The factorisation machine for text quality: inputs, the sum over pairs, odd rows and held-out accuracy."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from marketlens.llm import quality_model as qm
from marketlens.sources.tables import read_table


def test_score_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(1)
    x = rng.normal(size=12) * (rng.random(12) < 0.7)
    weights, factors = rng.normal(size=12), rng.normal(size=(12, 3))
    pairs = sum(x[i] * x[j] * (factors[i] @ factors[j]) for i, j in itertools.combinations(range(12), 2))
    assert math.isclose(qm.machine_score(x, 0.3, weights, factors), 1 / (1 + math.exp(-(0.3 + weights @ x + pairs))))


def test_long_texts_are_read_to_their_end_in_pieces(monkeypatch):
    text = "Some words, 12 of them!\nSome words, 12 of them!\n" * 50 + "é" * 300 + " end"
    whole = qm.text_inputs(text, (5.0, float("nan")))
    monkeypatch.setattr(qm, "PIECE", 7)
    assert np.allclose(qm.text_inputs(text, (5.0, float("nan"))), whole)
    assert not np.allclose(qm.text_inputs(text + " END!", (5.0, 0.0)), whole)
    assert not qm.text_inputs(None).any() and not qm.text_inputs("").any()


@pytest.mark.parametrize("labelled", [True, False])
def test_odd_rows_have_scores(spark, labelled):
    """Null and empty texts, repeated rows, null ids and contradictory labels; columns clash with names used inside."""
    rows = [(i % 9 or None, t, "x", 1) for i, t in enumerate([None, "", " \n", "one", "plain words in a row " * 30, "A!! B!! C!! " * 50] * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id string, quality int")
    labels = spark.createDataFrame([(4, 1), (4, 0), (5, 0), (1, None), (None, 1), (7, 5)] if labelled else [], "doc_id long, quality int")
    scores = qm.quality_scores(docs, labels).collect()
    assert sorted(r.doc_id or 0 for r in scores) == sorted(r[0] or 0 for r in rows)
    assert all(0 <= r.score <= 1 for r in scores)
    assert qm.quality_scores(docs.where("false"), labels).count() == 0


def test_held_out_accuracy(spark, sf001):
    found = qm.text_quality_job(spark, sf001).join(read_table(spark, sf001, "labels"), "doc_id").where("held_out and quality is not null").collect()
    assert len(found) > 50
    good, bad = ([r for r in found if r.quality == q] for q in (1, 0))
    assert sum(r.predicted for r in good) >= 0.97 * len(good)
    assert sum(r.predicted for r in bad) <= 0.1 * len(bad)
