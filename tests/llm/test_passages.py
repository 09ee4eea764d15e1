"""Shared passages against a plain search for common runs of words, and what is left after cutting."""

from __future__ import annotations

import random

import pytest

from marketlens.llm import passages

SCHEMA = "doc_id long, text string"


def some_words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Forty passages of 25 to 120 words, each in two or three documents, and 25 words of each in an earlier one."""
    rng = random.Random(4)
    known = [some_words(rng, rng.choice([25, 32, 60, 80, 120])) for _ in range(40)]
    found = {i: some_words(rng, 30) + p[5:30] + some_words(rng, 30) for i, p in enumerate(known)}
    for i, p in enumerate(known):
        for copy in range(rng.choice([2, 3])):
            found[100 + 10 * i + copy] = some_words(rng, rng.randint(0, 90)) + p + some_words(rng, rng.randint(0, 90))
    return known, found


def longest_common_run(a: list[str], b: list[str]) -> int:
    best, before = 0, [0] * (len(b) + 1)
    for word in a:
        now = [0] + [before[k] + 1 if word == other else 0 for k, other in enumerate(b)]
        best, before = max(best, *now), now
    return best


def test_documents_with_a_common_run_are_found(spark, texts):
    _, docs = texts
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in docs.items()], SCHEMA)
    found = {r.doc_id for r in passages.shared_passages(rows).collect()}
    longest = {i: max(longest_common_run(t, other) for j, other in docs.items() if j != i and j // 10 == i // 10 or j + 100 == i) for i, t in docs.items() if i >= 100}
    assert {i for i, n in longest.items() if n >= 58} <= found
    assert not {i for i in docs if longest.get(i, 0) < passages.SHARED_WORDS} & found


def test_each_passage_stays_whole_in_one_document(spark, texts):
    known, docs = texts
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in docs.items()], SCHEMA)
    left = {r.doc_id: r.text for r in passages.without_shared_passages(rows).collect()}
    assert left.keys() == docs.keys() and all(left[i] == " ".join(docs[i]) for i in docs if i < 100)
    for p in known:
        assert sum(" ".join(p) in t for t in left.values()) == (1 if len(p) >= 60 else sum(" ".join(p) in " ".join(t) for t in docs.values()))
        if len(p) >= 60:
            assert sum(" ".join(p[20:-20]) in t for t in left.values()) == 1
