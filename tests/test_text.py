"""Word splits, JSON records, tokens, hashed features, TF-IDF and the review classifier."""

from __future__ import annotations

import math
import re

import pytest
from oracle import duck
from marketlens.functions.text import split_basket, split_words
from marketlens.operators import text as X


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86 32-bit (signed result), written out in Python to check bucket numbers."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = seed & mask
    n = len(data)
    for i in range(n // 4):
        k = int.from_bytes(data[4 * i : 4 * i + 4], "little")
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    tail = data[4 * (n // 4) :]
    k = 0
    for j in range(len(tail) - 1, -1, -1):
        k ^= tail[j] << (8 * j)
    if tail:
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def java_tokens(text: str) -> list[str]:
    """Lower case, split at each ASCII whitespace character, trailing empty tokens dropped."""
    if text == "":
        return [""]
    toks = re.split(r"[ \t\n\x0b\f\r]", text.lower())
    while toks and toks[-1] == "":
        toks.pop()
    return toks


@pytest.mark.parametrize(
    "line,tokens",
    [("a  b", ["a", "", "b"]), (" a", ["", "a"]), ("a b  ", ["a", "b"]), ("", [""]), ("  ", []), ("a\tb", ["a\tb"])],
)
def test_split_words_follows_line_split_rules(spark, line, tokens):
    got = spark.createDataFrame([(line,)], "v string").select(split_words("v")).first()[0]
    assert got == tokens


def test_split_basket_keeps_case_and_drops_repeats(spark):
    got = spark.createDataFrame([("P1 p1 P1  P2 ",)], "v string").select(split_basket("v")).first()[0]
    assert got == ["P1", "p1", "", "P2"]


# Made-up lines for the test, several of them deliberately malformed.
JSON_LINES = [
    (1, '{"id":"1","word":"aa"}'),
    (2, '{"id":2,"word":7}'),
    (3, '{"id":"3"}'),
    (4, "bad"),
    (5, ""),
    (6, '[{"word":"x"},{"word":"y"}]'),
    (7, '{"id":"7","word":"tr'),
    (8, '  {"word":"p "}  '),
    (9, '{"word":"\\u00e9","x":1}'),
    (10, '[{"word":"z"},null]'),
    (11, '[{"word":"z"},1]'),
    (12, "[]"),
]


def _reviews(sf001):
    return [r for r in duck(sf001).execute("SELECT review_id, text FROM item_reviews").fetchall() if r[1] is not None]


def test_tfidf_on_sample_sentences(spark):
    docs = spark.createDataFrame(
        [
            (0, "Hi I heard about Spark"),
            (1, "I wish Java could use case classes"),
            (2, "Logistic regression models are neat"),
        ],
        "review_id long, text string",
    )
    got = {(r[0], r[1]): round(r[2], 4) for r in X.hashed_tfidf(docs, 20).collect()}
    assert {b: w for (d, b), w in got.items() if d == 0} == {6: 0.2877, 8: 0.6931, 13: 0.2877, 16: 0.5754}
    assert {b: w for (d, b), w in got.items() if d == 1} == {
        0: 0.6931, 2: 0.6931, 7: 1.3863, 13: 0.2877, 15: 0.6931, 16: 0.2877,
    }
    assert {b: w for (d, b), w in got.items() if d == 2} == {3: 0.6931, 4: 0.6931, 6: 0.2877, 11: 0.6931, 19: 0.6931}
