"""Which terms are learned from labelled texts."""

from __future__ import annotations

import random

from marketlens.llm import toxicity


def test_terms_of_small_languages_are_learned_and_those_of_near_copies_not(spark):
    rng = random.Random(6)

    def text(*terms: str) -> str:  # random words, made up for the test
        words = ["".join(rng.choice("abcdefghij") for _ in range(8)) for _ in range(30)]
        for term in terms:
            words.insert(rng.randrange(31), term)
        return " ".join(words)

    rows = [(text("grumblix"), 1) for _ in range(300)] + [(text("zorbaldo"), 1) for _ in range(12)]
    rows += [(text("klattert"), n % 2) for n in range(20)] + [(text(), 0) for _ in range(600)]
    copied = text("grumblix")
    rows += [(f"{copied} {n}th copy{n}", 1) for n in range(40)]
    terms = toxicity.learned_terms(spark.createDataFrame(rows, "text string, toxic int"))
    assert len(terms) == 2 and {t[:4] for t in terms} == {"grum", "zorb"}
    assert toxicity.learned_terms(spark.createDataFrame([], "text string, toxic int")) == []
