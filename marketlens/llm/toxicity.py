"""Score texts for toxicity by abusive terms and the words around them.

A lexicon of terms and stems is learned from labelled documents and added to a short general one.  Each
hit, misspelled ones included, is judged by a window of words around it: quotation marks and words of
reporting speak for a quotation, all else for abuse.  A logistic model turns a text's hits into a score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import BLANKS, documents, landed, seeded_order
from marketlens.llm.lexicon import PLAIN, Lexicon
from marketlens.sources.tables import read_table

#: Insults that count as abuse even where no labels are at hand.
GENERAL_TERMS = (
    "asshole", "bastard", "bitch", "cretin", "dumbass", "idiot", "imbecile", "loser", "moron", "pathetic", "retard",
    "scum", "scumbag", "stupid", "worthless",
)
REPORTING = frozenset(
    "said says called calls wrote quote quoted word words term insult sagte schrieb nannte wort zitat dit écrit mot "
    "citation dijo escribió palabra cita".split()
)
QUOTES = "\"'«»“”„‘’"
WINDOW = 6
FEATURES = ("abuse_terms", "abuse_hits", "misspelled_hits", "quoted_hits", "hit_share")


def _terms(word: Column) -> Column:
    """A word, if it is long enough, and its stems of four to six letters."""
    stems = F.transform(F.sequence(F.lit(4), F.lit(6)), lambda n: F.when(F.length(word) > n, F.concat(F.substring(word, F.lit(1), n), F.lit("*"))))
    return F.array_compact(F.concat(F.array(F.when(F.length(word) > 3, word)), stems))


def learned_terms(texts: DataFrame, least: int = 4, ratio: float = 30.0) -> list[str]:
    """Words, and stems of four to six letters, that mark toxic texts.

    ``texts`` holds ``text`` and ``toxic`` (0 or 1).  A term must be in ``least`` different toxic texts, behind as many
    different words, and ``ratio`` times as common there as in the others.  Near copies of a text repeat all its
    rare words, but behind the same words each, so they teach nothing.  As the bar is a number and no share, terms of
    languages with few texts are learned too.
    """
    words = F.filter(F.split(F.lower("text"), rf"[\p{{P}}\p{{S}}\p{{N}}{BLANKS[1:-2]}]+"), lambda w: w != "")
    total = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    placed = texts.where("toxic = 1").select(F.xxhash64("text").alias("of"), words.alias("words"))
    placed = placed.select("of", "words", F.concat(F.array(F.lit("")), "words").alias("before"))
    placed = placed.select("of", F.explode(F.arrays_zip("words", "before")).alias("w")).where("w.words is not null")
    toxic = placed.select("of", "w.before", F.explode(_terms(F.col("w.words"))).alias("term")).groupBy("term")
    toxic = toxic.agg(F.least(F.count_distinct("of"), F.count_distinct("before")).alias("n")).where(F.col("n") >= least)
    other = texts.where("toxic = 0").select(F.explode(F.array_distinct(F.flatten(F.transform(F.array_distinct(words), _terms)))).alias("term"))
    other = other.join(F.broadcast(toxic), "term").groupBy("term").agg(F.count("*").alias("others"))
    rate = (F.col("n") / (total.get(1, 0) + 1)) / ((F.coalesce("others", F.lit(0)) + 0.5) / (total.get(0, 0) + 1))
    found = {r.term: r.n for r in toxic.join(other, "term", "left").where(rate >= ratio).collect()}
    return sorted(distinct_terms(found))


def distinct_terms(found: dict[str, int]) -> set[str]:
    """Of a stem and the longer terms that begin with it, keep the one that says more.

    ``found`` has the number of texts for each term.  A longer term replaces the stem if it is in most of
    the stem's texts, and is dropped otherwise.
    """

    def shorter(term: str) -> list[str]:
        whole = term.rstrip("*")
        return [s for n in range(4, len(whole) + (term == whole)) if (s := whole[:n] + "*") in found]

    replaced = {s for term in found for s in shorter(term) if found[term] >= 0.8 * found[s]}
    left = found.keys() - replaced
    return {term for term in left if not any(s in left for s in shorter(term))}


def term_features(text: Column, terms: Sequence[str]) -> Column:
    """Struct of ``FEATURES`` of each whole text; null texts have no hits."""

    @F.pandas_udf(", ".join(f"{name} double" for name in FEATURES))
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        lexicon = Lexicon(terms)

        def quoted(words: list[str], at: int) -> bool:
            before, after = words[max(0, at - WINDOW) : at + 1], words[at : at + WINDOW + 1]
            if any(w.strip(".,:;").lower() in REPORTING for w in before + after):
                return True
            return any(w[0] in QUOTES for w in before) and any(w.rstrip(".,;:!?")[-1:] in QUOTES for w in after if w.rstrip(".,;:!?"))

        def features(text: str | None) -> tuple[float, ...]:
            words = (text or "").split()
            hits = [(at, hit) for at, hit in enumerate(map(lexicon.__getitem__, words)) if hit]
            abuse = [hit for at, hit in hits if not quoted(words, at)]
            plain = [term for kind, term in abuse if kind == PLAIN]
            return len(set(plain)), len(plain), len(abuse) - len(plain), len(hits) - len(abuse), 100 * len(abuse) / (len(words) + 50)

        for texts in batches:
            yield pd.DataFrame([features(t) for t in texts], columns=FEATURES, dtype=float)

    return find(text)


def toxicity_scores(docs: DataFrame, labels: DataFrame, most_labels: int = 40_000) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row of ``docs``, learned from ``labels``.

    ``labels`` holds ``doc_id`` and ``toxic``; null labels count for nothing.  At most about
    ``most_labels`` of them, drawn by a hash, are learned from, so the model's cost does not grow with
    the data.  Two made-up examples, a text with several terms and one with none, keep the model sound
    where labels are few.  Only the text decides a score.  Null and empty texts score as texts without
    hits.
    """
    known = labels.where("toxic in (0, 1)").select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int")).dropDuplicates(["_id"])
    share = min(1.0, most_labels / max(1, known.count()))
    sample = F.broadcast(known.where(seeded_order("_id", seed=5) < int(share * 2**40)))
    texts = docs.join(sample, F.col("doc_id") == F.col("_id")).select("text", "toxic").dropDuplicates()
    terms = sorted({*GENERAL_TERMS, *learned_terms(texts)})
    found = docs.select("doc_id", term_features(F.col("text"), terms).alias("f")).select("doc_id", "f.*")
    found = landed(found, "toxicity").withColumns({name: F.log1p(name) for name in FEATURES})
    known_rows = found.join(sample, F.col("doc_id") == F.col("_id")).select(*FEATURES, "toxic")
    made_up = docs.sparkSession.sql("SELECT * FROM VALUES (1D, 1D, 0D, 0D, 1D, 1), (0D, 0D, 0D, 0D, 0D, 0)").toDF(*FEATURES, "toxic")
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="x").transform(known_rows.union(made_up))
    model = LogisticRegression(featuresCol="x", labelCol="toxic", regParam=1e-3).fit(rows)
    total = sum((F.col(name) * float(w) for name, w in zip(FEATURES, model.coefficients, strict=True)), F.lit(float(model.intercept)))
    return found.select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document; a third of the documents is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scores = toxicity_scores(documents(spark, tables_dir).select("doc_id", "text"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
