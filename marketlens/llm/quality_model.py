"""Score texts for quality by a factorisation machine.

Its inputs are hashed words, statistics of a text's structure and metadata.  Besides a weight, each input
has a short vector, and two inputs that occur together add the product of their vectors.  All pairs cost no
more than one pass over the inputs, as their sum is half of the squared sum less the sum of squares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import FMClassifier
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import documents, landed, seeded_order
from marketlens.llm.hashing import run_hashes, span_hashes, word_bounds
from marketlens.sources.tables import read_table

WORD_BUCKETS = 2_048
STATISTICS = 9
#: Texts are hashed in pieces of about so many bytes, so that memory stays a small multiple of a text's size.
PIECE = 2**22

_UPPER, _LOWER, _DIGIT = (np.isin(np.arange(256), list(some)) for some in (range(65, 91), range(97, 123), range(48, 58)))
_MARK = np.isin(np.arange(256), [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]) & ~np.isin(np.arange(256), [44, 46])


def _pieces(text: bytes) -> Iterator[bytes]:
    """The text cut behind blanks."""
    at = 0
    while at < len(text):
        end = min((p for blank in (b" ", b"\n") if (p := text.find(blank, at + PIECE)) >= 0), default=len(text) - 1) + 1
        yield text[at:end]
        at = end


def _repeated(values: np.ndarray) -> float:
    return 1 - len(np.unique(values)) / len(values) if len(values) else 0.0


def text_inputs(text: str | None, metadata: tuple[float, ...] = ()) -> np.ndarray:
    """All inputs of one whole text; a null text counts as an empty one.

    The statistics are shares, or numbers on a logarithmic scale: number of words, capitals, marks other
    than comma and full stop, digits, words equal to the one before, repeated words, repeated runs of three
    words, repeated lines, and length of words.  Metadata are on a logarithmic scale too.  Words are
    counted by bucket, and the counts scaled to length one.
    """
    raw = (text or "").encode()
    count, hashes, length = np.zeros(256), [], 0
    for piece in _pieces(raw):
        count += np.bincount(np.frombuffer(piece, np.uint8), minlength=256)
        starts, ends = word_bounds(piece)
        hashes.append(span_hashes(piece, starts, ends))
        length += int((ends - starts).sum())
    words = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    lines = raw.split(b"\n")
    letters = count[_UPPER | _LOWER].sum() + 1
    statistics = (
        np.log1p(len(words)) / 10,
        count[_UPPER].sum() / letters,
        4 * count[_MARK].sum() / max(1, len(raw)),
        count[_DIGIT].sum() / max(1, len(raw)),
        (words[1:] == words[:-1]).sum() / max(1, len(words)),
        _repeated(words),
        _repeated(run_hashes(words, 3)),
        1 - len(set(lines)) / len(lines),
        min(1.0, length / max(1, len(words)) / 20),
    )
    buckets = np.bincount((words % np.uint64(WORD_BUCKETS)).astype(np.int64), minlength=WORD_BUCKETS)
    known = [np.log1p(max(0.0, x)) / 10 if np.isfinite(x) else 0.0 for x in metadata]
    return np.concatenate([statistics, known, buckets / max(1.0, np.linalg.norm(buckets))])


def machine_score(x: np.ndarray, bias: float, weights: np.ndarray, factors: np.ndarray) -> float:
    """The machine's score from 0 to 1 for inputs ``x``; ``factors`` has a row for each input."""
    used = np.flatnonzero(x)
    some = factors[used] * x[used, None]
    pairs = ((some.sum(0) ** 2) - (some**2).sum(0)).sum() / 2
    return float(1 / (1 + np.exp(-np.clip(bias + weights[used] @ x[used] + pairs, -500, 500))))


def _metadata(columns: tuple[str, ...]) -> Column:
    """The metadata of a row as one array; nulls are 0."""
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in columns]).cast("array<double>")


def fit_machine(texts: DataFrame, metadata: int, factors: int = 8, steps: int = 100) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, weights and factors learned from ``text``, ``known`` (``metadata`` numbers) and ``quality`` (0 or 1).

    An empty text labelled 0 and a plain one labelled 1 are added, so that there is always one of each.
    """
    size = STATISTICS + metadata + WORD_BUCKETS

    @F.udf(VectorUDT())
    def inputs(text: str | None, known: list[float]) -> Vectors:
        x = text_inputs(text, tuple(known))
        used = np.flatnonzero(x)
        return Vectors.sparse(size, used, x[used])

    some = texts.select("text", "known", F.col("quality").cast("double").alias("label"))
    added = [("", [0.0] * metadata, 0.0), ("A plain sentence of some words.", [0.0] * metadata, 1.0)]
    rows = some.union(texts.sparkSession.createDataFrame(added, some.schema))
    rows = landed(rows.select("label", inputs("text", "known").alias("features")), "quality_inputs")
    fit = FMClassifier(factorSize=factors, maxIter=steps, stepSize=0.03, regParam=1e-4, seed=1).fit(rows)
    return fit.intercept, fit.linear.toArray(), fit.factors.toArray()


def quality_scores(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = (), most_labels: int = 20_000) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for better texts) for every row of ``docs``.

    The machine learns from ``labels`` (``doc_id``, ``quality``).  Labels other than 0 and 1 count for
    nothing, and of contradictory ones the lower counts.  About ``most_labels`` of them at most, drawn by a
    hash, are learned from, so the model's cost does not grow with the data.  Only the text and the
    numeric columns named in ``metadata`` decide a score.  Null texts score as empty ones, null metadata as 0.
    """
    known = labels.where("quality in (0, 1)").groupBy(F.col("doc_id").alias("_id")).agg(F.min("quality").alias("_quality"))
    known = landed(known, "quality_labels")
    share = min(1.0, most_labels / max(1, known.count()))
    sample = F.broadcast(known.where(seeded_order("_id", seed=7) < int(share * 2**40)))
    texts = docs.select("doc_id", "text", _metadata(metadata).alias("known"))
    machine = fit_machine(texts.join(sample, F.col("doc_id") == F.col("_id")).withColumnRenamed("_quality", "quality"), len(metadata))

    @F.pandas_udf("double")
    def score(texts: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series([machine_score(text_inputs(t, tuple(k)), *machine) for t, k in zip(texts, known, strict=True)], dtype=float)

    return texts.select("doc_id", score("text", "known").alias("score"))


def text_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; a fifth of the documents is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scores = quality_scores(documents(spark, tables_dir).select("doc_id", "text", "n_chars"), labels, ("n_chars",))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
