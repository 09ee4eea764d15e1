"""Find passages that several documents share, and cut all copies but one.

Texts are cut into chunks at places that their own content defines: a gear rolling hash over the last 16
bytes decides at each word's end.  So an insertion moves the cuts near it only, and the chunks of a copied
passage are the same wherever it stands.  A chunk's digest covers the words from its start on, as many as a
passage must have, so that short phrases never match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketlens.llm.common import documents, landed
from marketlens.llm.hashing import run_hashes, word_bounds, word_hashes

CHUNK_WORDS = 5  # on average
#: Words that a digest covers.  A passage of 50 words holds a chunk's start early enough in 95 of 100 cases, one of
#: 60 words nearly always, and one of up to 36 words almost never.
SHARED_WORDS = 34

CUTS = ("step", "size", "words")

_BLANK_AS_SPACE = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")
_GEAR = np.random.default_rng(11).integers(0, 2**32, 256, np.uint32)


def chunk_starts(text: bytes, ends: np.ndarray) -> np.ndarray:
    """The numbers of the words that begin a chunk; ``ends`` has the byte after each word."""
    gear = _GEAR[np.frombuffer(text.translate(_BLANK_AS_SPACE), np.uint8)]
    for step in (1, 2, 4, 8):  # after these, each place has the sum of 16 bytes, each shifted by its age
        older = gear[:-step] << np.uint32(step)
        gear = np.concatenate([gear[:step], gear[step:] + older])
    return np.append(0, np.flatnonzero(gear[ends[:-1] - 1] < 2**32 // CHUNK_WORDS) + 1)


def digests(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each chunk with enough words from its start on: their digest, start and end in bytes, and the first
    word's number.  Blanks between words make no difference to a digest."""
    starts, ends = word_bounds(text)
    if len(starts) < SHARED_WORDS:
        return (np.zeros(0, np.int64),) * 4
    first = chunk_starts(text, ends)
    first = first[first <= len(starts) - SHARED_WORDS]
    return run_hashes(word_hashes(text), SHARED_WORDS)[first].view(np.int64), starts[first], ends[first + SHARED_WORDS - 1], first


def shared_chunks(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``version``, ``marks`` and ``CUTS`` for documents with a digest that another document has too.

    Each different text of a ``doc_id`` has a row of its own; ``version`` is the text's hash.  A mark is the
    number of a shared chunk in the document and the ``doc_id`` that keeps its words: of all documents with that
    digest the one with the most shared chunks around it, the smallest id if several have as many.  So a
    document that holds a passage whole goes before one with a part of it.  ``CUTS`` give for each chunk the
    bytes since the last chunk's start, the bytes that its digest covers, and the words since the last chunk's
    start; such small numbers take little room.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [digests(t.as_py()) for t in batch["text"].cast(pa.binary())]
            ends = pa.array(np.cumsum([0] + [len(f[0]) for f in found]), pa.int32())
            columns = [[np.diff(s, prepend=0) for _, s, _, _ in found], [e - s for _, s, e, _ in found], [np.diff(w, prepend=0) for *_, w in found]]
            cuts = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x).astype(np.int32))) for x in columns]
            keys = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([f[0] for f in found])))
            yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], batch["version"], keys, *cuts], ["row", "doc_id", "version", "keys", *CUTS])

    texts = docs.where("text is not null").select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text"
    )
    kind = "row long, doc_id long, version long, keys array<long>, " + ", ".join(f"{c} array<int>" for c in CUTS)
    found = landed(texts.mapInArrow(digest, kind), "chunks")
    places = found.select("row", F.posexplode("keys").alias("place", "key"))
    documents_of = found.select("doc_id", F.explode("keys").alias("key")).groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    repeated = documents_of.where("low < high").select("key")
    in_order = W.partitionBy("row").orderBy("place")
    apart = F.coalesce(F.col("place") - F.lag("place").over(in_order) > SHARED_WORDS // CHUNK_WORDS, F.lit(False))
    runs = places.join(repeated, "key").withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(in_order))
    runs = runs.withColumn("length", F.count("*").over(W.partitionBy("row", "run"))).join(found.select("row", "doc_id"), "row")
    runs = landed(runs.select("row", "doc_id", "place", "key", "length"), "shared_chunks")
    best = F.max(F.struct("length", (-F.col("doc_id")).alias("minus_id"))).alias("best")
    keepers = runs.groupBy("key").agg(best)
    marks = (
        runs.select("row", "place", "key")
        .join(keepers.select("key", (-F.col("best.minus_id")).alias("owner")), "key")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("place", "owner"))).alias("marks"))
    )
    return marks.join(found.select("row", "doc_id", "version", *CUTS), "row").drop("row").dropDuplicates(["doc_id", "version"])


def passages(step: np.ndarray, size: np.ndarray, words: np.ndarray, marks: list) -> list[tuple[int, int, int, int]]:
    """Start and end in bytes, number of words and owner of the shared passages of one text.

    Marked chunks with one owner are one passage if their digests' words touch.
    """
    starts, words = np.cumsum(step, dtype=np.int64), np.cumsum(words, dtype=np.int64)
    place, owner = (np.array([m[k] for m in marks], np.int64) for k in ("place", "owner"))
    new = (words[place[1:]] > words[place[:-1]] + SHARED_WORDS) | (owner[1:] != owner[:-1])
    first = np.append(0, np.flatnonzero(new) + 1)
    return [
        (int(starts[a]), int(starts[b] + size[b]), int(words[b] - words[a] + SHARED_WORDS), int(who))
        for a, b, who in zip(place[first], place[np.append(first[1:], len(place)) - 1], owner[first], strict=True)
    ]


def shared_passages(docs: DataFrame) -> DataFrame:
    """One row for each passage of a document that another document has too.

    ``start`` and ``length`` are in bytes of the UTF-8 text.  A document that holds a passage whole keeps it
    (``removed`` is false there), the one with the smallest ``doc_id`` if several do, and the others name it as
    ``kept_in``.  Repeats within one document are none; rows that share a ``doc_id`` count as one document, and
    each of its different texts is listed once.  Null and empty texts have no passages, nor have documents
    without an id.  Passages can lose a few words at either end, up to the next chunk's start.
    """

    def spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [(r.doc_id, a, b - a, n, owner, owner != r.doc_id) for r in rows.itertuples() for a, b, n, owner in passages(r.step, r.size, r.words, r.marks)]
            yield pd.DataFrame(found, columns=["doc_id", "start", "length", "n_words", "kept_in", "removed"])

    return shared_chunks(docs).mapInPandas(spans, "doc_id long, start long, length long, n_words long, kept_in long, removed boolean")


def without_shared_passages(docs: DataFrame) -> DataFrame:
    """All documents, with passages that another document keeps cut from their ``text``.

    Documents without an id stay as they are.
    """

    @F.pandas_udf("string")
    def rest(doc_id: pd.Series, text: pd.Series, marks: pd.Series, step: pd.Series, size: pd.Series, words: pd.Series) -> pd.Series:
        def cut(doc: int, text: str | None, marks: list | None, *cuts: np.ndarray) -> str | None:
            if text is None or marks is None:
                return text
            raw, at, kept = text.encode(), 0, []
            for start, end, _, owner in passages(*cuts, marks):
                if owner != doc and end > at:
                    kept.append(raw[at : max(at, start)])
                    at = end
            return b"".join([*kept, raw[at:]]).decode()

        return pd.Series([cut(*row) for row in zip(doc_id, text, marks, step, size, words, strict=True)], dtype=object)

    # Renamed, as the documents may have columns of the same names.
    found = shared_chunks(docs)
    found = found.toDF(*[f"_{c}" for c in found.columns])
    joined = docs.join(found, (F.col("doc_id") == F.col("_doc_id")) & (F.xxhash64("text") == F.col("_version")), "left")
    return joined.withColumn("text", rest("doc_id", "text", "_marks", *[f"_{c}" for c in CUTS])).select(*docs.columns)


def shared_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage that several documents share, where it stands and which document keeps it."""
    return shared_passages(documents(spark, tables_dir).select("doc_id", "text"))
