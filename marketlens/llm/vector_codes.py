"""Compress vectors to a few bytes: each part of a vector becomes the number of the nearest codebook entry.

Components are whole numbers, and few different ones occur in each dimension.  So the squared differences
of a dimension's distinct values to all entries are tabulated once for many vectors, and the distances of
their parts are gathered from these tables and added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import landed
from marketlens.llm.whole_numbers import TOTALS, add_totals, as_matrix, first_vectors, totals_batch, whole_vectors
from marketlens.sources.tables import read_table

#: Vectors that share their tables; their distances to all entries fit into a core's cache.
TOGETHER = 2_048


def nearest_entries(vectors: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part of each vector, and its squared distance; ties go to the lower number.

    ``books`` has the axes part, entry and position within the part.
    """
    parts, entries, width = books.shape
    codes, errors = np.empty((len(vectors), parts), np.int64), np.empty((len(vectors), parts), np.int64)
    for part in range(parts):
        distance = np.zeros((len(vectors), entries), np.int64)
        for k in range(width):
            values, place = np.unique(vectors[:, part * width + k], return_inverse=True)
            distance += ((values[:, None] - books[part, :, k]) ** 2)[place]
        codes[:, part] = distance.argmin(1)
        errors[:, part] = distance.min(1)
    return codes, errors


def fit_codebooks(rows: DataFrame, parts: int, entries: int, rounds: int) -> np.ndarray | None:
    """Codebooks for the ``vector`` column of ``rows``; None if there are no rows.

    They start as the parts of the vectors with the smallest ids.  Each round replaces every entry that
    is in use by the floor of its parts' mean.  Only sums for each entry leave the tasks.
    """
    first = first_vectors(rows, F.asc_nulls_last("vec_id"), entries)
    if not len(first):
        return None
    length = first.shape[1]
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    books = first.reshape(len(first), parts, -1).swapaxes(0, 1)
    for _ in range(rounds):

        def sums(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
            for batch in batches:
                vectors = as_matrix(batch["vector"], length)
                for some in np.split(vectors, range(TOGETHER, len(vectors), TOGETHER)):
                    codes, _ = nearest_entries(some, books)
                    for part, code in enumerate(codes.T):
                        np.add.at(totals[part, :, -1], code, 1)
                        np.add.at(totals[part, :, :-1], code, some[:, part * books.shape[2] :][:, : books.shape[2]])
            yield totals_batch(totals)

        totals = add_totals(rows.select("vector").mapInArrow(sums, TOTALS), (*books.shape[:2], books.shape[2] + 1))
        count = totals[:, :, -1:]
        books = np.where(count > 0, totals[:, :, :-1] // np.maximum(count, 1), books).astype(np.int64)
    return books


def compressed(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label``, ``code`` and ``error`` of each vector, ``label_error`` and ``codebooks_sha256``.

    ``vectors`` holds ``vec_id``, ``embedding`` and ``label``.  Component x counts as floor(``scale`` * x).
    ``code`` has two hex digits for each part, the number of its nearest entry; ``error`` is the squared
    distance to these entries, and ``label_error`` its sum over all vectors of that label, null being a
    label too.  ``codebooks_sha256`` names the codebooks.  Vectors that are null or hold null or
    non-finite components are left out.  Repeated rows stay; for the first codebooks an id counts once,
    and a null id comes last.  All vectors must have one length that ``parts`` divides, else the job
    fails.  An empty table gives an empty result.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    rows = landed(whole_vectors(vectors, scale, "vec_id", "label"), "whole_vectors")
    books = fit_codebooks(rows, parts, entries, rounds)

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                some = batch.slice(at, TOGETHER)
                code, error = nearest_entries(as_matrix(some["vector"], books.shape[0] * books.shape[2]), books)
                text = code.astype(np.uint8).tobytes().hex()
                texts = [text[k : k + 2 * parts] for k in range(0, len(text), 2 * parts)]
                yield pa.RecordBatch.from_arrays(
                    [some["vec_id"], some["label"], pa.array(texts, pa.string()), pa.array(error.sum(1))], ["vec_id", "label", "code", "error"]
                )

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    coded = landed(rows.mapInArrow(codes, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"), "vector_codes")
    # Stored, so that Spark knows the sums' size and sends them to the vectors where they are few.
    sums = landed(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label_errors")
    name = "" if books is None else hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(sums, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "label", "code", "error", "label_error", F.lit(name).alias("codebooks_sha256")
    )


def vector_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every vector in 16 parts, with its error and that of its label."""
    return compressed(read_table(spark, tables_dir, "embeddings"))
