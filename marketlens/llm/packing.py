"""Pack token sequences of documents into training sequences of one length.

Documents longer than a sequence are cut into full pieces and a rest.  The histogram of piece lengths is
all that planning needs: shortest-pack-first places the lengths, the longest first, each into the packs
that are filled least.  Packs with equal contents are kept together as one range of sequence numbers,
and each piece finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import documents, landed, running_total, seeded_order
from marketlens.llm.tokens import word_encoder


def tokenizer_text(path: str) -> str:
    """A tokenizer file's content, which tasks get with their code."""
    return Path(path).read_text(encoding="utf-8")


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """The pieces of each document's token ids, of ``length`` ids at most.

    ``tokenizer`` is the content of a tokenizer file (see ``WordEncoder``).  Each
    document ends with ``end_id``, so a null or empty text gives a piece of one id.  A piece has
    ``doc_id``, ``start`` (ids before it), ``length``, ``ids`` (little-endian unsigned 32-bit) and
    ``doc_tokens``.  Rows with the same ``doc_id`` are separate documents.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        last = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), strict=True):
                ids += last
                total = len(ids) // 4
                rows += [(doc, at, min(length, total - at), ids[4 * at : 4 * (at + length)], total) for at in range(0, total, length)]
                if len(rows) >= 4096:
                    yield _piece_batch(rows)
                    rows = []
            if rows:
                yield _piece_batch(rows)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, length long, ids binary, doc_tokens long"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["doc_id", "start", "length", "ids", "doc_tokens"])


def pack_histogram(counts: dict[int, int], length: int) -> list[tuple[int, int, int, int]]:
    """Places for ``counts[n]`` pieces of each length n in sequences of ``length``.

    Returns (piece length, first rank, first sequence, offset): from that rank on, pieces of that length
    go to consecutive sequences at that offset, up to the next entry of the same length.
    """
    packs: list[tuple[int, int, int]] = []  # free space (negative, for the heap), first sequence, sequences
    sequences, places = 0, []
    for size in sorted(counts, reverse=True):
        rank = 0
        while rank < counts[size]:
            if packs and -packs[0][0] >= size:
                free, first, n = heapq.heappop(packs)
            else:
                free, first, n = -length, sequences, counts[size] - rank
                sequences += n
            used = min(n, counts[size] - rank)
            places.append((size, rank, first, length + free))
            if used < n:
                heapq.heappush(packs, (free, first + used, n - used))
            if free + size < 0:
                heapq.heappush(packs, (free + size, first, used))
            rank += used
    return places


def pack(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """Every piece with its ``sequence_id`` and its ``offset`` there; sequences have no gaps.

    ``pieces`` holds ``doc_id``, ``start`` and ``length`` (1 to ``length``) and is read twice, so it
    should be a stored table.  The driver gets one count for each length.  The new columns replace any
    of the same name; an empty table stays empty.
    """
    pieces = pieces.drop("sequence_id", "offset")
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = np.array(sorted(pack_histogram(counts, length)), "int64").reshape(-1, 4)
    ranked = running_total(
        pieces.withColumns({"_one": F.lit(1), "_order": seeded_order("doc_id", "start")}),
        ["length"], "_one", "_order", ["doc_id", "start"], sum(counts.values()), "_rank",
    )
    rank_bits = 50
    keys = (places[:, 0] << rank_bits) + places[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(size, rank):
        import pandas as pd

        at = np.searchsorted(keys, (size.to_numpy() << rank_bits) + rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": places[at, 2] + rank.to_numpy() - places[at, 1], "offset": places[at, 3]})

    return (
        ranked.withColumn("_place", place("length", "_rank"))
        .withColumns({"sequence_id": F.col("_place.sequence_id"), "offset": F.col("_place.offset")})
        .drop("_one", "_order", "_rank", "_place")
    )


def packed_documents(docs: DataFrame, tokenizer: str, length: int = 2048) -> DataFrame:
    """Each piece of each document with its token ids and its place in the packed sequences.

    The pieces of one ``sequence_id``, joined by ``offset``, are that sequence's ids.
    """
    return pack(landed(token_pieces(docs, tokenizer, length), "pieces"), length).select(
        "doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"
    )


def packed_sequences_job(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens; a checksum stands for each packed piece's ids.

    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    packed = packed_documents(documents(spark, tables_dir), tokenizer_text(tokenizer_path or default_tokenizer()))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
