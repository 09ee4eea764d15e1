"""Join near-duplicate texts: those whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

MinHash signatures in fixed bands propose candidates: texts with an equal band meet.  The bands are as long
as the target recall at the wanted similarity allows.  Candidates are then compared exactly.

Equal texts are joined first and count as one.  Candidates meet in groups, and a group's comparisons run
in tiles of bounded size that give each text's number of links and one way to its class, never a row for
each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import documents, landed
from marketlens.llm.components import connected_components
from marketlens.llm.hashing import mixed, run_hashes, word_hashes

SHINGLE_WORDS = 5
SKETCH = 128  # signature bytes kept to estimate similarities
TILE = 1000  # texts of each of the two blocks that a tile compares

def shingles(text: bytes) -> np.ndarray:
    """The different 64-bit hashes of all runs of five words; a shorter text is one run, an empty none."""
    return np.unique(run_hashes(word_hashes(text), SHINGLE_WORDS))


def prefix_length(trees: int, longest: int, similarity: float, recall: float) -> int:
    """The longest signature prefix at which two texts of ``similarity`` meet in one of ``trees`` trees
    with a chance of ``recall``."""
    length = longest
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def signatures(docs: DataFrame, similarity: float, trees: int = 40, longest: int = 12, recall: float = 0.999) -> DataFrame:
    """``doc_id``, a ``digest`` of the words, the forest's ``prefixes`` (one long for each tree) and a
    ``sketch`` for each text with a word."""
    length = prefix_length(trees, longest, similarity, recall)
    rng = np.random.default_rng(7)
    factor = rng.integers(0, 2**32, (trees * length, 1), np.uint32) | np.uint32(1)
    shift = rng.integers(0, 2**32, (trees * length, 1), np.uint32)
    weight = rng.integers(0, 2**63, length, np.uint64) * np.uint64(2) + np.uint64(1)
    tree = mixed(np.arange(trees, dtype=np.uint64))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        for batch in batches:
            for part in range(0, len(batch), 1000):
                rows = []
                some = batch.slice(part, 1000)
                for doc, text in zip(some["doc_id"].to_pylist(), some["text"].cast(pa.binary()), strict=True):
                    raw = text.as_py() or b""
                    runs = shingles(raw)
                    if not len(runs):
                        continue
                    low = runs.astype(np.uint32)
                    least = np.full(len(factor), 2**32 - 1, np.uint32)
                    for at in range(0, len(low), 2048):
                        np.minimum(least, (factor * low[at : at + 2048] + shift).min(1), out=least)
                    prefix = mixed((least.reshape(trees, length) * weight).sum(1, dtype=np.uint64) + tree)
                    digest = hashlib.blake2b(b" ".join(raw.split()), digest_size=16).digest()
                    rows.append((doc, digest, prefix.view(np.int64), least[:SKETCH].astype(np.uint8).tobytes()))
                if rows:
                    names = ["doc_id", "digest", "prefixes", "sketch"]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, digest binary, prefixes array<long>, sketch binary")


def tiles(rows: DataFrame, group: str, block: int = TILE) -> DataFrame:
    """Rows of each group of two or more, dealt out to tiles that together compare all its pairs.

    A group of up to ``block`` rows is one tile.  A larger one is cut into blocks, and each two blocks
    meet in one tile, where ``side`` tells them apart.  Tiles are dealt out one by one: without that, all
    tiles of a group would stay in the task where its rows met for the join.  Their rows are small and their
    work is not, so the number of partitions is fixed, which keeps Spark from merging them by size.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = rows.groupBy(group).agg(F.ceil(F.count("*") / block).cast("int").alias("_n"), F.count("*").alias("_all"))
    own = F.pmod(F.xxhash64("id", F.lit(1)), F.col("_n")).cast("int")
    return (
        rows.join(blocks.where("_all > 1").drop("_all"), group)
        .withColumn("_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
        .withColumns({"low": F.least("_own", "_other"), "high": F.greatest("_own", "_other")})
        .withColumn("side", (F.col("_own") == F.col("high")).cast("int"))
        .drop("_n", "_own", "_other")
        .repartition(partitions, group, "low", "high")
    )


def linked_parts(ids: np.ndarray, near) -> np.ndarray:
    """For each row the smallest id it is linked to over any number of links; ``near(i, rest)`` tells
    which of the rows ``rest`` row i is linked to."""
    root, open_ = ids.copy(), np.argsort(ids, kind="stable")
    while len(open_):
        start, open_ = open_[0], open_[1:]
        queue = [start]
        while queue and len(open_):
            hit = near(queue.pop(), open_)
            found, open_ = open_[hit], open_[~hit]
            root[found] = ids[start]
            queue.extend(found)
    return root


def candidate_groups(texts: DataFrame, similarity: float) -> DataFrame:
    """``a`` and ``root`` for texts that may have partners: every pair of similar texts has one root.

    Texts that share a prefix are linked if their sketches agree about as often as similar texts' do.
    The same texts often meet in several trees, and are looked at once then.
    """
    least = similarity - 4 * (similarity * (1 - similarity) / SKETCH) ** 0.5

    def bytes_of(sketches: pd.Series) -> np.ndarray:
        return np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sketches), SKETCH)

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        ids, sketch = rows["id"].to_numpy(), bytes_of(rows["sketch"])
        root = linked_parts(ids, lambda i, rest: (sketch[rest] == sketch[i]).mean(1) >= least)
        return pd.DataFrame({"a": ids, "b": root})[root < ids]

    @F.pandas_udf("boolean")
    def alike(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series((bytes_of(one) == bytes_of(other)).mean(1) >= least)

    met = texts.select("id", F.explode("prefixes").alias("prefix"))
    shared = met.groupBy("prefix").agg(
        F.count("*").alias("n"), F.max("id").alias("a"), F.min("id").alias("b"), F.bit_xor(F.xxhash64("id")).alias("members")
    )
    shared = shared.where("n > 1").groupBy("n", "a", "b", "members").agg(F.min("prefix").alias("prefix"))
    shared = landed(shared, "prefixes")
    sketches = texts.select("id", "sketch")
    pairs = (
        shared.where("n = 2")
        .join(sketches.toDF("a", "one"), "a")
        .join(sketches.toDF("b", "other"), "b")
        .where(alike("one", "other"))
        .select("a", "b")
    )
    crowds = met.join(shared.where("n > 2").select("prefix"), "prefix").join(sketches, "id")
    edges = tiles(crowds, "prefix").groupBy("prefix", "low", "high").applyInPandas(link, "a long, b long")
    return connected_components(pairs.union(edges))


def exact_links(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Compare the texts of one tile exactly: each one's ``links`` (copies counted) and its root."""
    ids, copies, side = (rows[c].to_numpy() for c in ("id", "copies", "side"))
    sets = [np.frombuffer(s, np.uint64) for s in rows["runs"]]
    sizes = np.array([len(s) for s in sets])
    values, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(ids)), sizes)
    shared = often[column] > 1  # the others add to no intersection
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(ids), len(ids)), np.float32)
    width = 4096
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [at, at + width]))
        some = np.zeros((len(ids), min(width, int(column[-1]) + 1 - at)), np.float32)
        some[row[part], column[part] - at] = 1
        common += some @ some.T
    near = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    np.fill_diagonal(near, False)
    root = linked_parts(ids, lambda i, rest: near[i, rest])
    if rows["low"].iloc[0] != rows["high"].iloc[0]:
        near &= side[:, None] != side[None, :]  # pairs within a block count in the block's own tile
    return pd.DataFrame({"id": ids, "links": near @ copies, "root": root})


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id``, ``class_id`` and ``links`` for every row of ``docs``.

    ``links`` counts the other rows whose text is similar, copies included.  Rows linked directly or
    over others form a class, named by its smallest ``doc_id``.  Texts without a word, null ones among
    them, are linked to nothing.  Texts of under five words are similar only if their words are equal.
    An empty table gives an empty result.
    """
    signed = landed(signatures(docs, similarity), "signatures")
    texts = signed.groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("prefixes").alias("prefixes"), F.first("sketch").alias("sketch")
    )
    texts = landed(texts, "texts")
    groups = candidate_groups(texts, similarity)
    groups = landed(groups.select(F.col("a").alias("id"), "root").union(groups.select("root", "root").distinct()), "candidates")

    @F.pandas_udf("binary")
    def runs(text: pd.Series) -> pd.Series:
        return text.map(lambda t: shingles(t.encode()).tobytes())

    # Only texts with candidates are read again.
    members = groups.join(texts.select("id", "copies"), "id")
    wanted = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("text is not null").join(members, "id").dropDuplicates(["id"])
    compared = tiles(wanted.withColumn("runs", runs("text")).drop("text"), "root")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return exact_links(rows, similarity)

    found = compared.groupBy("root", "low", "high").applyInPandas(compare, "id long, links long, root long")
    found = landed(found, "links")
    classes = connected_components(found.where("root < id").select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    texts = (
        texts.select("digest", "id", "copies")
        .join(links, "id", "left")
        .join(classes.withColumnRenamed("a", "id"), "id", "left")
        .select("digest", F.coalesce("root", "id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    )
    with_words = signed.select("doc_id", "digest").join(texts, "digest").drop("digest")
    empty = docs.where(~F.regexp_like(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]"))).select(F.col("doc_id").cast("long"))
    return with_words.unionByName(empty.withColumns({"class_id": F.col("doc_id"), "links": F.lit(0).cast("long")}))


def first_of_each_class(docs: DataFrame) -> DataFrame:
    """One document of each class of near duplicates, with its own columns: the one with the smallest
    ``doc_id``.  Rows that share a ``doc_id`` stay together."""
    kept = near_duplicates(docs).where("doc_id = class_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates and the number of similar texts of every document."""
    return near_duplicates(documents(spark, tables_dir).select("doc_id", "text"))
