"""Turn raw documents into packed training sequences.

    spark-submit corpus_pipeline.py <tables_dir> <out_path>

Each stage takes (spark, docs, tables_dir) and returns documents for the next one; the last returns the
packed sequences' pieces with their token ids.  Each stage's result is stored in the shared work folder, so
a lost executor costs no more than the stage it worked on; what a stage stores on its way is dropped.

Null texts count as empty ones.  Repeated rows and rows with the same ``doc_id`` share their fate in each
stage.  Other columns are carried along, whatever their names.  An empty table gives an empty result.
"""

from __future__ import annotations

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import settled
from marketlens.llm.mixing import mix_sources, mixed_documents, word_count
from marketlens.llm.near_duplicates import first_of_each_class
from marketlens.llm.packing import default_tokenizer, packed_documents, tokenizer_text
from marketlens.llm.passages import without_shared_passages
from marketlens.llm.quality import good_documents


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop short, repetitive and odd documents."""
    return good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return first_of_each_class(docs)


def shared_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too."""
    cut = without_shared_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source as often as its target says; documents repeat where their source does."""
    own = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    rest = F.struct(*[c for c in docs.columns if c not in own]).alias("row")  # apart from the columns that the mix adds
    mixed = mixed_documents(mix_sources(docs.select("doc_id", "text", "source", rest, word_count(F.col("text")).alias("size"))))
    return mixed.select(*[own.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2,048."""
    return packed_documents(docs, tokenizer_text(default_tokenizer()))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("shared passages", shared_passages),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = settled(spark, partial(stage, spark, docs, tables_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
