"""The whole corpus pipeline over odd, empty and oddly named documents."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.llm.common import landed, settled


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return spark.read.parquet(f"{data_root}/odd/documents.parquet")


def test_pipeline_runs_over_odd_documents_with_clashing_columns(spark, odd, scratch):
    names = ["size", "source_size", "target", "taken", "shard", "kept"]
    odd.withColumns({n: F.lit(n) for n in names}).write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, settled(spark, lambda: stage(spark, docs, scratch), "stage")
        assert docs.columns == before.columns and 0 < docs.count() and docs.select("doc_id").subtract(before.select("doc_id")).isEmpty()
        assert docs.select(*names).distinct().collect() == [tuple(names)], name
    packed = corpus_pipeline.packing(spark, docs, scratch)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_pipeline_over_an_empty_table(spark, odd, scratch):
    odd.limit(0).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_settled_drops_what_was_stored_on_the_way(spark):
    steps = []

    def build():
        step = landed(spark.range(5), "step")
        steps.extend(step.inputFiles())
        return step.where("id > 2")

    result = settled(spark, build, "result")
    assert steps and not any(os.path.exists(f.removeprefix("file://")) for f in steps)
    assert result.count() == 2
