"""Laws that tie jobs together, checked on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlens.plans import behavior_jobs as bj
from marketlens.plans import mining_jobs as mj
from marketlens.plans import stream_jobs as sj
from marketlens.plans import training_jobs as tj
from marketlens.sources.tables import read_table


def test_per_batch_counts_add_up_to_running_counts(spark, sf001):
    per_batch = {
        r.word: r.n for r in sj.batch_word_count_job(spark, sf001).groupBy("word").agg(F.sum("count").alias("n")).collect()
    }
    per_sql_batch = {
        r.word: r.n for r in sj.batch_sql_word_count_job(spark, sf001).groupBy("word").agg(F.sum("total").alias("n")).collect()
    }
    running = {r.value: r["count"] for r in sj.running_word_count_job(spark, sf001).collect()}
    assert per_batch == running == per_sql_batch


def test_lookup_keeps_one_row_per_message(spark, sf001):
    messages = read_table(spark, sf001, "kafka_messages").where(F.col("topic") == "user-keys")
    enriched = sj.lookup_enrich_job(spark, sf001)
    assert enriched.count() == messages.count()
    assert enriched.select("partition", "offset").distinct().count() == messages.count()
    assert enriched.where(F.col("result").isNull()).count() == 0


def test_profile_grains_share_totals(spark, sf001):
    totals = (
        tj.behavior_profiles_job(spark, sf001)
        .groupBy("grain")
        .agg(*[F.sum(m).alias(m) for m in ("is_buy", "is_car", "is_favor", "is_browse")])
        .collect()
    )
    assert len(totals) == 4 and len({tuple(r[1:]) for r in totals}) == 1


def test_streamed_profile_equals_batch_profile(spark, sf001):
    streamed = {tuple(r) for r in sj.running_user_profile_job(spark, sf001).collect()}
    batch = {tuple(r) for r in bj.user_profile_job(spark, sf001).collect()}
    assert streamed == batch


def test_side_tags_never_decrease_with_arrival(spark, sf001):
    main = read_table(spark, sf001, "main_feed")
    tags = sj.broadcast_side_tag_job(spark, sf001).join(main, "seq").select(
        "arrived", F.split("tag", "----").getItem(1).cast("long").alias("n")
    )
    ordered = [r.n for r in tags.orderBy("arrived", "n").collect()]
    assert ordered == sorted(ordered)
    total = read_table(spark, sf001, "side_feed").count()
    assert max(ordered) <= total


def test_rules_from_itemsets_equal_mined_rules_above_08(spark, sf001):
    mined = {
        (tuple(r.antecedent), tuple(r.consequent), round(r.confidence, 9))
        for r in mj.association_rules_job(spark, sf001).where(F.col("confidence") >= 0.8).collect()
    }
    derived = {
        (tuple(r.antecedent), tuple(r.consequent), round(r.confidence, 9))
        for r in mj.rules_from_itemsets_job(spark, sf001).collect()
    }
    assert mined == derived


def test_ingest_splits_every_row_once(spark, sf001):
    landed = tj.behavior_ingest_job(spark, sf001)
    source = read_table(spark, sf001, "behavior_log").count()
    counts = {r.valid: r["count"] for r in landed.groupBy("valid").count().collect()}
    assert sum(counts.values()) == source and counts.get(False, 0) > 0


def test_ingest_reports_its_counts(spark, sf0001, caplog):
    import logging

    with caplog.at_level(logging.INFO, logger="marketlens.plans.training_jobs"):
        tj.behavior_ingest_job(spark, sf0001)
    assert any("valid rows" in m and "quarantined" in m for m in caplog.messages)
