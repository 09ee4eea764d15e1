"""What users search for: items that match a search, and words on the rise."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketlens.functions.text import split_words
from marketlens.operators.text import tokenize


def match_items(searches: DataFrame, reviews: DataFrame, most: int = 10, items_at_once: int = 200_000) -> DataFrame:
    """For each different ``value`` of ``searches``, the items whose reviews have all its words and fit best.

    The score is the cosine between the TF-IDF weights of the search and of all reviews of the item.  Searches
    with the same words are answered once.  A search and the items with its rarest word meet in that word's
    group, which an item enters with its more common words, and only the best matches leave it.  A word that
    more than ``items_at_once`` items have gets several groups.
    """
    texts = reviews.where(F.col("text").isNotNull() & F.col("item_id").isNotNull()).select("item_id", "text")
    items = texts.agg(F.count_distinct("item_id")).first()[0]
    words = tokenize(texts).select("item_id", F.explode("words").alias("word")).where("word <> ''")
    tf = words.groupBy("item_id", "word").agg(F.count(F.lit(1)).alias("tf")).checkpoint()
    idf = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df")).withColumn("idf", F.log(F.lit(items + 1.0) / (F.col("df") + 1)))
    idf = idf.withColumn("word_id", F.monotonically_increasing_id()).checkpoint()

    bag = F.array_sort(F.filter("words", lambda w: w != ""))
    typed = tokenize(searches.select("value").distinct(), "value").select(F.col("value").alias("search"), bag.alias("words"))
    typed = typed.withColumn("bag", F.md5(F.array_join("words", " ").cast("binary"))).where(F.size("words") > 0).checkpoint()
    asked = typed.dropDuplicates(["bag"]).select("bag", F.explode("words").alias("word")).groupBy("bag", "word").agg(F.count(F.lit(1)).alias("tf"))
    weight = F.col("tf") * F.col("idf")
    bags = (
        asked.join(idf, "word", "left")
        .groupBy("bag")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count("df").alias("known"),
            F.sqrt(F.sum(weight * weight)).alias("length"),
            F.min(F.struct("df", "word_id")).alias("rarest"),
            F.collect_list("word_id").alias("words"),
            F.collect_list(weight * F.col("idf")).alias("weights"),
        )
        .where("n = known AND length > 0")
        .select("bag", "length", "words", "weights", F.col("rarest.word_id").alias("rarest"), _groups("rarest.df", items_at_once).alias("groups"))
        .checkpoint()
    )

    leading = bags.select(F.col("rarest").alias("word_id")).distinct().withColumn("leads", F.lit(True))
    terms = F.array_sort(F.collect_list(F.struct("df", "word_id", "tf", "leads")))
    vectors = (
        tf.join(idf.join(leading, "word_id", "left"), "word")
        .groupBy("item_id")
        .agg(F.sqrt(F.sum(weight * weight)).alias("item_length"), terms.alias("terms"))
        .where("item_length > 0")
    )
    group = F.pmod(F.xxhash64("item_id"), _groups("term.df", items_at_once)).cast("int")
    found = (
        vectors.select("item_id", "item_length", "terms", F.posexplode("terms").alias("at", "term"))
        .where("term.leads")
        .select(
            F.col("term.word_id").alias("rarest"), group.alias("group"), "item_id", "item_length",
            *[F.slice(F.col("terms")[c], F.col("at") + 1, F.size("terms")).alias(c) for c in ("word_id", "tf")],
        )
    )
    sent = bags.select("*", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group")).drop("groups")
    matches = (
        sent.groupBy("rarest", "group")
        .cogroup(found.groupBy("rarest", "group"))
        .applyInArrow(partial(_best_matches, most), "bag string, item_id long, score double")
    )
    order = W.partitionBy("bag").orderBy(F.desc("score"), "item_id")
    best = matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return typed.select("search", "bag").join(best, "bag").select("search", "rank", "item_id", "score")


def _groups(df: str, items_at_once: int) -> Column:
    return F.ceil(F.col(df) / items_at_once).cast("int")


def _best_matches(most: int, bags: pa.Table, items: pa.Table) -> pa.Table:
    """The best items for each bag of words, among items that all have the bags' rarest word."""
    items = items.sort_by("item_id").combine_chunks()
    ids, lengths = items["item_id"].to_numpy(), items["item_length"].to_numpy()
    sizes = pc.list_value_length(items["word_id"]).to_numpy()
    word, tf = (pc.list_flatten(items[c]).to_numpy() for c in ("word_id", "tf"))
    order = np.argsort(word, kind="stable")
    word, tf, owner = word[order], tf[order], np.repeat(np.arange(len(ids)), sizes)[order]
    rows = [[], [], []]
    for bag, length, words, weights in zip(*(bags[c].to_pylist() for c in ("bag", "length", "words", "weights")), strict=True):
        product, having = np.zeros(len(ids)), np.zeros(len(ids), "int32")
        for first, last, weight in zip(np.searchsorted(word, words), np.searchsorted(word, words, "right"), weights, strict=True):
            product[owner[first:last]] += weight * tf[first:last]
            having[owner[first:last]] += 1
        at = np.flatnonzero(having == len(words))
        score = np.floor(product[at] / (length * lengths[at]) * 1e6 + 0.5) / 1e6
        if len(at) > most:
            enough = score >= np.partition(score, -most)[-most]
            at, score = at[enough], score[enough]
        top = np.argsort(-score, kind="stable")[:most]
        top = top[score[top] > 0]
        for column, values in zip(rows, ([bag] * len(top), ids[at[top]].tolist(), score[top].tolist()), strict=True):
            column += values
    return pa.table([pa.array(c, t) for c, t in zip(rows, (pa.string(), pa.int64(), pa.float64()), strict=True)], ["bag", "item_id", "score"])


def searches_by_word(lines: DataFrame, interval: str = "5 minutes") -> DataFrame:
    """How many lines of each interval of arrival have each word, upper and lower case alike; works on a stream."""
    words = F.array_distinct(F.transform(split_words("value"), F.lower))
    rows = lines.select(F.window("arrived", interval)["start"].alias("window_start"), F.explode(words).alias("word"))
    return rows.where("word <> ''").groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("searches"))


def trending_words(counts: DataFrame, interval: str = "5 minutes", most: int = 10) -> DataFrame:
    """For each interval, the words whose ``searches`` rose most clearly over the interval before."""
    now = counts.select("window_start", "word", "searches", F.lit(0).cast("bigint").alias("previous"))
    later = (F.col("window_start") + F.expr(f"INTERVAL {interval}")).alias("window_start")
    before = counts.select(later, "word", F.lit(0).cast("bigint").alias("searches"), F.col("searches").alias("previous"))
    both = now.unionByName(before).groupBy("window_start", "word").agg(F.sum("searches").alias("searches"), F.sum("previous").alias("previous"))
    rise = (F.col("searches") - F.col("previous")).cast("double")
    order = W.partitionBy("window_start").orderBy(F.desc("trend"), "word")
    return (
        both.where("searches > previous")
        .withColumn("trend", rise * rise / (F.col("searches") + F.col("previous")))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= most)
        .select("window_start", "rank", "word", "searches", "previous", "trend")
    )
