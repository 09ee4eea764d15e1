"""Mix sources to target weights with blocks of equal numbers of words.

The documents of a source stand in a seeded order and form a line of words, cut into blocks of
``block_words``.  Sainte-Lague apportionment turns the sources' targets into whole numbers of blocks for
each shard of the mix.  The seeded order decides which documents lie in a source's first blocks; a source
whose quota is longer than its line goes on from the start again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketlens.llm.common import BLANKS, WORD, documents, landed, running_total, seeded_order

WEIGHTS = (3, 1, 2)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float, most: float, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    The sources, by code point with null last, weigh ``weights`` in turn and divide ``share`` of all
    words.  No target exceeds ``most`` times its source's size; what is cut off goes to the others by
    weight.
    """
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    all_rows = W.partitionBy()
    table = sizes.withColumns(
        {"place": place, "weight": weight.cast("double"), "limit": F.col("source_size") * F.lit(float(most))}
    )
    # The sources that reach their limit are those with the least limit for their weight.  If the
    # first k do, the others get ``level`` words for each unit of weight.
    by_limit = W.orderBy(F.col("limit") / F.col("weight"), "place")
    capped = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, W.unboundedFollowing))
    wanted = F.sum("source_size").over(all_rows) * F.lit(float(share))
    table = table.withColumn("level", (wanted - capped) / open_weight)
    fits = F.col("level") * F.col("weight") <= F.col("limit")
    level = F.coalesce(F.min(F.when(fits, F.struct(F.col("limit") / F.col("weight"), "place", "level"))).over(all_rows)["level"], F.max("level").over(all_rows))
    return table.withColumn("target", F.least("limit", F.col("weight") * level)).drop("weight", "limit", "level")


def block_quotas(targets: DataFrame, block_words: int, shards: int) -> DataFrame:
    """Add ``quotas``: the blocks of each source in the first 1, 2, ... ``shards`` shards of the mix.

    Sainte-Lague gives one block after the other to the source with the highest target / (2 n + 1),
    n being the blocks it has.  All blocks whose quotient is above the usual limit are given at once;
    only the few that are then missing or too many are ranked, so no table of all blocks is made.
    """
    each = targets.withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards))))
    house = W.partitionBy("shard")
    part = F.col("target") * F.col("shard") / F.lit(shards)
    each = each.withColumn("ideal", part / block_words)
    each = each.withColumns({"given": F.floor(F.col("ideal") + 0.5), "all": F.sum("ideal").over(house), "sources": F.count("*").over(house)})
    each = each.withColumn("missing", F.round("all").cast("long") - F.sum("given").over(house))
    more = F.col("missing") > 0
    # A source gains or loses at most about its share of the blocks that are missing or too many.
    steps = F.ceil(F.col("ideal") / F.greatest("all", F.lit(1e-9)) * (F.abs("missing") + F.col("sources"))) + 1
    steps = F.when(more, steps).otherwise(F.least(steps, F.col("given")))
    steps = F.when((F.col("missing") == 0) | (F.col("ideal") == 0), 0).otherwise(steps)
    step = F.col("step")
    quotient = F.col("ideal") / (2 * F.when(more, F.col("given") + step - 1).otherwise(F.col("given") - step) + 1)
    ranked = (
        each.where(steps > 0)
        .withColumn("step", F.explode(F.sequence(F.lit(1).cast("long"), steps)))
        .withColumn("turn", F.row_number().over(house.orderBy(F.when(more, -quotient).otherwise(quotient), "place", "step")))
        .where(F.col("turn") <= F.abs("missing"))
        .groupBy("shard", "place")
        .agg(F.sum(F.signum("missing")).cast("long").alias("change"))
    )
    quota = F.col("given") + F.coalesce("change", F.lit(0))
    return (
        each.join(ranked, ["shard", "place"], "left")
        .groupBy("place", "source", "source_size", "target")
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("shard", quota.alias("quota")))), lambda x: x["quota"]).alias("quotas"))
    )


def mix_sources(
    docs: DataFrame,
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 100,
    shards: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Every document with its ``source_size``, ``target``, ``taken`` words and first mix ``shard``.

    ``docs`` holds ``doc_id``, ``source`` and ``size`` (its words); all its columns stay, and the new
    ones replace any of the same name.  ``taken`` counts repeats: it is at most twice ``size`` as long
    as ``most`` is 2 or less.  The taken words of a source differ from its target by about a block at
    most.  Documents without words, and so whole sources of them, take none.  An empty table stays
    empty.  Rows that are equal stand for separate documents.
    """
    if not 0 < most <= 2:
        raise ValueError("a source can be repeated twice at most")
    docs = docs.drop("source_size", "target", "taken", "shard")
    keyed = docs.withColumns(
        # Null gets a key of its own, so that it joins and groups as a source.
        {"_key": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")), "_order": seeded_order("doc_id", seed=seed)}
    )
    sizes = keyed.groupBy("_key").agg(
        F.first("source").alias("source"), F.sum("size").alias("source_size"), F.count("*").alias("_rows")
    )
    sizes = landed(sizes, "mix_sources")
    rows = sizes.agg(F.sum("_rows")).first()[0] or 0
    quotas = block_quotas(source_targets(sizes.drop("_key", "_rows"), share, most), block_words, shards)
    quotas = quotas.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_key"), "source_size", "target", "quotas"
    )
    placed = running_total(keyed, ["_key"], "size", "_order", ["doc_id", "size"], rows, "_start")
    size, start, whole = F.col("size"), F.col("_start"), F.col("source_size")
    end = F.least(F.element_at("quotas", -1) * block_words, (whole * F.lit(most)).cast("long"))

    def overlap(first: Column) -> Column:
        return F.greatest(F.lit(0), F.least(first + size, end) - first)

    return (
        placed.join(quotas, "_key")
        .withColumns(
            {
                "taken": (overlap(start) + overlap(start + whole)).cast("long"),
                "shard": F.size(F.filter("quotas", lambda q: q * block_words <= start)),
            }
        )
        .drop("_key", "_order", "_start", "quotas")
    )


def first_words(text: Column, words: Column) -> Column:
    """The start of ``text`` up to and with its first ``words`` words and the blanks after them."""
    pieces = F.split(text, rf"(?<={BLANKS[:-1]})(?={WORD[:-1]})")
    lead = F.when(F.regexp_like(text, F.lit(rf"^{BLANKS}")), 1).otherwise(0)
    return F.array_join(F.slice(pieces, F.lit(1), (words + lead).cast("int")), "")


def mixed_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, the last time perhaps only its start."""
    copies = mixed.where("taken > 0").withColumn(
        "_left", F.explode(F.transform(F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1), lambda k: F.col("taken") - k * F.col("size")))
    )
    text = F.when(F.col("_left") >= F.col("size"), F.col("text")).otherwise(first_words(F.col("text"), F.col("_left")))
    return copies.withColumn("text", text).drop("_left")


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix of 150 % of all words takes from each document."""
    sizes = documents(spark, tables_dir).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(landed(sizes, "mix_sizes")).select("doc_id", "size", "source_size", "target", "taken", "shard")
