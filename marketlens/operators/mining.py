"""Frequent item sets, association rules and basket completion.

Item sets come from MLlib's parallel FP-growth, which counts items in one distributed pass and mines
each item's conditional transactions in its own partition.  Every item set and rule is returned with
its items sorted so results compare and join by value.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import split_basket


def baskets_from_lines(lines: DataFrame, key: str = "basket_id", line: str = "line") -> DataFrame:
    """One basket per line: its distinct space-separated items (case-sensitive)."""
    return lines.select(key, split_basket(line).alias("items"))


def fit_fpgrowth(
    baskets: DataFrame, min_support: float = 0.5, min_confidence: float = 0.6, items: str = "items"
) -> FPGrowthModel:
    """Fit FP-growth; item sets need at least ``ceil(min_support * baskets)`` baskets."""
    return FPGrowth(itemsCol=items, minSupport=min_support, minConfidence=min_confidence).fit(
        baskets.select(F.array_distinct(F.col(items)).alias(items))
    )


def frequent_itemsets(model: FPGrowthModel) -> DataFrame:
    """(items sorted ascending, freq)."""
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint"))


def association_rules(model: FPGrowthModel) -> DataFrame:
    """One-consequent rules with confidence, lift and support, antecedents sorted."""
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent"),
        F.col("confidence"),
        F.col("lift"),
        F.col("support"),
    )


def rule_index(rules: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Each rule under one item of its antecedent, the one in the fewest baskets: (item, antecedent, consequent).

    ``itemsets`` (items, freq) must hold the single items of the antecedents.  A basket can match a rule only
    if it holds that item, and few baskets do.
    """
    single = itemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), "freq")
    parts = rules.select("antecedent", F.col("consequent")[0].alias("consequent"), F.explode("antecedent").alias("item"))
    rarest = F.min_by("item", F.struct("freq", "item")).alias("item")
    return parts.join(single, "item").groupBy("antecedent", "consequent").agg(rarest)


def suggest_items(index: DataFrame, baskets: DataFrame, key: str = "basket_id") -> DataFrame:
    """Per basket: its items and the consequents of matching rules it does not hold, both sorted.

    ``index`` comes from :func:`rule_index`.  A basket meets only the rules of its own items, and the rest of
    the rule is checked in the row.  Rules stay distributed.  Rows that agree in ``key`` and items are one basket.
    """
    held = baskets.select(key, F.array_sort("items").alias("items"))
    met = held.withColumn("item", F.explode_outer("items")).join(index, "item", "left")
    whole = F.size(F.array_except("antecedent", "items")) == 0
    new = F.when(whole & ~F.array_contains("items", F.col("consequent")), F.col("consequent"))
    return met.groupBy(key, "items").agg(F.array_sort(F.collect_set(new)).alias("prediction"))


def basket_predict(model: FPGrowthModel, baskets: DataFrame, key: str = "basket_id") -> DataFrame:
    """Per basket: its items and the consequents of the model's matching rules it does not hold, both sorted."""
    return suggest_items(rule_index(association_rules(model), frequent_itemsets(model)), baskets, key)


def rules_from_itemsets(itemsets: DataFrame, min_confidence: float = 0.8) -> DataFrame:
    """One-consequent rules from a table of (items, freq), without the baskets.

    Each set of two or more items is split into (rest, item) per item; the rest is looked up in the same
    table by an equi-join on the sorted item array.  A rest that is not listed gives no rule.
    """
    sets = itemsets.select(F.array_sort("items").alias("items"), F.col("freq"))
    split = sets.where(F.size("items") >= 2).select(
        F.col("freq").alias("set_freq"),
        F.col("items").alias("whole"),
        F.explode("items").alias("consequent_item"),
    )
    split = split.select(
        "set_freq",
        F.array_remove("whole", F.col("consequent_item")).alias("antecedent"),
        F.array("consequent_item").alias("consequent"),
    )
    rest = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("rest_freq"))
    return (
        split.join(rest, "antecedent")
        .select(
            "antecedent",
            "consequent",
            (F.col("set_freq").cast("double") / F.col("rest_freq")).alias("confidence"),
        )
        .where(F.col("confidence") >= F.lit(min_confidence))
    )
