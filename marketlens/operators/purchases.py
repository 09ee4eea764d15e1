"""What buyers do: the way from browsing to a purchase, items bought together, and recommendations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketlens.functions.behavior import DEFAULT_CODES


def _hours(start: str, end: str) -> Column:
    """Hours between two zone-less timestamps; the session's time zone plays no part."""
    seconds = (F.col(end) - F.col(start)).cast("interval second").cast("decimal(18,6)")
    return seconds.cast("double") / 3600


def conversion_funnel(events: DataFrame, codes: dict[str, int] | None = None) -> DataFrame:
    """Per category: user-item pairs browsed, then carted, then bought, and the mean hours to the purchase.

    Each step counts from the first time of the step before it, and an action at the same time is later.
    ``bought`` needs no cart.  A pair keeps its different cart and purchase times only, so repeated rows
    change nothing and take no memory.
    """
    codes = codes or DEFAULT_CODES

    def times(measure: str) -> Column:
        return F.when(F.col("behavior_type") == codes[measure], F.col("time"))

    pairs = events.groupBy("item_category", "user_id", "item_id").agg(
        F.min(times("is_browse")).alias("browse"),
        F.collect_set(times("is_car")).alias("carts"),
        F.collect_set(times("is_buy")).alias("buys"),
    )
    steps = pairs.select(
        "item_category",
        "browse",
        F.array_min(F.filter("carts", lambda t: t >= F.col("browse"))).alias("cart"),
        F.array_min(F.filter("buys", lambda t: t >= F.col("browse"))).alias("buy"),
        F.array_max("buys").alias("last_buy"),
    )
    return steps.groupBy("item_category").agg(
        F.count("browse").alias("browsed"),
        F.count("cart").alias("carted"),
        F.count_if(F.col("last_buy") >= F.col("cart")).alias("cart_bought"),
        F.count("buy").alias("bought"),
        F.avg(_hours("browse", "buy")).alias("hours_to_buy"),
    )


def purchases(events: DataFrame, codes: dict[str, int] | None = None) -> DataFrame:
    """Each user and item they bought, once."""
    return events.where(F.col("behavior_type") == (codes or DEFAULT_CODES)["is_buy"]).select("user_id", "item_id").distinct()


def best_of_each(rows: DataFrame, group: str, score: str, item: str, most: int) -> DataFrame:
    """The ``most`` rows of each group with the greatest score, ties by item, with their ``rank``."""
    order = W.partitionBy(group).orderBy(F.desc(score), item)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def also_bought(bought: DataFrame, most: int = 10, groups: int = 128) -> DataFrame:
    """For each item, the other items that most of its buyers also bought.

    ``bought`` holds each user and item once.  Items are dealt into ``groups``, and each group gets what its
    buyers bought, once for each buyer.  So pairs of items are counted where they arise, and none but the best
    leave; what is shuffled grows with the purchases, not with the square of the items one user bought.
    """
    group = F.pmod(F.xxhash64("item_id"), F.lit(groups)).cast("int").alias("group")
    parts = bought.repartition(groups, "user_id").groupBy("user_id", group).agg(F.collect_list("item_id").alias("part"))
    baskets = parts.groupBy("user_id").agg(F.collect_list(F.struct("group", "part")).alias("parts"))
    sent = baskets.select(F.flatten("parts.part").alias("basket"), F.inline("parts")).where(F.size("basket") > 1)
    schema = "item_id long, rank int, other_item_id long, buyers long"
    return sent.groupBy("group").applyInArrow(lambda buyers: _bought_together(most, buyers), schema)


#: About how many pairs of items are counted at once; those of one item always are.
PAIRS_AT_ONCE = 4_000_000


def _bought_together(most: int, buyers: pa.Table) -> pa.Table:
    """The best other items for each item of the buyers' ``part``, by the number of ``basket`` that hold both."""
    buyers = buyers.combine_chunks()
    sizes, parts = (pc.list_value_length(buyers[c]).to_numpy() for c in ("basket", "part"))
    ids, other = np.unique(pc.list_flatten(buyers["basket"]).to_numpy(), return_inverse=True)
    item = np.searchsorted(ids, pc.list_flatten(buyers["part"]).to_numpy())
    order = np.argsort(item, kind="stable")
    item, buyer = item[order], np.repeat(np.arange(len(sizes)), parts)[order]
    begins, ahead = np.cumsum(sizes) - sizes, np.cumsum(sizes[buyer]) - sizes[buyer]
    starts = np.flatnonzero(np.diff(item, prepend=-1))
    cuts = starts[np.diff(ahead[starts] // PAIRS_AT_ONCE, prepend=-1) > 0]
    found = []
    for first, last in zip(cuts, [*cuts[1:], len(item)], strict=True):
        who = buyer[first:last]
        shift = np.repeat(begins[who] - ahead[first:last] + ahead[first], sizes[who])
        both = np.repeat(item[first:last], sizes[who]) * len(ids) + other[np.arange(len(shift)) + shift]
        found.append(_best_pairs(both, len(ids), most))
    one, rank, two, count = (np.concatenate(c) for c in zip(*found, strict=True))
    return pa.table({"item_id": ids[one], "rank": rank.astype("int32"), "other_item_id": ids[two], "buyers": count})


def _best_pairs(both: np.ndarray, items: int, most: int) -> tuple[np.ndarray, ...]:
    """Item, rank, other item and count of the most frequent pairs of each item; a pair is item * ``items`` + other."""
    both.sort()
    at = np.flatnonzero(np.diff(both, prepend=-1))
    count = np.diff(at, append=len(both))
    one, two = np.divmod(both[at], items)
    other = one != two
    one, two, count = one[other], two[other], count[other]
    # Pairs with one buyer are the most by far; only an item's first ones can be among its best.
    single = np.cumsum(count == 1)
    keep = (count > 1) | (single - single[np.searchsorted(one, one)] <= most)
    one, two, count = one[keep], two[keep], count[keep]
    order = np.lexsort((two, -count, one))
    one, two, count = one[order], two[order], count[order]
    rank = np.arange(len(one)) - np.searchsorted(one, one) + 1
    best = rank <= most
    return one[best], rank[best], two[best], count[best]


def user_recommendations(bought: DataFrame, also: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """For each buyer, items on sale that they have not bought, by how many buyers of their items did.

    ``also`` is the result of ``also_bought``.  It lists few items for each item, so candidates grow with the
    purchases only.
    """
    on_sale = also.join(items.select(F.col("item_id").alias("other_item_id")), "other_item_id", "left_semi")
    candidates = (
        bought.join(on_sale.select("item_id", "other_item_id", "buyers"), "item_id")
        .groupBy("user_id", F.col("other_item_id").alias("item_id"))
        .agg(F.sum("buyers").alias("score"))
        .join(bought, ["user_id", "item_id"], "left_anti")
    )
    return best_of_each(candidates, "user_id", "score", "item_id", most).select("user_id", "rank", "item_id", "score")
