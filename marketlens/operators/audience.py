"""Who uses the store: users that come back, goods missing where they are wanted, and forgotten carts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.behavior import DEFAULT_CODES
from marketlens.operators.purchases import best_of_each


def user_retention(events: DataFrame, last_day: dt.date) -> DataFrame:
    """Of the users first seen on a day, how many are active on each later day up to ``last_day``.

    ``events`` lie within a bounded range of days, so a user is a short set of days and repeated rows cost
    nothing after the first task.
    """
    users = events.groupBy("user_id").agg(F.collect_set(F.to_date("time")).alias("days"))
    first = users.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    counts = first.groupBy("first_day", F.date_diff("day", "first_day").alias("days_since")).count()
    active = F.map_from_entries(F.collect_list(F.struct("days_since", "count"))).alias("active")
    days = F.sequence(F.lit(0), F.date_diff(F.lit(last_day), "first_day"))
    return (
        counts.groupBy("first_day")
        .agg(active)
        .select("first_day", F.explode(days).alias("days_since"), "active")
        .select(
            "first_day",
            "days_since",
            F.col("active")[F.lit(0)].alias("users"),
            F.coalesce(F.try_element_at("active", F.col("days_since")), F.lit(0)).cast("bigint").alias("active"),
        )
    )


def area(geohash: str, letters: int = 5) -> Column:
    """The area of a geohash: its first letters in lower case; null when it has fewer."""
    return F.when(F.length(geohash) >= letters, F.lower(F.substring(geohash, 1, letters)))


def supply_gaps(events: DataFrame, items: DataFrame, most: int = 10, codes: dict[str, int] | None = None) -> DataFrame:
    """For each area, the categories that most users there cart or buy while none of their items is on sale there."""
    codes = codes or DEFAULT_CODES
    wanted = (
        events.where(F.col("behavior_type").isin(codes["is_car"], codes["is_buy"]))
        .select(area("user_geohash").alias("area"), "item_category", "user_id")
        .where("area is not null")
        .distinct()
        .groupBy("area", "item_category")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    on_sale = items.select(area("item_geohash").alias("area"), "item_category").where("area is not null")
    gaps = wanted.join(on_sale, ["area", "item_category"], "left_anti")
    return best_of_each(gaps, "area", "users", "item_category", most).select("area", "rank", "item_category", "users")


def open_carts(events: DataFrame, codes: dict[str, int] | None = None) -> DataFrame:
    """For each user and item, the times ``carted`` that no purchase or later cart action follows within a day.

    ``last_time`` is the greatest time of the group.  Other actions only move the clock: they all fall into one
    group without user and item.  Works on a stream, where late rows change the times of their group.
    """
    codes = codes or DEFAULT_CODES
    cart, buy = F.col("behavior_type") == codes["is_car"], F.col("behavior_type") == codes["is_buy"]
    groups = events.groupBy(*[F.when(cart | buy, F.col(c)).alias(c) for c in ("user_id", "item_id")]).agg(
        F.collect_set(F.when(cart, F.col("time"))).alias("carts"),
        F.collect_set(F.when(buy, F.col("time"))).alias("buys"),
        F.max("time").alias("last_time"),
    )

    def left(carted: Column) -> Column:
        due = carted + F.expr("INTERVAL 24 HOURS")
        bought = F.exists("buys", lambda t: (t >= carted) & (t <= due))
        return ~bought & ~F.exists("carts", lambda t: (t > carted) & (t <= due))

    return groups.select("user_id", "item_id", F.filter("carts", left).alias("carted"), "last_time")


def due_reminders(carts: DataFrame, items: DataFrame) -> DataFrame:
    """A reminder for each open cart time of an item on sale that lies a day or more before the newest action.

    ``carts`` is the result of ``open_carts``; it is read twice and should be a stored table.
    """
    now = carts.agg(F.max("last_time")).first()[0]
    rows = carts.select("user_id", "item_id", F.explode("carted").alias("carted_at"))
    rows = rows.withColumn("due_at", F.col("carted_at") + F.expr("INTERVAL 24 HOURS"))
    return rows.where(F.col("due_at") <= F.lit(now).cast("timestamp_ntz")).join(items.select("item_id"), "item_id", "left_semi").select(
        "user_id", "item_id", "carted_at", "due_at"
    )
