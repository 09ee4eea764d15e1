"""Aggregations over the behaviour log and the item catalogue.

All of them are declarative DataFrame plans: filters reach the Parquet scan, measures are conditional
counts inside one hash aggregate with map-side partial aggregation, so a hot user or item is combined
inside each task before anything is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.behavior import MEASURES, day_key, day_range, measure_counts

DEFAULT_RANGE = ("2014-11-18", "2014-11-28")


def category_counts(items: DataFrame, key: str = "item_category") -> DataFrame:
    """Catalogue rows per category: every row counts, so items at several locations count several times."""
    return items.groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def period_behavior(
    events: DataFrame,
    start: str | dt.date = DEFAULT_RANGE[0],
    end: str | dt.date = DEFAULT_RANGE[1],
    closed: str = "right",
    codes: dict[str, int] | None = None,
) -> DataFrame:
    """Measure counts per (user, category) over a day range; by default days in (start, end].

    Rows with a null or unknown code add 0 but still create the pair's row.
    """
    return (
        events.where(day_range("time", start, end, closed))
        .groupBy("user_id", "item_category")
        .agg(*measure_counts(codes))
    )


def category_features(
    items: DataFrame,
    events: DataFrame,
    start: str | dt.date = DEFAULT_RANGE[0],
    end: str | dt.date = DEFAULT_RANGE[1],
    codes: dict[str, int] | None = None,
) -> DataFrame:
    """Each catalogue category with its catalogue row count and each user's measures in the range.

    Equal to ``category_counts LEFT JOIN period_behavior USING (item_category)``, but planned as an inner
    join plus the idle categories: a left outer join cannot split its skewed right side, while the inner
    join lets adaptive execution split a hot category or broadcast the (small) category counts.  The idle
    categories come from an anti join of two per-category tables, both one row per category.
    """
    counts = category_counts(items)
    activity = period_behavior(events, start, end, "right", codes)
    active = activity.join(counts, "item_category", "inner").select(
        "item_category", "count", "user_id", *MEASURES
    )
    idle = counts.join(
        activity.select("item_category").distinct(), "item_category", "left_anti"
    ).select(
        "item_category",
        "count",
        F.lit(None).cast("bigint").alias("user_id"),
        *[F.lit(None).cast("bigint").alias(m) for m in MEASURES],
    )
    return active.unionByName(idle)


def grain_profile(events: DataFrame, keys: list[str], codes: dict[str, int] | None = None) -> DataFrame:
    """All-time measure counts per group of ``keys``; null keys form their own group."""
    return events.groupBy(*keys).agg(*measure_counts(codes))


def user_profile(events: DataFrame, codes: dict[str, int] | None = None) -> DataFrame:
    """All-time measures per user."""
    return grain_profile(events, ["user_id"], codes)


def item_profile(events: DataFrame, codes: dict[str, int] | None = None) -> DataFrame:
    """All-time measures per item."""
    return grain_profile(events, ["item_id"], codes)


def category_profile(events: DataFrame, codes: dict[str, int] | None = None) -> DataFrame:
    """All-time measures per category."""
    return grain_profile(events, ["item_category"], codes)


def user_category_profile(events: DataFrame, codes: dict[str, int] | None = None) -> DataFrame:
    """All-time measures per category and user."""
    return grain_profile(events, ["item_category", "user_id"], codes)


# Grain name -> grouping keys of the four profile tables.
PROFILE_GRAINS: dict[str, list[str]] = {
    "user": ["user_id"],
    "item": ["item_id"],
    "category": ["item_category"],
    "user_category": ["item_category", "user_id"],
}


def all_profiles(events: DataFrame, codes: dict[str, int] | None = None) -> DataFrame:
    """The four profile grains from one scan, as rows tagged with ``grain``.

    One ``GROUPING SETS`` aggregate: the input is read once and expanded per grain inside the scan's
    stage, and a single shuffle serves all four groupings.  Key columns outside a row's grain are null.
    """
    keys = ["user_id", "item_id", "item_category"]
    sets = [[F.col(k) for k in PROFILE_GRAINS[g]] for g in PROFILE_GRAINS]
    gid = F.col("_gid")
    # grouping_id has one bit per key, most significant first, set when that key is aggregated away.
    grain = (
        F.when(gid == 0b011, "user")
        .when(gid == 0b101, "item")
        .when(gid == 0b110, "category")
        .when(gid == 0b010, "user_category")
    )
    return (
        events.groupingSets(sets, *[F.col(k) for k in keys])
        .agg(*measure_counts(codes), F.grouping_id(*keys).alias("_gid"))
        .select(grain.alias("grain"), *keys, *MEASURES)
    )


def behavior_distinct(events: DataFrame) -> DataFrame:
    """The log with exact repeated rows removed (null equals null)."""
    return events.distinct()


def behavior_time_counts(events: DataFrame) -> DataFrame:
    """Rows with a non-null code per (user, category, code, hour); a null-code group counts 0."""
    return events.groupBy("user_id", "item_category", "behavior_type", "time").agg(
        F.count("behavior_type").alias("count")
    )


def behavior_sets(time_counts: DataFrame) -> DataFrame:
    """Per (user, category): sorted distinct codes and sorted distinct per-hour counts.

    ``collect_set`` holds distinct values only, so a group's state is bounded by the few action codes
    and count values, however many rows the group has.
    """
    return time_counts.groupBy("user_id", "item_category").agg(
        F.array_sort(F.collect_set("behavior_type")).alias("behavior_types"),
        F.array_sort(F.collect_set("count")).alias("counts"),
    )


def favored_not_bought(period: DataFrame) -> DataFrame:
    """Pairs with at least one favourite and no purchase."""
    return period.where((F.col("is_buy") == 0) & (F.col("is_favor") > 0))


def daily_category_behavior(events: DataFrame, codes: dict[str, int] | None = None) -> DataFrame:
    """Per day (``yyyyMMdd``) and category: measure counts and distinct active users; null times dropped."""
    # Group on the date (a cheap cast) and format the few group keys afterwards, instead of formatting
    # the text key on every row.
    return (
        events.where(F.col("time").isNotNull())
        .groupBy(F.to_date("time").alias("_date"), "item_category")
        .agg(*measure_counts(codes), F.count_distinct("user_id").alias("users"))
        .select(day_key("_date").alias("day"), "item_category", *MEASURES, "users")
    )


def uncatalogued_activity(items: DataFrame, events: DataFrame) -> DataFrame:
    """Activity in categories missing from the catalogue: rows, distinct users and items per category.

    The anti join runs on raw rows against the catalogue's distinct categories (one row per category,
    small enough for adaptive execution to broadcast), so only uncatalogued rows reach the aggregate.
    """
    catalogued = items.select("item_category").distinct()
    return (
        events.where(F.col("item_category").isNotNull())
        .join(catalogued, "item_category", "left_anti")
        .groupBy("item_category")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("item_id").alias("items"),
        )
    )


def group_cardinality(
    items: DataFrame,
    events: DataFrame,
    start: str | dt.date = DEFAULT_RANGE[0],
    end: str | dt.date = DEFAULT_RANGE[1],
) -> DataFrame:
    """One row of sizes: catalogue categories, active categories and user-category pairs in the range.

    Built from distinct keys and a union of per-category rows reduced by one global aggregate, so there
    is no join between the single-row results; a null category counts as one value.
    """
    catalog = items.select("item_category").where(F.col("item_category").isNotNull()).distinct()
    pairs = (
        events.where(day_range("time", start, end, "right"))
        .select("user_id", "item_category")
        .distinct()
    )
    per_category = pairs.groupBy("item_category").agg(F.count(F.lit(1)).alias("n"))
    parts = catalog.select(
        F.lit(1).cast("bigint").alias("c"), F.lit(0).cast("bigint").alias("r"), F.lit(0).cast("bigint").alias("p")
    ).unionByName(
        per_category.select(
            F.lit(0).cast("bigint").alias("c"), F.lit(1).cast("bigint").alias("r"), F.col("n").alias("p")
        )
    )
    return parts.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("catalog_categories"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("range_categories"),
        F.coalesce(F.sum("p"), F.lit(0)).cast("bigint").alias("range_user_categories"),
    )


def approx_category_users(events: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Per category: a HyperLogLog++ estimate of distinct users and the exact row count.

    The sketch is built map-side and merged after the shuffle, so a hot category costs one small
    sketch per task rather than a set of its users.  At 2% relative standard error, 95% of estimates
    fall within 4% of the exact count.
    """
    return events.groupBy("item_category").agg(
        F.approx_count_distinct("user_id", rsd=relative_error).cast("bigint").alias("users"),
        F.count(F.lit(1)).alias("rows"),
    )
