"""Labelled training sets from the behaviour log, and a reproducible train/test assignment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.behavior import DEFAULT_CODES, MEASURES, behavior_weights, day_range, on_day

FEATURE_START = "2014-11-18"
LABEL_DAY = "2014-11-20"
TRAINING_COLUMNS = ["user_id", "item_id", *MEASURES, "label"]


def training_set(
    events: DataFrame,
    start: str | dt.date = FEATURE_START,
    label_day: str | dt.date = LABEL_DAY,
    buy_code: int = 4,
    codes: dict[str, int] | None = None,
    max_label: bool = False,
) -> DataFrame:
    """Feature-period rows (days in [start, label_day)) labelled with the pair's label-day outcome.

    Each feature row carries its action's weight in one measure.  A pair gets label 1 if it was bought on
    the label day and label 0 if it had any other label-day action; both can hold, giving the row twice.
    A pair with no label-day row gets 0.  Result rows are distinct.  With ``max_label=True`` a pair
    labelled both ways keeps only its label-1 rows (one label per row).

    One scan and one shuffle: each pair's actions and labels are kept as bits of two numbers, combined
    before the shuffle, and the bits that are set give the distinct rows.
    """
    codes = codes or DEFAULT_CODES
    known = sorted(set(codes.values()))
    actions = [*known, known[0] - 1]  # the last stands for every other code
    action_bit = F.lit(1 << len(known))
    for k, code in enumerate(known):
        action_bit = F.when(F.col("behavior_type") == F.lit(code), F.lit(1 << k)).otherwise(action_bit)
    label_bit = F.when(F.col("behavior_type") == F.lit(buy_code), F.lit(2)).otherwise(F.lit(1))

    in_features, in_labels = _periods(start, label_day)
    pairs = (
        events.where(in_features | in_labels)
        .groupBy("user_id", "item_id")
        .agg(
            F.bit_or(F.when(in_features, action_bit)).alias("_actions"),
            F.bit_or(F.when(in_labels & _has_ids(), label_bit)).alias("_labels"),
        )
        .where(F.col("_actions").isNotNull())
    )
    labels = F.coalesce(F.col("_labels"), F.lit(1))
    if max_label:
        labels = F.when(labels >= 2, F.lit(2)).otherwise(F.lit(1))
    w = behavior_weights("_action", codes)
    return (
        pairs.select("user_id", "item_id", _set_bits(F.col("_actions"), actions).alias("_action"), labels.alias("_labels"))
        .select("user_id", "item_id", "_action", _set_bits(F.col("_labels"), [0, 1]).alias("label"))
        .select("user_id", "item_id", *[w[m].alias(m) for m in MEASURES], "label")
    )


def _has_ids() -> Column:
    """Rows that lack an id are no pair: such label-day rows say nothing about such feature rows."""
    return F.col("user_id").isNotNull() & F.col("item_id").isNotNull()


def _periods(start: str | dt.date, label_day: str | dt.date) -> tuple[Column, Column]:
    return day_range("time", start, label_day, "left"), on_day("time", label_day)


def _set_bits(mask: Column, values: list[int]) -> Column:
    """One row for each bit of ``mask`` that is set, holding the value at the bit's place in ``values``."""
    return F.explode(F.filter(F.array(*[F.lit(v) for v in values]), lambda _, place: F.getbit(mask, place) == 1))


def training_set_by_pair(
    events: DataFrame,
    start: str | dt.date = FEATURE_START,
    label_day: str | dt.date = LABEL_DAY,
    buy_code: int = 4,
    codes: dict[str, int] | None = None,
) -> DataFrame:
    """One row per (user, item) seen in the feature days: summed weights and whether bought on the label day.

    One scan and one shuffle of the pairs' partial sums.
    """
    in_features, in_labels = _periods(start, label_day)
    w = behavior_weights("behavior_type", codes)
    bought = F.count_if(in_labels & _has_ids() & (F.col("behavior_type") == F.lit(buy_code))) > 0
    return (
        events.where(in_features | in_labels)
        .groupBy("user_id", "item_id")
        .agg(
            *[F.sum(F.when(in_features, w[m])).cast("bigint").alias(m) for m in MEASURES],
            bought.cast("int").alias("label"),
        )
        .where(F.col(MEASURES[0]).isNotNull())
    )


def positive_examples(training: DataFrame) -> DataFrame:
    """Training rows labelled 1."""
    return training.where(F.col("label") == 1)


def holdout_flag(columns: list[str], seed: int = 12345, test_fraction: float = 0.1):
    """A boolean column: True for about ``test_fraction`` of rows, decided by the row's values and the seed.

    The MD5 digest of ``seed|value|value|...`` (values as text) is read as a fraction of 2^32 from its
    first eight hex digits; equal rows always land on the same side, the answer does not depend on
    partitioning, file order or retries, and any SQL engine with ``md5`` can recompute it.
    """
    text = F.concat_ws("|", F.lit(str(seed)), *[F.col(c).cast("string") for c in columns])
    unit = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / float(1 << 32)
    return unit < F.lit(test_fraction)


def training_split(training: DataFrame, seed: int = 12345, test_fraction: float = 0.1) -> DataFrame:
    """Every training row with ``is_test``, a reproducible ~``test_fraction`` hold-out flag."""
    return training.withColumn("is_test", holdout_flag(training.columns, seed, test_fraction))



def random_holdout(training: DataFrame, seed: int = 12345, test_fraction: float = 0.1) -> tuple[DataFrame, DataFrame]:
    """(train, test) by ``randomSplit``: random per row, but the assignment can change when the input's
    partitioning changes; prefer :func:`training_split` when reruns must hold out the same rows."""
    train, test = training.randomSplit([1.0 - test_fraction, test_fraction], seed)
    return train, test
