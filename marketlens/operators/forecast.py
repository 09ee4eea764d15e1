"""Forecast which items a user buys next day from what they did with them on the two days before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.behavior import DEFAULT_CODES

DAYS_BEFORE = 2
FEATURES = [f"{measure}_{ago}" for measure in DEFAULT_CODES for ago in range(1, DAYS_BEFORE + 1)] + ["hours_ago"]


def pair_days(events: DataFrame, codes: dict[str, int] | None = None) -> DataFrame:
    """One row for each day and each user-item pair with an action on one of the two days before it.

    The features are the logarithms of each action's counts on those days, and the hours from the last
    action to the day.  ``bought`` tells whether the pair was bought on the day itself.  Each action is
    dealt to the days that it says something about, so that one scan and one shuffle serve all days.  Rows
    without a time are left out.
    """
    codes = codes or DEFAULT_CODES
    code, ago = F.col("behavior_type"), F.col("ago")
    dealt = (
        events.where(F.col("time").isNotNull())
        .select("user_id", "item_id", "behavior_type", "time", F.explode(F.sequence(F.lit(0), F.lit(DAYS_BEFORE))).alias("ago"))
        .withColumn("day", F.date_add(F.to_date("time"), ago))
    )
    counts = [
        F.log1p(F.count_if((ago == n) & (code == k))).alias(f"{measure}_{n}")
        for measure, k in codes.items()
        for n in range(1, DAYS_BEFORE + 1)
    ]
    return (
        dealt.groupBy("day", "user_id", "item_id")
        .agg(
            *counts,
            F.max(F.when(ago > 0, F.col("time"))).alias("last"),
            (F.count_if((ago == 0) & (code == codes["is_buy"])) > 0).alias("bought"),
        )
        .where(F.col("last").isNotNull())
        .withColumn("hours_ago", (F.datediff("day", "last") * 24 - F.hour("last")).cast("double"))
        .drop("last")
    )


def forecast_pipeline() -> Pipeline:
    """A logistic regression without a penalty, so that its mean probability is the share of purchases."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", weightCol="pairs", maxIter=50),
        ]
    )


def rows_before(pairs: DataFrame, first: dt.date, day: dt.date) -> DataFrame:
    """Training rows for a forecast of ``day``: earlier days only, from ``first`` on.

    Most pairs have a few actions and agree in all features.  Such ``pairs`` are one row with their number as
    weight, which gives the same model from far fewer rows.
    """
    rows = pairs.where((F.col("day") >= F.lit(first)) & (F.col("day") < F.lit(day)))
    return rows.groupBy(*FEATURES, F.col("bought").cast("double").alias("label")).agg(F.count("*").cast("double").alias("pairs"))
