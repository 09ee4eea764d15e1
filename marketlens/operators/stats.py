"""Correlation matrices returned as (i, j, value) rows.

Pearson is one aggregate pass of sample covariances and standard deviations (partial aggregation per
task, so it costs one small row per task regardless of the row count); the d x d result is then unfolded
into rows by an ``explode`` inside the same plan.  Spearman is the same over ranks.  Each component's
values are counted before they are ranked, so a tie is one row however many rows share it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.running import running_sum


def pearson_rows(df: DataFrame, columns: list[Column], names: list | None = None) -> DataFrame:
    """Sample Pearson correlation of every ordered pair of ``columns`` as rows (i, j, value).

    The diagonal is 1.0; off the diagonal the value is null when either side is constant.
    """
    d = len(columns)
    names = list(range(d)) if names is None else list(names)
    # Rounding can leave a constant column with a small deviation, so its extremes tell.
    aggs = [F.when(F.min(c) < F.max(c), F.stddev_samp(c)).alias(f"s{i}") for i, c in enumerate(columns)]
    aggs += [
        F.covar_samp(columns[i], columns[j]).alias(f"c{i}_{j}") for i in range(d) for j in range(i + 1, d)
    ]
    stats = df.agg(*aggs)

    def value(i: int, j: int) -> Column:
        if i == j:
            return F.lit(1.0)
        a, b = min(i, j), max(i, j)
        si, sj = F.col(f"s{a}"), F.col(f"s{b}")
        return F.when((si != 0) & (sj != 0), F.col(f"c{a}_{b}") / (si * sj))

    # The d x d values as one array; (i, j) follow from each value's position, which keeps the unfolding
    # a single simple generator instead of d x d struct expressions.
    values = F.array(*[value(i, j) for i in range(d) for j in range(d)])
    labels = F.array(*[F.lit(n) for n in names])
    cells = stats.select(F.posexplode(values).alias("_p", "value"))
    return cells.select(
        labels[(F.col("_p") / F.lit(d)).cast("int")].alias("i"),
        labels[F.col("_p") % F.lit(d)].alias("j"),
        "value",
    )


def pearson_matrix(df: DataFrame, features: str = "features", dimension: int | None = None) -> DataFrame:
    """Pearson correlation between every pair of components of an array column; null arrays skipped."""
    kept = df.where(F.col(features).isNotNull())
    d = dimension if dimension is not None else kept.select(F.max(F.size(features))).first()[0]
    return pearson_rows(kept, [F.col(features).getItem(k) for k in range(d)])


def average_ranks(values: DataFrame) -> DataFrame:
    """(component, value, rank) of each distinct value of a frame (component, value).

    Tied values share the average of their ranks, which start at 1.
    """
    ties = values.groupBy("component", "value").agg(F.count(F.lit(1)).alias("n"))
    ranked = running_sum(ties, "n", ["value"], "last_rank", ["component"])
    return ranked.select("component", "value", (F.col("last_rank") - (F.col("n") - 1) / 2).alias("rank"))


def spearman_matrix(df: DataFrame, features: str = "features", dimension: int | None = None) -> DataFrame:
    """Spearman rank correlation between every pair of components of an array column as rows (i, j, value).

    Rows whose array is null, or lacks a component or holds NaN in it, are skipped.  The diagonal is 1.0; off the diagonal the
    value is null when either component is constant.
    """
    d = dimension if dimension is not None else df.select(F.max(F.size(features))).first()[0] or 0
    if d < 1:
        return df.sparkSession.createDataFrame([], "i int, j int, value double")
    parts = [F.get(F.col(features), F.lit(k)) for k in range(d)]
    rows = df.select(*[part.alias(f"v{k}") for k, part in enumerate(parts)]).dropna("any")
    rows = rows.select(F.monotonically_increasing_id().alias("row"), F.array(*rows.columns).alias("parts"))
    values = rows.select("row", F.posexplode("parts").alias("component", "value"))
    ranked = values.join(average_ranks(values.drop("row")), ["component", "value"])
    # One join serves all components; a row's ranks are then put together again in their order.
    whole = ranked.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("component", "rank"))).alias("ranks"))
    return pearson_rows(whole, [F.col("ranks")[k]["rank"] for k in range(d)])
