"""Quality rules: reject documents that are odd for their language and source.

Four statistics of each text form a vector.  For each language and source, the minimum covariance
determinant method estimates the mean and covariance of the most concentrated three quarters of the
vectors, so that junk cannot hide by widening the estimate.  A document goes if its Mahalanobis distance
from that mean is too large.  All of it is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import BLANKS, documents, landed

#: Usual spread of each transformed statistic among good texts.  It keeps estimates sound where most
#: texts of a group have the same value, or where a group has few texts.
SPREAD = {"word_length": 0.08, "symbols": 0.3, "dup_lines": 0.15, "repeats": 0.12}
AXES = tuple(SPREAD)


def repeated_words(words: Column) -> tuple[Column, Column]:
    """Two steps that give the positions of windows of three words found again in the same array.

    The first makes an array of the windows' hashes and positions, sorted so that equal windows are
    neighbours.  The second, over a column holding that array, gives the sorted positions of all windows
    with an equal neighbour.
    """
    windows = F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))

    def key(word: Column, i: Column) -> Column:
        return F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("window"), i.alias("at"))

    def place(keys: Column) -> Column:
        def same(k: Column, j: Column) -> Column:
            return F.coalesce(k["window"] == F.get(keys, j)["window"], F.lit(False))

        again = F.filter(keys, lambda k, j: same(k, j + 1) | same(k, j - 1))
        return F.sort_array(F.transform(again, lambda k: k["at"]))

    return F.sort_array(F.transform(windows, key)), place


def text_statistics(docs: DataFrame) -> DataFrame:
    """Every document with counts over its whole text; a null text counts as empty.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, characters common in markup and
    code; ``n_lines`` with a word and ``n_dup_lines`` equal to an earlier one; ``n_repeat_words``, the
    words in windows of three that the text holds more than once.  The new columns replace any of the
    same name.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words, places = F.col("_words"), F.col("_places")
    counted = docs.withColumns(
        {
            "_words": F.array_remove(F.split(text, BLANKS), ""),
            "_lines": F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]"))),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        }
    ).withColumns(
        {
            "n_words": F.size(words).cast("long"),
            "word_chars": F.length(F.array_join(words, "")).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        }
    )
    keys, place = repeated_words(words)
    counted = counted.withColumn("_keys", keys).withColumn("_places", place(F.col("_keys")))
    # Each window covers three words, less those that the next one covers.
    steps = F.transform(places, lambda p, j: F.least(F.lit(3), F.coalesce(F.get(places, j + 1) - p, F.lit(3))))
    return counted.withColumn("n_repeat_words", F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)).drop(
        "_words", "_lines", "_keys", "_places"
    )


def _vector() -> dict[str, Column]:
    """The transformed statistics; the added constants damp the chance of short texts."""
    n = F.col("n_words")
    return {
        "word_length": F.log((F.col("word_chars") + 60) / (n + 10)),
        "symbols": F.log1p(100 * F.col("n_symbols") / (n + 50)),
        "dup_lines": F.sqrt(F.col("n_dup_lines") / (F.col("n_lines") + 10)),
        "repeats": F.sqrt(F.col("n_repeat_words") / (n + 50)),
    }


def _distance(mean: dict[str, Column], root: dict[tuple[int, int], Column]) -> Column:
    """Squared Mahalanobis distance, by forward substitution with the covariance's Cholesky root."""
    solved: list[Column] = []
    for i, axis in enumerate(AXES):
        rest = F.col(axis) - mean[axis]
        for j in range(i):
            rest = rest - root[i, j] * solved[j]
        solved.append(rest / root[i, i])
    return sum((z * z for z in solved), F.lit(0.0))


def _estimates(rows: DataFrame, weight: float = 20.0) -> DataFrame:
    """Mean and Cholesky root of the covariance of each group; ``SPREAD`` counts as ``weight`` rows."""
    pairs = [(i, j) for i in range(len(AXES)) for j in range(i + 1)]
    sums = rows.groupBy("_group").agg(
        F.count("*").alias("n"),
        *[F.avg(a).alias(f"mean_{a}") for a in AXES],
        *[F.covar_pop(AXES[i], AXES[j]).alias(f"cov_{i}_{j}") for i, j in pairs],
    )
    for i, j in pairs:
        prior = SPREAD[AXES[i]] ** 2 if i == j else 0.0
        rest = (F.col(f"cov_{i}_{j}") * F.col("n") + weight * prior) / (F.col("n") + weight)
        if i == j:
            rest = rest + prior / 4  # the covariance of a concentrated part is too small
        for k in range(j):
            rest = rest - F.col(f"root_{i}_{k}") * F.col(f"root_{j}_{k}")
        sums = sums.withColumn(f"root_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"root_{j}_{j}"))
    return sums.drop("n", *[f"cov_{i}_{j}" for i, j in pairs])


def outlier_distances(stats: DataFrame, steps: int = 3, part: float = 0.75) -> DataFrame:
    """Add ``distance``: how odd each document is among those of its ``lang`` and ``source``.

    ``stats`` is read several times and should be a stored table.  The search starts from the medians
    with the usual spreads.  Each step takes the ``part`` of a group nearest to its estimate and
    estimates anew from it, which never widens the covariance.  Null languages and sources are groups
    of their own.  Estimates and limits are stored, a row for each group, so that Spark knows their size
    and broadcasts them while they are small: then no document is shuffled to its group.
    """
    key = F.to_json(F.struct("lang", "source"))
    rows = stats.withColumns({"_group": key, **_vector()})
    pairs = [(i, j) for i in range(len(AXES)) for j in range(i + 1)]
    now = rows.groupBy("_group").agg(
        *[F.percentile_approx(a, 0.5, 1000).alias(f"mean_{a}") for a in AXES],
        *[F.lit(SPREAD[AXES[i]] if i == j else 0.0).alias(f"root_{i}_{j}") for i, j in pairs],
    )
    distance = _distance({a: F.col(f"mean_{a}") for a in AXES}, {(i, j): F.col(f"root_{i}_{j}") for i, j in pairs})
    for _ in range(steps):
        near = rows.join(landed(now, "outliers"), "_group").select("_group", *AXES, distance.alias("_distance"))
        limit = near.groupBy("_group").agg(F.percentile_approx("_distance", part, 1000).alias("_limit"))
        now = _estimates(near.join(landed(limit, "outliers"), "_group").where("_distance <= _limit"))
    found = rows.join(landed(now, "outliers"), "_group").withColumn("distance", F.sqrt(distance))
    return found.drop("_group", *AXES, *[f"mean_{a}" for a in AXES], *[f"root_{i}_{j}" for i, j in pairs])


def judge_documents(stats: DataFrame, most: float = 10.0) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to a stored table of statistics.

    Texts of under 50 words, and those with more than half of their words in repeated windows, fail at
    once and take no part in the estimates.  Of the others, those at a ``distance`` over ``most`` go.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    marked = stats.drop("distance", "kept").withColumn("base_failed", failed)
    judged = outlier_distances(marked.where(~F.col("base_failed"))).withColumn("kept", F.col("distance") <= most)
    rest = marked.where("base_failed").withColumns({"distance": F.lit(None).cast("double"), "kept": F.lit(False)})
    return judged.unionByName(rest)


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that the quality rules keep, with their own columns.  Rows with the same
    ``doc_id``, or all those without one, stay if one of them is kept."""
    stats = text_statistics(docs.select("doc_id", "lang", "source", "text")).drop("text")
    kept = judge_documents(landed(stats, "quality")).where("kept").select(F.col("doc_id").alias("_kept"))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text statistics of every document, and whether the quality rules keep it."""
    docs = documents(spark, tables_dir).select("doc_id", "lang", "source", "text")
    return judge_documents(landed(text_statistics(docs).drop("text"), "quality")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )
