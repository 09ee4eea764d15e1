"""Text features: line tokens, review tokens, hashed term counts, hashed and per-term TF-IDF.

Everything runs in the JVM: MLlib's ``Tokenizer`` (lower case, split at each whitespace character) and
``HashingTF`` (MurmurHash3 x86 32-bit of the UTF-8 bytes, seed 42, non-negative modulo the bucket
count), and plain aggregates for document frequencies.
"""

from __future__ import annotations

from pyspark.ml.feature import IDF, HashingTF, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import split_words


def line_tokens(lines: DataFrame, key: str = "seq", value: str = "value") -> DataFrame:
    """One row per space-separated token: the line's key, the 0-based position and the word."""
    return lines.select(key, F.posexplode(split_words(value)).alias("pos", "word"))


def tokenize(docs: DataFrame, text: str = "text", out: str = "words") -> DataFrame:
    """Add the lower-cased whitespace tokens of ``text`` (rows with null text are dropped)."""
    return Tokenizer(inputCol=text, outputCol=out).transform(docs.where(F.col(text).isNotNull()))


def review_tokens(reviews: DataFrame, key: str = "review_id", text: str = "text") -> DataFrame:
    """One row per token of each non-null text: key, 0-based position, token."""
    return tokenize(reviews.select(key, text), text).select(
        key, F.posexplode("words").alias("pos", "token")
    )


def hashed_term_counts(
    reviews: DataFrame, num_features: int = 1000, key: str = "review_id", text: str = "text"
) -> DataFrame:
    """Per document and hash bucket with at least one token: the token count in that bucket.

    The hashing runs per document inside the scan's stage (no shuffle), and only the buckets that the
    sparse count vector holds become rows.
    """
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features).transform(
        tokenize(reviews.select(key, text), text)
    )
    return (
        tf.select(key, F.unwrap_udt("tf").alias("tf"))
        .select(key, F.inline(F.arrays_zip("tf.indices", "tf.values")).alias("bucket", "tf"))
        .select(key, F.col("bucket").cast("int"), F.col("tf").cast("bigint"))
    )


def hashed_tfidf(
    reviews: DataFrame,
    num_features: int = 20,
    key: str = "review_id",
    text: str = "text",
    materialize: bool = True,
) -> DataFrame:
    """Per document and bucket with tf > 0: ``tf * ln((m + 1) / (df + 1))``, m the document count.

    ``IDF.fit`` is one distributed aggregation of per-bucket document frequencies; the weights are then a
    projection.  A weight can be 0 when every document has the bucket.
    """
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features).transform(
        tokenize(reviews.select(key, text), text)
    )
    if tf.isEmpty():
        key_type = reviews.schema[key].dataType.simpleString()
        return tf.sparkSession.createDataFrame([], f"{key} {key_type}, bucket int, weight double")
    # IDF.fit and the transform both read the count vectors; checkpointing them tokenises the text once.
    tf = tf.select(key, "tf")
    if materialize:
        tf = tf.checkpoint(eager=True)
    weighted = IDF(inputCol="tf", outputCol="tfidf").fit(tf).transform(tf)
    return (
        weighted.select(
            key,
            F.posexplode(
                F.arrays_zip(
                    vector_to_array(F.col("tf")).alias("tf"), vector_to_array(F.col("tfidf")).alias("w")
                )
            ).alias("bucket", "z"),
        )
        .where(F.col("z.tf") > 0)
        .select(key, F.col("bucket").cast("int"), F.col("z.w").alias("weight"))
    )


def term_tfidf(
    reviews: DataFrame, key: str = "review_id", text: str = "text", materialize: bool = True
) -> DataFrame:
    """Exact per-term TF-IDF without hashing: ``tf * ln((m + 1) / (df + 1))`` per (document, term).

    Term frequencies are one aggregate over (document, term); document frequencies a second aggregate
    over its output; the two meet in an equi-join on the term, where adaptive execution can broadcast the
    vocabulary when it is small or split a very common term's partition when it is not.
    """
    docs = reviews.select(key, text).where(F.col(text).isNotNull())
    m = docs.count()
    tf = (
        tokenize(docs, text)
        .select(key, F.explode("words").alias("term"))
        .groupBy(key, "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )
    # Both the document frequencies and the final join read the term frequencies; a reliable
    # checkpoint tokenises the text once instead of once per branch.
    if materialize:
        tf = tf.checkpoint(eager=True)
    df_ = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return tf.join(df_, "term").select(
        key,
        "term",
        "tf",
        (F.col("tf") * F.log(F.lit(float(m + 1)) / (F.col("df") + F.lit(1.0)))).alias("weight"),
    )


def sentiment_by_category(judged: DataFrame, items: DataFrame) -> DataFrame:
    """Per item category: ``reviews``, those ``labelled``, and those ``positive``.

    ``judged`` has ``item_id`` and the flags ``labelled`` and ``positive`` of each review.  A review counts in each
    category of its item; items without one form the null category.  Reviews are added up by item before the join.
    """
    names = ["reviews", "labelled", "positive"]
    by_item = judged.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if("labelled").alias("labelled"), F.count_if("positive").alias("positive")
    )
    categories = items.select("item_id", "item_category").distinct()
    return by_item.join(categories, "item_id", "left").groupBy("item_category").agg(*[F.sum(n).alias(n) for n in names])
