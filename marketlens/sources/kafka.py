"""Kafka topics as streams, and decoding of message records.

``read_kafka`` needs the Spark Kafka connector on the classpath.  Every transformation here works on any
DataFrame with Kafka's columns (topic, partition, offset, key, value, timestamp, timestampType), so the
same jobs also replay a landed message log read with ``table_stream``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def topic_list(topics: str | list[str]) -> list[str]:
    """Topics from a comma-separated string or a list; names are kept exactly (case-sensitive)."""
    if isinstance(topics, str):
        topics = topics.split(",")
    return [t for t in topics if t != ""]


def kafka_options(
    brokers: str, topics: str | list[str], starting_offsets: str = "latest", **extra: str
) -> dict[str, str]:
    """Source options: brokers, subscribed topics and where a first start begins.

    Offsets after the first start come from the query's checkpoint, not from the consumer group, so the
    consumer settings ``auto.offset.reset`` and ``enable.auto.commit`` are not used.  Without ``topics``
    all topics are read, but for the broker's own, whose names start with two underscores.
    """
    names = topic_list(topics)
    opts = {"kafka.bootstrap.servers": brokers, "startingOffsets": starting_offsets}
    opts |= {"subscribe": ",".join(names)} if names else {"subscribePattern": "(?!__).*"}
    opts.update(extra)
    return opts


def read_kafka(
    spark: SparkSession, brokers: str, topics: str | list[str], starting_offsets: str = "latest", **extra: str
) -> DataFrame:
    """Subscribe to topics as a stream of message records."""
    options = kafka_options(brokers, topics, starting_offsets, **extra)
    return spark.readStream.format("kafka").options(**options).load()


def in_topics(topics: str | list[str]) -> Column:
    return F.col("topic").isin(topic_list(topics))


def decoded(col: str) -> Column:
    """Bytes decoded from UTF-8 to text; null stays null."""
    return F.col(col).cast("string")


def message_values(messages: DataFrame, topics: str | list[str] | None = None) -> DataFrame:
    """(partition, offset, value as text) of the messages of ``topics`` (all when None)."""
    df = messages if topics is None else messages.where(in_topics(topics))
    return df.select("partition", "offset", decoded("value").alias("value"))


def message_records(messages: DataFrame, topics: str | list[str] | None = None) -> DataFrame:
    """(topic, partition, offset, key, value) with key and value as text."""
    df = messages if topics is None else messages.where(in_topics(topics))
    return df.select("topic", "partition", "offset", decoded("key").alias("key"), decoded("value").alias("value"))
