"""Stream jobs over a folder of tables, each ``(spark, tables_dir)``.

The tables are replayed as file streams: the line and record streams, the behaviour log, and the landed
message log, which carries the same columns a Kafka source delivers (with the Kafka connector the same
transformations run on ``sources.kafka.read_kafka``).  Each job runs its streaming query until the
available input is consumed and returns the sink's content.

Checkpoint and sink lie in a fresh folder of the work root.  The session setting ``marketlens.run`` names a
run instead: its folders stay the same, so the next run of that name goes on where the last one stopped.
Use a name for one set of tables only.  ``marketlens.stream.every`` keeps the queries running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.behavior import measure_counts
from marketlens.functions.json import parse_records_permissive, parse_records_strict
from marketlens.functions.text import split_words
from marketlens.operators import asof as AS
from marketlens.operators import lookup as LK
from marketlens.sources.published import publish, published
from marketlens.sources.kafka import decoded, in_topics, message_records, message_values, read_kafka
from marketlens.sources.streams import table_stream
from marketlens.sources.tables import SCHEMAS, read_parquet, read_table, table_path, write_parquet, write_text_lines
from marketlens.streaming import queries as Q
from marketlens.streaming.cell_index import CellIndex
from marketlens.streaming.sinks import read_batches, read_stored
from marketlens.streaming.tagging import finish_tags, read_tags, start_main_tagging, start_side_landing
from marketlens.plans.text_jobs import json_records_sql
from marketlens.workspace import new_run_dir, stable_dir, tables_dir_key

BATCH_WORDS_SQL = "select batch_start, word, count(*) as total from words group by batch_start, word"
BATCH_RECORDS_SQL = "select batch_start, word, count(*) as total from records group by batch_start, word"
VALUE_COUNTS, WORD_COUNTS = "value string, count bigint", "word string, count bigint"

RUN_CONF = "marketlens.run"


def stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    run = spark.conf.get(RUN_CONF, None)
    base = stable_dir(spark, name, f"named-{run}") if run else new_run_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def batch_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per one-second arrival interval of the line stream, nothing carried between batches."""
    out, ck = stream_dirs(spark, "batch_word_count")

    def compute(batch: DataFrame) -> DataFrame:
        return Q.batch_words(batch, "1 second").groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("count"))

    Q.run(spark, Q.start_per_batch(table_stream(spark, tables_dir, "query_lines"), compute, out, ck))
    return Q.interval_counts(spark, out, "count")


def batch_sql_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A SQL grouping over a per-batch view ``words`` of the line stream, per two-second interval."""
    out, ck = stream_dirs(spark, "batch_sql_word_count")
    Q.run(
        spark,
        Q.start_batch_sql(
            table_stream(spark, tables_dir, "query_lines"),
            lambda batch: Q.batch_words(batch, "2 seconds"),
            BATCH_WORDS_SQL,
            "words",
            out,
            ck,
        )
    )
    return Q.interval_counts(spark, out, "total")


def json_batch_records(batch: DataFrame, interval: str = "2 seconds") -> DataFrame:
    """(batch_start, id, word) of a batch of JSON lines, read permissively."""
    timed = batch.withColumn("batch_start", Q.interval_start("arrived", interval))
    return parse_records_permissive(timed, keep=["batch_start"])


def batch_json_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A SQL count per word field over a per-batch view ``records`` of the JSON stream, per two seconds."""
    out, ck = stream_dirs(spark, "batch_json_word_count")
    Q.run(
        spark,
        Q.start_batch_sql(
            table_stream(spark, tables_dir, "json_lines"), json_batch_records, BATCH_RECORDS_SQL, "records", out, ck
        )
    )
    return Q.interval_counts(spark, out, "total")


def running_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of every word of the line stream; a batch stores changed words, readers get all."""
    out, ck = stream_dirs(spark, "running_word_count")
    words = table_stream(spark, tables_dir, "query_lines").select(F.explode(split_words("value")).alias("value"))
    Q.run(spark, Q.start_running_table(words.groupBy("value").count(), ["value"], VALUE_COUNTS, out, ck))
    return Q.running_table(spark, out, ["value"], VALUE_COUNTS)


def running_json_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count per word field with a strict parser: stops with an error on a bad line."""
    out, ck = stream_dirs(spark, "running_json_count")
    records = parse_records_strict(table_stream(spark, tables_dir, "json_lines"))
    Q.run(spark, Q.start_running_table(records.groupBy("word").count(), ["word"], WORD_COUNTS, out, ck))
    return Q.running_table(spark, out, ["word"], WORD_COUNTS)


def running_user_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user measure counts kept up to date over the behaviour log read as a stream."""
    out, ck = stream_dirs(spark, "running_user_profile")
    events = table_stream(spark, tables_dir, "behavior_log")
    Q.run(spark, Q.start_update_log(events.groupBy("user_id").agg(*measure_counts()), out, ck))
    return Q.current_table(
        spark, out, ["user_id"], "user_id bigint, is_buy bigint, is_car bigint, is_favor bigint, is_browse bigint"
    )


def line_stream_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the line stream unchanged in a table partitioned by arrival hour, exactly once."""
    out, ck = stream_dirs(spark, "line_stream_archive")
    parts = [part("arrived") for part in (F.year, F.month, F.dayofmonth, F.hour)]
    lines = table_stream(spark, tables_dir, "query_lines").withColumn(
        "hour", F.make_timestamp_ntz(*parts, F.lit(0), F.lit(0))
    )
    Q.run(spark, Q.start_append_table(lines, out, ck, ["hour"]))
    return read_stored(spark, out, "seq bigint, arrived timestamp_ntz, value string, hour timestamp_ntz")


# Session setting naming the Kafka brokers; when set, message jobs subscribe to the live topics.
KAFKA_BROKERS_CONF = "marketlens.kafka.bootstrap.servers"
MESSAGES_PER_BATCH = 1_000_000_000


def _messages(
    spark: SparkSession, tables_dir: str, topics: str = "", starting_offsets: str = "earliest"
) -> DataFrame:
    """Message records: from the brokers named in the session when set, else the landed message log.

    Kafka delivers ``timestamp`` with a time zone; it is cast to the zone-less type the log uses.
    """
    brokers = spark.conf.get(KAFKA_BROKERS_CONF, None)
    if brokers:
        live = read_kafka(
            spark, brokers, topics, starting_offsets, maxOffsetsPerTrigger=str(MESSAGES_PER_BATCH)
        )
        return live.withColumn("timestamp", F.col("timestamp").cast("timestamp_ntz"))
    return table_stream(spark, tables_dir, "kafka_messages")


def kafka_replay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of topic 'search-text' from the earliest offset, value as text, appended to a table."""
    out, ck = stream_dirs(spark, "kafka_replay")
    values = message_values(_messages(spark, tables_dir, "search-text"), "search-text")
    Q.run(spark, Q.start_append_table(values, out, ck))
    return read_stored(spark, out, "partition int, offset bigint, value string")


def message_landing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land all topics of the message log in one table, each message once, and account for each partition.

    ``missing`` is the number of offsets between the first and the last that hold no landed message.
    """
    out, ck = stream_dirs(spark, "message_landing")
    messages = _messages(spark, tables_dir).select(*SCHEMAS["kafka_messages"].fieldNames())
    Q.run(spark, Q.start_append_table(messages, out, ck))
    account = read_stored(spark, out, SCHEMAS["kafka_messages"]).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.max("timestamp").alias("last_time"),
    )
    missing = F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")
    return account.select(
        "topic", "partition", "messages", "null_values", "first_offset", "last_offset", missing.alias("missing"), "last_time"
    )


def kafka_subscribe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of the topics 'user-keys,search-text' with key and value as text, in two-second batches."""
    out, ck = stream_dirs(spark, "kafka_subscribe")
    topics = "user-keys,search-text"
    records = message_records(_messages(spark, tables_dir, topics, "latest"), topics)
    Q.run(spark, Q.start_append_table(records, out, ck, trigger={"processingTime": "2 seconds"}))
    return read_stored(spark, out, "topic string, partition int, offset bigint, key string, value string")


def kafka_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per two-second interval of message time over topic 'search-text'."""
    out, ck = stream_dirs(spark, "kafka_word_count")
    texts = (
        _messages(spark, tables_dir, "search-text")
        .where(in_topics("search-text"))
        .select(decoded("value").alias("value"), F.col("timestamp"))
        .where(F.col("value").isNotNull())
    )

    def compute(batch: DataFrame) -> DataFrame:
        words = Q.batch_words(batch, "2 seconds", time="timestamp")
        return words.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("count"))

    Q.run(spark, Q.start_per_batch(texts, compute, out, ck))
    return Q.interval_counts(spark, out, "count")


def kafka_json_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count per word field of the JSON messages of topic 'app-events', tolerating bad ones."""
    out, ck = stream_dirs(spark, "kafka_json_count")
    values = (
        _messages(spark, tables_dir, "app-events")
        .where(in_topics("app-events"))
        .select(decoded("value").alias("value"))
    )
    records = parse_records_permissive(values)
    Q.run(spark, Q.start_running_table(records.groupBy("word").count(), ["word"], WORD_COUNTS, out, ck))
    return Q.running_table(spark, out, ["word"], WORD_COUNTS)


def _user_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        _messages(spark, tables_dir, "user-keys")
        .where(in_topics("user-keys"))
        .select("partition", "offset", decoded("value").alias("row_key"))
    )


LOOKUP_SCHEMA = "partition int, offset bigint, row_key string, result string"


def _cell_index(spark: SparkSession, tables_dir: str) -> CellIndex:
    """The index of these tables' cells, which all runs share, with the cell files that have come by now."""
    index = CellIndex(spark, stable_dir(spark, "cell_index", tables_dir_key(tables_dir)), table_path(tables_dir, "profile_cells"))
    index.refresh()
    return index


def lookup_enrich_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace each streamed user key with its newest 'cf:ok' cell value, or '00' when it has none.

    Each micro-batch first takes new cell files into the index, so it sees the cells as they stand then.
    """
    out, ck = stream_dirs(spark, "lookup_enrich")

    def compute(batch: DataFrame) -> DataFrame:
        return _cell_index(batch.sparkSession, tables_dir).lookup(batch)

    Q.run(spark, Q.start_per_batch(_user_keys(spark, tables_dir), compute, out, ck))
    return read_batches(spark, out, LOOKUP_SCHEMA).drop("batch_id")


def live_lookup_enrich_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich each streamed key with its cell value at the moment the message is processed.

    The value is the newest 'cf:ok' version ('00' when there is none), given with that version.  New cell files
    are taken in before every micro-batch, and stored results keep the value they got.
    """
    out, ck = stream_dirs(spark, "live_lookup_enrich")

    def compute(batch: DataFrame) -> DataFrame:
        return _cell_index(batch.sparkSession, tables_dir).lookup(batch, version_out="result_version")

    Q.run(spark, Q.start_per_batch(_user_keys(spark, tables_dir), compute, out, ck))
    return read_batches(
        spark, out, "partition int, offset bigint, row_key string, result string, result_version bigint"
    ).drop("batch_id")


def latest_cells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest version of every cell of the export."""
    return LK.latest_cells(read_table(spark, tables_dir, "profile_cells"))


def _publish_lines(spark: SparkSession, tags: DataFrame, name: str, tables_dir: str) -> None:
    """Write the tags as text lines to a fresh folder, and let the job's name lead there from now on."""
    path = f"{new_run_dir(spark, name)}/text"
    write_text_lines(tags, "tag", path)
    publish(spark, stable_dir(spark, f"{name}_lines", tables_dir_key(tables_dir)), path)


def newest_lines(spark: SparkSession, name: str, tables_dir: str) -> DataFrame:
    """The text lines of the last run of a tagging job over these tables: they replace those of earlier runs."""
    return spark.read.text(published(spark, stable_dir(spark, f"{name}_lines", tables_dir_key(tables_dir))))


def broadcast_side_tag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag each main record with the number of side records that arrived no later than it.

    The tags are also written as text, a line for each main record; ``newest_lines`` reads the last run's.
    """
    tags = AS.tag_asof(read_table(spark, tables_dir, "main_feed"), read_table(spark, tables_dir, "side_feed"))
    path = f"{new_run_dir(spark, 'broadcast_side_tag')}/tags"
    write_parquet(tags, path)
    landed = read_parquet(spark, path, "seq bigint, tag string")
    _publish_lines(spark, landed, "broadcast_side_tag", tables_dir)
    return landed


def side_tag_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag each record of the streamed main feed with the number of side records that arrived no later.

    A run that reads to the end lands the side feed first.  With ``marketlens.stream.every`` both feeds run side by
    side, and a main record waits until the side feed has passed it.  The tags are also written as text lines
    (see ``newest_lines``).
    """
    out, ck = stream_dirs(spark, "side_tag_stream")
    side, main = table_stream(spark, tables_dir, "side_feed"), table_stream(spark, tables_dir, "main_feed")
    live = spark.conf.get(Q.EVERY_CONF, None) is not None
    landing = start_side_landing(side, f"{out}/side", f"{ck}/side")
    if live:
        Q.run_together(landing, start_main_tagging(main, f"{out}/side", f"{out}/tags", f"{ck}/main"))
    else:
        Q.run_to_end(landing)
        Q.run_to_end(start_main_tagging(main, f"{out}/side", f"{out}/tags", f"{ck}/main", wait=False))
        finish_tags(spark, f"{out}/side", f"{out}/tags")
    tags = read_tags(spark, f"{out}/tags")
    _publish_lines(spark, tags, "side_tag_stream", tables_dir)
    return tags


def side_snapshot_tag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag each main record with the total number of side records."""
    side_rows = read_table(spark, tables_dir, "side_feed").count()
    return AS.tag_snapshot(read_table(spark, tables_dir, "main_feed"), side_rows)


# DuckDB statements stating what the jobs above return.
_WORDS_OF = """CASE WHEN {v} = '' THEN ['']
              WHEN rtrim({v}, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim({v}, ' '), ' ') END"""


def _interval_start_sql(col: str, micros: int) -> str:
    return f"make_timestamp(epoch_us({col}) - epoch_us({col}) % {micros})"


BATCH_WORD_COUNT_SQL = f"""
WITH w AS (SELECT {_interval_start_sql("arrived", 1_000_000)} AS batch_start,
                  unnest({_WORDS_OF.format(v="value")}) AS word FROM query_lines)
SELECT batch_start, word, count(*) AS count FROM w GROUP BY batch_start, word
"""

BATCH_SQL_WORD_COUNT_SQL = f"""
WITH w AS (SELECT {_interval_start_sql("arrived", 2_000_000)} AS batch_start,
                  unnest({_WORDS_OF.format(v="value")}) AS word FROM query_lines)
SELECT batch_start, word, count(*) AS total FROM w GROUP BY batch_start, word
"""

RUNNING_WORD_COUNT_SQL = f"""
WITH w AS (SELECT unnest({_WORDS_OF.format(v="value")}) AS value FROM query_lines)
SELECT value, count(*) AS count FROM w GROUP BY value
"""

LINE_STREAM_ARCHIVE_SQL = "SELECT seq, arrived, value, date_trunc('hour', arrived) AS hour FROM query_lines"

KAFKA_REPLAY_SQL = """
SELECT partition, "offset", decode(value) AS value FROM kafka_messages WHERE topic = 'search-text'
"""

MESSAGE_LANDING_SQL = """
SELECT topic, partition, count(*) AS messages, count(*) FILTER (WHERE value IS NULL) AS null_values,
       min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing, max(timestamp) AS last_time
FROM kafka_messages GROUP BY topic, partition
"""

KAFKA_SUBSCRIBE_SQL = """
SELECT topic, partition, "offset", decode(key) AS key, decode(value) AS value
FROM kafka_messages WHERE topic IN ('user-keys', 'search-text')
"""

KAFKA_WORD_COUNT_SQL = f"""
WITH m AS (SELECT timestamp, decode(value) AS v FROM kafka_messages
           WHERE topic = 'search-text' AND value IS NOT NULL),
w AS (SELECT {_interval_start_sql("timestamp", 2_000_000)} AS batch_start,
             unnest({_WORDS_OF.format(v="v")}) AS word FROM m)
SELECT batch_start, word, count(*) AS count FROM w GROUP BY batch_start, word
"""

LATEST_CELLS_SQL = """
SELECT row_key, family, qualifier, arg_max(value, version) AS value, max(version) AS version
FROM profile_cells GROUP BY row_key, family, qualifier
"""

LOOKUP_ENRICH_SQL = """
WITH k AS (SELECT partition, "offset", decode(value) AS row_key FROM kafka_messages WHERE topic = 'user-keys'),
c AS (SELECT row_key, arg_max(value, version) AS v FROM profile_cells
      WHERE family = 'cf' AND qualifier = 'ok' GROUP BY row_key)
SELECT k.partition, k."offset", k.row_key, coalesce(c.v, '00') AS result
FROM k LEFT JOIN c ON c.row_key = k.row_key
"""

LIVE_LOOKUP_ENRICH_SQL = """
WITH k AS (SELECT partition, "offset", decode(value) AS row_key FROM kafka_messages WHERE topic = 'user-keys'),
c AS (SELECT row_key, arg_max(value, version) AS v, max(version) AS version FROM profile_cells
      WHERE family = 'cf' AND qualifier = 'ok' GROUP BY row_key)
SELECT k.partition, k."offset", k.row_key, coalesce(c.v, '00') AS result, c.version AS result_version
FROM k LEFT JOIN c ON c.row_key = k.row_key
"""

BROADCAST_SIDE_TAG_SQL = """
SELECT m.seq, m.value || '----' || (SELECT count(*) FROM side_feed s WHERE s.arrived <= m.arrived) AS tag
FROM main_feed m
"""

SIDE_SNAPSHOT_TAG_SQL = "SELECT seq, value || '----' || (SELECT count(*) FROM side_feed) AS tag FROM main_feed"

BATCH_JSON_WORD_COUNT_SQL = f"""
WITH r AS ({json_records_sql(
    "SELECT " + _interval_start_sql("arrived", 2_000_000) + " AS batch_start, value AS v FROM json_lines",
    "batch_start",
)})
SELECT batch_start, word, count(*) AS total FROM r GROUP BY batch_start, word
"""

KAFKA_JSON_COUNT_SQL = f"""
WITH r AS ({json_records_sql("SELECT decode(value) AS v FROM kafka_messages WHERE topic = 'app-events'", "")})
SELECT word, count(*) AS count FROM r GROUP BY word
"""
