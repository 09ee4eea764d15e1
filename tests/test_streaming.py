"""Streams: two batches, restarts from the checkpoint, idempotent batch writes, lookups and as-of tags."""

from __future__ import annotations

import datetime as dt
import os
import random
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlens.functions.behavior import measure_counts
from marketlens.functions.text import split_words
from marketlens.operators import asof as AS
from marketlens.operators import behavior as B
from marketlens.operators import lookup as LK
from marketlens.sources.kafka import kafka_options, message_records, message_values, topic_list
from marketlens.sources.streams import parquet_stream
from marketlens.sources.tables import BEHAVIOR_SCHEMA, LINE_SCHEMA
from marketlens.streaming import queries as Q
from marketlens.streaming.sinks import read_batches, read_newest, write_batch

T0 = dt.datetime(2014, 12, 18, 20, 0, 0)


def _land(folder: str, name: str, rows: list[dict], schema: pa.Schema) -> None:
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, name))
    time.sleep(0.05)


LINE_ARROW = pa.schema([("seq", pa.int64()), ("arrived", pa.timestamp("us")), ("value", pa.string())])


def _lines(seq0: int, texts: list[str], second: int) -> list[dict]:
    return [
        {"seq": seq0 + i, "arrived": T0 + dt.timedelta(seconds=second, milliseconds=10 * i), "value": t}
        for i, t in enumerate(texts)
    ]


def _word_counts(batch):
    return Q.batch_words(batch, "1 second").groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("count"))


def test_per_batch_counts_survive_a_restart(spark, scratch):
    src, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    _land(src, "a.parquet", _lines(0, ["a b a"], 0), LINE_ARROW)
    Q.run_to_end(Q.start_per_batch(parquet_stream(spark, src, LINE_SCHEMA, 1), _word_counts, out, ck))
    _land(src, "b.parquet", _lines(1, ["b c"], 1), LINE_ARROW)
    Q.run_to_end(Q.start_per_batch(parquet_stream(spark, src, LINE_SCHEMA, 1), _word_counts, out, ck))
    stored = read_batches(spark, out).collect()
    per_batch = {}
    for r in stored:
        per_batch.setdefault(r.batch_id, {})[r.word] = r["count"]
    assert per_batch == {0: {"a": 2, "b": 1}, 1: {"b": 1, "c": 1}}
    totals = {r.word: r["count"] for r in Q.interval_counts(spark, out).groupBy("word").agg(F.sum("count").alias("count")).collect()}
    assert totals == {"a": 2, "b": 2, "c": 1}


def test_running_counts_resume_without_double_counting(spark, scratch):
    src, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"

    def start():
        words = parquet_stream(spark, src, LINE_SCHEMA, 1).select(F.explode(split_words("value")).alias("value"))
        return Q.start_complete_table(words.groupBy("value").count(), out, ck)

    _land(src, "a.parquet", _lines(0, ["a b a", "", "  "], 0), LINE_ARROW)
    Q.run_to_end(start())
    _land(src, "b.parquet", _lines(3, ["b c", "A"], 1), LINE_ARROW)
    Q.run_to_end(start())
    got = {r.value: r["count"] for r in read_newest(spark, out).collect()}
    assert got == {"a": 2, "b": 2, "c": 1, "": 1, "A": 1}


def test_replayed_batch_replaces_its_output(spark, scratch):
    df = spark.createDataFrame([("x", 1)], "word string, count bigint")
    write_batch(df, f"{scratch}/t", 5)
    write_batch(df, f"{scratch}/t", 5)
    write_batch(df, f"{scratch}/t", 6)
    assert read_batches(spark, f"{scratch}/t").count() == 2


def test_batch_sql_runs_in_the_batch_session(spark, scratch):
    src, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    _land(src, "a.parquet", _lines(0, ["x y x"], 0) + _lines(9, ["y"], 3), LINE_ARROW)
    sql = "select batch_start, word, count(*) as total from words group by batch_start, word"
    Q.run_to_end(
        Q.start_batch_sql(
            parquet_stream(spark, src, LINE_SCHEMA), lambda b: Q.batch_words(b, "2 seconds"), sql, "words", out, ck
        )
    )
    got = {(r.batch_start.second, r.word): r.total for r in Q.interval_counts(spark, out, "total").collect()}
    assert got == {(0, "x"): 2, (0, "y"): 1, (2, "y"): 1}
    assert not spark.catalog.tableExists("words")


BEHAVIOR_ARROW = pa.schema(
    [
        ("user_id", pa.int64()),
        ("item_id", pa.int64()),
        ("behavior_type", pa.int32()),
        ("user_geohash", pa.string()),
        ("item_category", pa.int64()),
        ("time", pa.timestamp("us")),
    ]
)


def test_running_user_profile_equals_batch_profile_after_restart(spark, scratch):
    src, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    rng = random.Random(7)
    rows = [
        {
            "user_id": rng.choice([1, 2, 3, 99]),
            "item_id": rng.randint(1, 5),
            "behavior_type": rng.choice([1, 2, 3, 4, None, 9]),
            "user_geohash": None,
            "item_category": rng.choice([10, 20, None]),
            "time": None if rng.random() < 0.05 else T0 - dt.timedelta(hours=rng.randint(0, 500)),
        }
        for _ in range(300)
    ]

    def start():
        events = parquet_stream(spark, src, BEHAVIOR_SCHEMA, 1)
        return Q.start_update_log(events.groupBy("user_id").agg(*measure_counts()), out, ck)

    _land(src, "a.parquet", rows[:120], BEHAVIOR_ARROW)
    _land(src, "b.parquet", rows[120:200], BEHAVIOR_ARROW)
    Q.run_to_end(start())
    _land(src, "c.parquet", rows[200:], BEHAVIOR_ARROW)
    Q.run_to_end(start())
    schema = "user_id bigint, is_buy bigint, is_car bigint, is_favor bigint, is_browse bigint"
    got = {tuple(r) for r in Q.current_table(spark, out, ["user_id"], schema).collect()}
    want = {tuple(r) for r in B.user_profile(spark.createDataFrame(rows, BEHAVIOR_SCHEMA)).collect()}
    assert got == want


def test_archive_lands_each_line_once_across_restarts(spark, scratch):
    src, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"

    def start():
        lines = parquet_stream(spark, src, LINE_SCHEMA, 1).withColumn(
            "hour", F.date_trunc("hour", F.col("arrived")).cast("timestamp_ntz")
        )
        return Q.start_append_table(lines, out, ck, ["hour"])

    _land(src, "a.parquet", _lines(0, ["a", " ", ""], 0), LINE_ARROW)
    Q.run_to_end(start())
    Q.run_to_end(start())
    _land(src, "b.parquet", _lines(3, ["a", "B\tc"], 1), LINE_ARROW)
    Q.run_to_end(start())
    got = spark.read.schema("seq bigint, arrived timestamp_ntz, value string, hour timestamp_ntz").parquet(out)
    assert sorted(r.seq for r in got.collect()) == [0, 1, 2, 3, 4]
    assert {r.value for r in got.collect()} == {"a", " ", "", "B\tc"}


def test_lookup_fixture(spark):
    cells = spark.createDataFrame(
        [("k1", "cf", "ok", "old", 1), ("k1", "cf", "ok", "new", 2), ("k2", "cf", "other", "x", 1), ("k3", "cf", "ok", "", 1)],
        "row_key string, family string, qualifier string, value string, version bigint",
    )
    keys = spark.createDataFrame(
        [(0, "k1"), (1, "k1"), (2, "k2"), (3, "k3"), (4, "k4"), (5, None), (6, " k1")], "offset long, row_key string"
    )
    got = {r.offset: r.result for r in LK.lookup(keys, cells).collect()}
    assert got == {0: "new", 1: "new", 2: "00", 3: "", 4: "00", 5: "00", 6: "00"}
    assert {r.row_key: r.cell_value for r in LK.cell_values(cells).collect()} == {"k1": "new", "k3": ""}


def test_latest_cells_keeps_the_newest_version(spark):
    cells = spark.createDataFrame(
        [("k", "cf", "ok", "a", 1), ("k", "cf", "ok", "b", 5), ("k", "cf", "ok", "c", 3), ("k", "cf2", "ok", "z", 1)],
        "row_key string, family string, qualifier string, value string, version bigint",
    )
    assert sorted(tuple(r) for r in LK.latest_cells(cells).collect()) == [("k", "cf", "ok", "b", 5), ("k", "cf2", "ok", "z", 1)]


def test_asof_fixture(spark):
    main = spark.createDataFrame([(1, "A"), (3, "B"), (7, "C")], "seq long, value string")
    side = spark.createDataFrame([(s, str(s - 1)) for s in range(2, 7)], "seq long, value string")
    counted = AS.count_at_or_before(main.withColumn("o", F.col("seq")), side.withColumn("o", F.col("seq")), "o")
    tags = {r.seq: f"{r.value}----{r.n}" for r in counted.collect()}
    assert tags == {1: "A----0", 3: "B----2", 7: "C----5"}
    snap = {r.seq: r.tag for r in AS.tag_snapshot(main, side.count()).collect()}
    assert set(snap.values()) == {"A----5", "B----5", "C----5"}


@pytest.mark.parametrize("ranges", [1, 3, 16])
def test_asof_counts_match_brute_force(spark, ranges):
    rng = random.Random(ranges)
    instants = [T0 + dt.timedelta(milliseconds=rng.randint(0, 40)) for _ in range(200)]
    main = [(i, f"m{i}", rng.choice(instants)) for i in range(120)]
    side = [(i, f"s{i % 7}", rng.choice(instants)) for i in range(80)] + [(999, "burst", instants[0])] * 5
    mdf = spark.createDataFrame(main, "seq long, value string, arrived timestamp_ntz")
    sdf = spark.createDataFrame(side, "seq long, value string, arrived timestamp_ntz")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", str(ranges))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps small ranges apart
    try:
        got = {r.seq: r.n for r in AS.count_at_or_before(mdf, sdf, "arrived").collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    want = {s: sum(1 for _, _, t in side if t <= a) for s, _, a in main}
    assert got == want


def test_kafka_options_and_decoding(spark):
    opts = kafka_options("b1:9092,b2:9092", "user-keys,search-text", "latest")
    assert opts == {
        "kafka.bootstrap.servers": "b1:9092,b2:9092",
        "subscribe": "user-keys,search-text",
        "startingOffsets": "latest",
    }
    assert topic_list("a,B") == ["a", "B"]
    msgs = spark.createDataFrame(
        [("search-text", 0, 1, None, "héllo wörld".encode()), ("Search-Text", 0, 2, b"k", b"x"), ("user-keys", 1, 0, None, None)],
        "topic string, partition int, offset long, key binary, value binary",
    )
    assert [tuple(r) for r in message_values(msgs, "search-text").collect()] == [(0, 1, "héllo wörld")]
    recs = {r.offset: r for r in message_records(msgs, ["user-keys", "search-text"]).collect()}
    assert set(recs) == {0, 1} and recs[0].value is None


def test_streamed_side_tags_equal_the_batch_tags(spark, scratch):
    from marketlens.streaming.tagging import read_tags, start_main_tagging, start_side_landing

    rng = random.Random(3)
    main = [{"seq": i, "arrived": T0 + dt.timedelta(milliseconds=rng.randint(0, 3000)), "value": f"ord-{i}"} for i in range(60)]
    side = [{"seq": 100 + i, "arrived": T0 + dt.timedelta(milliseconds=rng.randint(0, 3000)), "value": f"cfg-{i % 4}"} for i in range(25)]
    side.append(dict(side[0], seq=999))
    main.append({"seq": 500, "arrived": side[3]["arrived"], "value": "same-instant"})
    _land(f"{scratch}/side_in", "a.parquet", side[:10], LINE_ARROW)
    _land(f"{scratch}/side_in", "b.parquet", side[10:], LINE_ARROW)
    _land(f"{scratch}/main_in", "a.parquet", main[:30], LINE_ARROW)
    _land(f"{scratch}/main_in", "b.parquet", main[30:], LINE_ARROW)
    Q.run_to_end(
        start_side_landing(parquet_stream(spark, f"{scratch}/side_in", LINE_SCHEMA, 1), f"{scratch}/side", f"{scratch}/ck1")
    )
    Q.run_to_end(
        start_main_tagging(
            parquet_stream(spark, f"{scratch}/main_in", LINE_SCHEMA, 1),
            f"{scratch}/side",
            f"{scratch}/tags",
            f"{scratch}/ck2",
            wait=False,
        )
    )
    got = {r.seq: r.tag for r in read_tags(spark, f"{scratch}/tags").collect()}
    want = {m["seq"]: f"{m['value']}----{sum(1 for s in side if s['arrived'] <= m['arrived'])}" for m in main}
    assert got == want


def test_main_records_wait_until_the_side_feed_has_passed_them(spark, scratch):
    from marketlens.streaming.tagging import finish_tags, read_tags, start_main_tagging, start_side_landing

    def run(start, feed, *args):
        Q.run_to_end(start(parquet_stream(spark, f"{scratch}/{feed}_in", LINE_SCHEMA, 1), *args, f"{scratch}/ck_{feed}"))

    def tags():
        return {r.seq: r.tag for r in read_tags(spark, f"{scratch}/tags").collect()}

    main = _lines(0, ["m0"], 1) + _lines(1, ["m1"], 70) + _lines(2, ["m2"], 200)
    side = _lines(10, ["s", "s"], 0) + _lines(12, ["s"], 70) + _lines(13, ["s"], 90) + _lines(14, ["s"], 200)
    _land(f"{scratch}/main_in", "1.parquet", main[:2], LINE_ARROW)
    run(start_main_tagging, "main", f"{scratch}/side", f"{scratch}/tags")
    assert tags() == {}  # no side record has come yet
    _land(f"{scratch}/side_in", "1.parquet", side[:3], LINE_ARROW)
    run(start_side_landing, "side", f"{scratch}/side")
    _land(f"{scratch}/main_in", "2.parquet", main[2:], LINE_ARROW)
    run(start_main_tagging, "main", f"{scratch}/side", f"{scratch}/tags")
    assert tags() == {0: "m0----2"}  # more side records may come at the instant of m1
    _land(f"{scratch}/side_in", "2.parquet", side[3:], LINE_ARROW)
    run(start_side_landing, "side", f"{scratch}/side")
    finish_tags(spark, f"{scratch}/side", f"{scratch}/tags")
    finish_tags(spark, f"{scratch}/side", f"{scratch}/tags")
    assert tags() == {0: "m0----2", 1: "m1----3", 2: "m2----5"}


def test_message_jobs_switch_to_the_brokers_when_configured(spark, sf0001):
    from marketlens.plans import stream_jobs as sj

    spark.conf.set(sj.KAFKA_BROKERS_CONF, "broker-1:9092")
    try:
        with pytest.raises(Exception, match="(?i)kafka"):
            sj._messages(spark, sf0001, "search-text", "earliest")
    finally:
        spark.conf.unset(sj.KAFKA_BROKERS_CONF)
    assert "offset" in sj._messages(spark, sf0001).columns


def test_text_files_stream_into_running_counts_and_a_text_sink(spark, scratch):
    from marketlens.sources.streams import line_stream

    src = f"{scratch}/lines"
    os.makedirs(src)
    with open(f"{src}/a.txt", "w") as f:
        f.write("a b a\n\n")
    time.sleep(0.05)
    with open(f"{src}/b.txt", "w") as f:
        f.write("b  c\n")
    words = line_stream(spark, src, 1).select(F.explode(split_words("value")).alias("value"))
    Q.run_to_end(Q.start_complete_table(words.groupBy("value").count(), f"{scratch}/counts", f"{scratch}/ck1"))
    assert {r.value: r["count"] for r in read_newest(spark, f"{scratch}/counts").collect()} == {
        "a": 2,
        "b": 2,
        "c": 1,
        "": 2,
    }
    Q.run_to_end(Q.start_append_table(line_stream(spark, src), f"{scratch}/text", f"{scratch}/ck2", fmt="text"))
    assert sorted(r.value for r in spark.read.text(f"{scratch}/text").collect()) == ["", "a b a", "b  c"]


def test_generic_sink_with_checkpoint(spark, scratch):
    src = f"{scratch}/in"
    _land(src, "a.parquet", _lines(0, ["x", "y"], 0), LINE_ARROW)
    q = Q.start_sink(parquet_stream(spark, src, LINE_SCHEMA), "append", "parquet", f"{scratch}/ck", path=f"{scratch}/out")
    Q.run_to_end(q)
    assert spark.read.parquet(f"{scratch}/out").count() == 2


def test_asof_counts_on_large_integer_order_values(spark):
    base = (1 << 60) + 1
    main = spark.createDataFrame([(1, "a", base + 1), (2, "b", base + 3)], "seq long, value string, o long")
    side = spark.createDataFrame([(9, "s", base), (8, "s", base + 2), (7, "s", base + 3)], "seq long, value string, o long")
    got = {r.seq: r.n for r in AS.count_at_or_before(main, side, "o").collect()}
    assert got == {1: 1, 2: 3}


def test_stream_jobs_on_empty_tables_return_empty_results(spark, scratch):
    from marketlens.plans import stream_jobs as sj

    _land(scratch, "query_lines.parquet", [], LINE_ARROW)
    _land(scratch, "json_lines.parquet", [], LINE_ARROW)
    for job in (sj.batch_word_count_job, sj.batch_sql_word_count_job, sj.running_word_count_job, sj.line_stream_archive_job, sj.batch_json_word_count_job):
        assert job(spark, scratch).count() == 0


def test_indexed_lookup_equals_the_plain_lookup(spark, sf001, scratch):
    import contextlib
    import io

    from marketlens.sources.tables import read_table

    from marketlens.streaming.cell_index import CellIndex

    cells = read_table(spark, sf001, "profile_cells")
    msgs = read_table(spark, sf001, "kafka_messages").where(F.col("topic") == "user-keys")
    keys = msgs.select("partition", "offset", F.col("value").cast("string").alias("row_key"))
    index = CellIndex(spark, f"{scratch}/index", f"{sf001}/profile_cells.parquet", buckets=8)
    assert index.refresh() == 1 and index.refresh() == 0
    indexed = {(r.partition, r.offset): r.result for r in index.lookup(keys).collect()}
    plain = {(r.partition, r.offset): r.result for r in LK.lookup(keys, cells).collect()}
    assert indexed == plain
    one_key = keys.where(F.col("row_key").isNotNull()).first().row_key
    few = keys.where(F.col("row_key") == one_key)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        index.lookup(few).explain("formatted")
    assert "PartitionFilters: [isnotnull(key_bucket" in buf.getvalue()


CELL_ARROW = pa.schema([("row_key", pa.string()), ("family", pa.string()), ("qualifier", pa.string()), ("value", pa.string()), ("version", pa.int64())])


def test_cell_index_takes_in_each_file_once(spark, scratch):
    from marketlens.streaming.cell_index import CellIndex

    def cell(key, value, version, qualifier="ok"):
        return {"row_key": key, "family": "cf", "qualifier": qualifier, "value": value, "version": version}

    keys = spark.createDataFrame([(k,) for k in ("a", "b", "c", None)], "row_key string")
    index = CellIndex(spark, f"{scratch}/index", f"{scratch}/cells", buckets=4, most_parts=2)

    def found():
        return {r.row_key: (r.result, r.v) for r in index.lookup(keys, version_out="v").collect()}

    _land(f"{scratch}/cells", "1.parquet", [cell("a", "old", 1), cell("b", "", 2)], CELL_ARROW)
    assert index.refresh() == 1
    assert found() == {"a": ("old", 1), "b": ("", 2), "c": ("00", None), None: ("00", None)}
    _land(f"{scratch}/cells", "2.parquet", [cell("a", "new", 5), cell("c", "x", 1, "other")], CELL_ARROW)
    assert index.refresh() == 1 and found()["a"] == ("new", 5)
    _land(f"{scratch}/cells", "3.parquet", [cell("c", "late", 3), cell("a", "older", 4)], CELL_ARROW)
    assert index.refresh() == 3  # two parts are there, so all are gathered
    assert found() == {"a": ("new", 5), "b": ("", 2), "c": ("late", 3), None: ("00", None)}
    _land(f"{scratch}/cells", "2.parquet", [cell("b", "again", 9)], CELL_ARROW)  # replaces the file with a's newest cell
    assert index.refresh() == 3 and found()["a"] == ("older", 4) and found()["b"] == ("again", 9)


def test_running_table_folds_changes_and_stays_whole(spark, scratch):
    src, out, schema = f"{scratch}/in", f"{scratch}/out", "value string, count bigint"
    for n, line in enumerate(["a b", "b", "c", "b c"]):
        _land(src, f"{n}.parquet", _lines(n, [line], n), LINE_ARROW)
    words = parquet_stream(spark, src, LINE_SCHEMA, 1).select(F.explode(split_words("value")).alias("value"))
    Q.run_to_end(Q.start_running_table(words.groupBy("value").count(), ["value"], schema, out, f"{scratch}/ck", fold_every=3))
    assert {r.value: r["count"] for r in Q.running_table(spark, out, ["value"], schema).collect()} == {"a": 1, "b": 3, "c": 2}
    changes = read_batches(spark, f"{out}/changes", schema)
    assert {(r.batch_id, r.value) for r in changes.collect()} == {(0, "a"), (0, "b"), (1, "b"), (2, "c"), (3, "b"), (3, "c")}
    assert {r.value: r["count"] for r in read_batches(spark, f"{out}/snapshots", schema).where("batch_id = 2").collect()} == {"a": 1, "b": 2, "c": 1}


def test_newest_lines_replace_those_of_the_last_run(spark, scratch):
    from marketlens.plans import stream_jobs as sj

    for main in (["a", "b"], ["c"]):
        _land(f"{scratch}/side_feed.parquet", "1.parquet", _lines(0, ["s"], 0), LINE_ARROW)
        _land(f"{scratch}/main_feed.parquet", "1.parquet", _lines(0, main, 1), LINE_ARROW)
        sj.broadcast_side_tag_job(spark, scratch)
        assert sorted(r.value for r in sj.newest_lines(spark, "broadcast_side_tag", scratch).collect()) == [f"{m}----1" for m in main]


def test_compacted_update_log_gives_the_same_current_table(spark, scratch):
    from marketlens.streaming.sinks import compact_updates, current_from_snapshot, latest_per_key

    schema = "user_id bigint, n bigint"
    write_batch(spark.createDataFrame([(1, 1), (2, 5)], schema), f"{scratch}/log", 0)
    write_batch(spark.createDataFrame([(1, 3)], schema), f"{scratch}/log", 1)
    assert compact_updates(spark, f"{scratch}/log", ["user_id"], schema, f"{scratch}/snap") == 1
    write_batch(spark.createDataFrame([(2, 7), (3, 1)], schema), f"{scratch}/log", 2)
    got = {tuple(r) for r in current_from_snapshot(spark, f"{scratch}/log", f"{scratch}/snap", ["user_id"], schema).collect()}
    full = {tuple(r) for r in latest_per_key(read_batches(spark, f"{scratch}/log", schema), ["user_id"]).collect()}
    assert got == full == {(1, 3), (2, 7), (3, 1)}


def test_state_partitions_are_set_per_query(spark, scratch):
    src = f"{scratch}/in"
    _land(src, "a.parquet", _lines(0, ["a b", "b"], 0), LINE_ARROW)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    words = parquet_stream(spark, src, LINE_SCHEMA).select(F.explode(split_words("value")).alias("value"))
    q = Q.start_complete_table(words.groupBy("value").count(), f"{scratch}/out", f"{scratch}/ck", state_partitions=3)
    q.processAllAvailable()
    partitions = q.lastProgress["stateOperators"][0]["numShufflePartitions"]
    Q.run_to_end(q)
    assert partitions == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
