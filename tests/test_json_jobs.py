"""JSON record jobs against a plain-Python reading of the same lines."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from marketlens.plans import stream_jobs as sj


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return str(v)


def records_of(line: str | None) -> list[tuple]:
    """(elem, id, word) records of one line: objects, arrays of objects, blanks, anything else."""
    if line is None or line.strip(" \t\r\n") == "":
        return []
    try:
        o = json.loads(line)
    except ValueError:
        return [(0, None, None)]
    if isinstance(o, dict):
        return [(0, _text(o.get("id")), _text(o.get("word")))]
    if isinstance(o, list) and all(e is None or isinstance(e, dict) for e in o):
        return [(i, _text((e or {}).get("id")), _text((e or {}).get("word"))) for i, e in enumerate(o)]
    return [(0, None, None)]


def _rows(tables: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables, f"{name}.parquet")).to_pylist()


def test_batch_json_counts_match_python(spark, sf001):
    want = Counter()
    for r in _rows(sf001, "json_lines"):
        t = r["arrived"]
        start = t.replace(microsecond=0) - dt.timedelta(seconds=t.second % 2)
        for _, _, word in records_of(r["value"]):
            want[(start, word)] += 1
    got = {(r.batch_start, r.word): r.total for r in sj.batch_json_word_count_job(spark, sf001).collect()}
    assert got == dict(want)


def test_kafka_json_counts_match_python(spark, sf001):
    want = Counter()
    for r in _rows(sf001, "kafka_messages"):
        if r["topic"] == "app-events":
            value = None if r["value"] is None else r["value"].decode("utf-8")
            for _, _, word in records_of(value):
                want[word] += 1
    got = {r.word: r["count"] for r in sj.kafka_json_count_job(spark, sf001).collect()}
    assert got == dict(want)


def test_running_json_count_fails_over_bad_lines(spark, sf001):
    with pytest.raises(Exception):
        sj.running_json_count_job(spark, sf001)
