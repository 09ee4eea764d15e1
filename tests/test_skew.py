"""Skewed inputs built by the test: one user with a third of all rows, a hot item, a burst at one instant.

Results must stay exact: the same as DuckDB over the same files.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from oracle import assert_same_rows, duck

from marketlens.plans import behavior_jobs as bj
from marketlens.plans import stream_jobs as sj
from marketlens.plans import training_jobs as tj

T0 = dt.datetime(2014, 11, 18)


@pytest.fixture(scope="module")
def skewed_tables():
    import tempfile

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rng = random.Random(11)
    rows = []
    for i in range(30_000):
        hot = i % 3 == 0
        rows.append(
            {
                "user_id": 1 if hot else rng.randint(2, 400),
                "item_id": 7 if rng.random() < 0.2 else rng.randint(8, 900),
                "behavior_type": rng.choice([1, 1, 1, 2, 3, 4, None, 0]),
                "user_geohash": None,
                "item_category": None if rng.random() < 0.01 else rng.randint(1, 40),
                "time": None if rng.random() < 0.01 else T0 + dt.timedelta(hours=rng.randint(0, 24 * 31)),
            }
        )
    behavior = pa.schema(
        [
            ("user_id", pa.int64()),
            ("item_id", pa.int64()),
            ("behavior_type", pa.int32()),
            ("user_geohash", pa.string()),
            ("item_category", pa.int64()),
            ("time", pa.timestamp("us")),
        ]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema=behavior), os.path.join(folder, "behavior_log.parquet"))
    items = [{"item_id": i, "item_geohash": None, "item_category": i % 45} for i in range(7, 900)]
    pq.write_table(
        pa.Table.from_pylist(
            items, schema=pa.schema([("item_id", pa.int64()), ("item_geohash", pa.string()), ("item_category", pa.int64())])
        ),
        os.path.join(folder, "item_catalog.parquet"),
    )
    line = pa.schema([("seq", pa.int64()), ("arrived", pa.timestamp("us")), ("value", pa.string())])
    burst = T0 + dt.timedelta(seconds=30)
    main = [
        {"seq": i, "arrived": burst if i % 3 == 0 else T0 + dt.timedelta(milliseconds=rng.randint(0, 60_000)), "value": f"m{i}"}
        for i in range(3000)
    ]
    side = [
        {"seq": i, "arrived": burst if i % 4 == 0 else T0 + dt.timedelta(milliseconds=rng.randint(0, 60_000)), "value": "s"}
        for i in range(800)
    ]
    pq.write_table(pa.Table.from_pylist(main, schema=line), os.path.join(folder, "main_feed.parquet"))
    pq.write_table(pa.Table.from_pylist(side, schema=line), os.path.join(folder, "side_feed.parquet"))
    return folder


@pytest.mark.parametrize(
    "job,sql",
    [
        (bj.category_features_job, bj.CATEGORY_FEATURES_SQL),
        (bj.user_category_profile_job, bj.USER_CATEGORY_PROFILE_SQL),
        (bj.daily_category_behavior_job, bj.DAILY_CATEGORY_BEHAVIOR_SQL),
        (bj.behavior_sets_job, bj.BEHAVIOR_SETS_SQL),
        (tj.training_set_job, tj.TRAINING_SET_SQL),
        (tj.behavior_profiles_job, tj.PROFILES_SQL),
        (tj.behavior_ingest_job, tj.INGEST_SQL),
        (sj.broadcast_side_tag_job, sj.BROADCAST_SIDE_TAG_SQL),
    ],
    ids=[
        "category_features",
        "user_category_profile",
        "daily_category_behavior",
        "behavior_sets",
        "training_set",
        "behavior_profiles",
        "behavior_ingest",
        "broadcast_side_tag",
    ],
)
def test_skewed_inputs_give_exact_results(spark, skewed_tables, job, sql):
    old = spark.conf.get("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes")
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    try:
        assert_same_rows(job(spark, skewed_tables), duck(skewed_tables), sql)
    finally:
        spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", old)
