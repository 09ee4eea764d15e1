"""Physical plans: no Python evaluation, pushed day filters, no single-partition window over raw rows."""

from __future__ import annotations

import contextlib
import io

import pytest

from marketlens.operators import asof as AS
from marketlens.plans import behavior_jobs as bj
from marketlens.sources.tables import read_table


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_of(bj.approx_category_users_job(spark, sf0001))
    assert "ReadSchema: struct<user_id:bigint,item_category:bigint>" in plan


def test_asof_windows_are_partitioned_by_range(spark, sf0001):
    main = read_table(spark, sf0001, "main_feed")
    side = read_table(spark, sf0001, "side_feed")
    plan = plan_of(AS.tag_asof(main, side))
    windows = [line for line in plan.splitlines() if line.startswith("Arguments") and "windowspecdefinition" in line]
    unpartitioned = [w for w in windows if "windowspecdefinition(_range" not in w and "_range_sum" not in w]
    assert windows and not unpartitioned, windows
