"""Column expressions for the behaviour log: action codes, flags, weights and day ranges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Behaviour codes of the log: measure column -> action code.
# 4 buy, 3 cart ("car" in the measure names), 2 favourite, 1 browse.
DEFAULT_CODES: dict[str, int] = {"is_buy": 4, "is_car": 3, "is_favor": 2, "is_browse": 1}

# The mapping with favourite and cart swapped (3 favourite, 2 cart), for logs coded that way.
SWAPPED_CODES: dict[str, int] = {"is_buy": 4, "is_car": 2, "is_favor": 3, "is_browse": 1}

# Weights a training row gets for each action: the action code itself.
DEFAULT_WEIGHTS: dict[str, int] = {"is_buy": 4, "is_car": 3, "is_favor": 2, "is_browse": 1}

MEASURES: list[str] = list(DEFAULT_CODES)


def behavior_flags(code: str | Column = "behavior_type", codes: dict[str, int] | None = None) -> dict[str, Column]:
    """0/1 columns, one per measure: 1 when the row's code is that measure's code.

    A null or unknown code gives 0 in every measure; the row itself is kept.
    """
    c = F.col(code) if isinstance(code, str) else code
    codes = codes or DEFAULT_CODES
    return {name: F.when(c == F.lit(k), F.lit(1)).otherwise(F.lit(0)) for name, k in codes.items()}


def behavior_weights(
    code: str | Column = "behavior_type",
    codes: dict[str, int] | None = None,
    weights: dict[str, int] | None = None,
) -> dict[str, Column]:
    """Weighted flags: the measure's weight on a match, 0 otherwise."""
    c = F.col(code) if isinstance(code, str) else code
    codes = codes or DEFAULT_CODES
    weights = weights or DEFAULT_WEIGHTS
    return {
        name: F.when(c == F.lit(k), F.lit(weights[name])).otherwise(F.lit(0)) for name, k in codes.items()
    }


def measure_counts(codes: dict[str, int] | None = None, code: str = "behavior_type") -> list[Column]:
    """Aggregates counting rows per measure code, as bigint columns named after the measures.

    Written as ``count_if`` so the aggregation stays a single codegen'd hash aggregate with partial
    (map-side) combining.
    """
    codes = codes or DEFAULT_CODES
    return [F.count_if(F.col(code) == F.lit(k)).alias(name) for name, k in codes.items()]


def as_date(day: str | dt.date) -> dt.date:
    """A calendar day from ``yyyyMMdd``, ``yyyy-MM-dd`` or a date."""
    if isinstance(day, dt.date):
        return day
    s = day.replace("-", "")
    return dt.date(int(s[:4]), int(s[4:6]), int(s[6:8]))


def _midnight(day: dt.date) -> Column:
    # From text straight to a zone-less timestamp, so the session time zone never shifts the bound.
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def day_range(
    time: str | Column, start: str | dt.date, end: str | dt.date, closed: str = "right"
) -> Column:
    """Rows whose calendar day lies between two whole days.

    ``closed="right"`` keeps days in (start, end]; ``closed="left"`` keeps [start, end).  The test is
    written as a plain range on the timestamp column so that Parquet scans receive it as a pushed filter
    and can skip row groups; a null time is out.
    """
    t = F.col(time) if isinstance(time, str) else time
    lo, hi = as_date(start), as_date(end)
    one = dt.timedelta(days=1)
    if closed == "right":
        lo, hi = lo + one, hi + one
    elif closed != "left":
        raise ValueError("closed must be 'left' or 'right'")
    return (t >= _midnight(lo)) & (t < _midnight(hi))


def on_day(time: str | Column, day: str | dt.date) -> Column:
    """Rows whose calendar day is ``day``."""
    d = as_date(day)
    return day_range(time, d, d + dt.timedelta(days=1), closed="left")


def day_key(time: str | Column) -> Column:
    """The calendar day of a timestamp as ``yyyyMMdd`` text."""
    t = F.col(time) if isinstance(time, str) else time
    return F.date_format(t, "yyyyMMdd")
