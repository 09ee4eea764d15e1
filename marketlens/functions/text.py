"""Word splitting and tagging expressions, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_words(value: str | Column) -> Column:
    """Split a line at every single space, as line-oriented stream jobs do.

    Leading and inner empty tokens are kept, trailing empty tokens are dropped, a line of spaces gives no
    token and the empty line gives one empty token.  Tabs and other whitespace are not separators.
    ``rtrim`` strips trailing spaces only, which is exactly the set of trailing empty tokens.
    """
    v = F.col(value) if isinstance(value, str) else value
    trimmed = F.rtrim(v)
    return (
        F.when(v == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " "))
    )


def split_basket(line: str | Column) -> Column:
    """The distinct items of a basket line (split as :func:`split_words`), case-sensitive."""
    return F.array_distinct(split_words(line))


def tag_with_count(value: str | Column, n: str | Column, separator: str = "----") -> Column:
    """``value`` + separator + ``n`` in decimal, e.g. ``ord-1----12``."""
    v = F.col(value) if isinstance(value, str) else value
    c = F.col(n) if isinstance(n, str) else n
    return F.concat(v, F.lit(separator), c.cast("string"))
