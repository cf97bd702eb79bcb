"""String clean-up for report and load keys.

All of these are built-in column expressions, so they stay inside whole-stage
code generation.  Trimming removes only the space character, as the warehouse
collation ignores trailing spaces in comparisons but keeps other white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rtrim_spaces(c: Column) -> Column:
    """Drop trailing spaces (only U+0020)."""
    return F.rtrim(c)


def ltrim_spaces(c: Column) -> Column:
    """Drop leading spaces (only U+0020)."""
    return F.ltrim(c)


def company_code(c: Column) -> Column:
    """A company code folded for grouping: spaces trimmed, upper case."""
    return F.upper(F.trim(c))


def prefix(c: Column, n: int) -> Column:
    """The first ``n`` characters as stored."""
    return F.substring(c, 1, n)


def lower_unicode(c: Column) -> Column:
    """Lower case by Unicode rules."""
    return F.lower(c)


def present(c: Column) -> Column:
    """True when a text value is neither NULL nor empty after trailing spaces."""
    return F.coalesce(F.rtrim(c), F.lit("")) != F.lit("")


def join_skipping_null(sep: str, *cols: Column) -> Column:
    """Join parts with ``sep``, leaving out NULL parts and their separators."""
    return F.concat_ws(sep, *cols)


def join_strict(sep: str, *cols: Column) -> Column:
    """Join parts with ``sep``; any NULL part makes the result NULL."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(c)
    return F.concat(*parts)
