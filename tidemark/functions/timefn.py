"""Time arithmetic of run bookkeeping.

Stored times are UTC wall-clock ``timestamp_ntz`` values.  Jobs take their run
time as an argument; nothing here reads the clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# SCD2 validity bounds: first versions start at the low date, open versions end
# at the high date.
VALID_FROM_INITIAL = dt.datetime(1900, 1, 1)
VALID_TO_OPEN = dt.datetime(2099, 12, 31, 23, 59, 59)
INITIAL_WATERMARK = dt.datetime(1900, 1, 1)

LONDON = "Europe/London"


def ts_lit(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal.

    It is written as text, because a datetime value would first be shifted from this
    machine's time zone to the session's.
    """
    if isinstance(value, str):
        value = parse_ts(value)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def parse_ts(text: str) -> dt.datetime:
    """Parse ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` into a naive datetime."""
    text = text.strip()
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
    raise ValueError(f"not a timestamp: {text!r}")


def shift_minutes(c: Column, minutes: int) -> Column:
    return F.timestamp_add("MINUTE", F.lit(minutes), c)


def shift_seconds(c: Column, seconds: int) -> Column:
    return F.timestamp_add("SECOND", F.lit(seconds), c)


def round_to_second(c: Column) -> Column:
    """Nearest whole second, half a second rounding up."""
    return F.date_trunc("second", F.timestamp_add("MICROSECOND", F.lit(500_000), c)).cast(
        "timestamp_ntz")


def day_start(c: Column) -> Column:
    """Midnight of the value's calendar day."""
    return F.to_date(c).cast("timestamp_ntz")


def to_london(c: Column) -> Column:
    """UTC wall time to Europe/London wall time."""
    return F.convert_timezone(F.lit("UTC"), F.lit(LONDON), c)


def run_label(c: Column) -> Column:
    """Compact label used to name runs and snapshot folders."""
    return F.date_format(c, "yyyyMMddHHmmss")


def text_label(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss")


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated."""
    return F.timestamp_diff("MINUTE", start, end)


def whole_seconds_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("SECOND", start, end)


def label_of(run_ts: dt.datetime) -> str:
    """Python form of :func:`run_label`, for folder names."""
    return run_ts.strftime("%Y%m%d%H%M%S")


def text_to_timestamp(c: Column) -> Column:
    """Stored watermark text to ``timestamp_ntz``; NULL when malformed."""
    t = F.trim(c)
    return F.coalesce(
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd")),
    ).cast("timestamp_ntz")
