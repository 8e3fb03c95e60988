"""Whole-table date transforms: readable event times, day shifts, relative days.

All computations are in UTC and independent of the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.timeparse import MS_PER_DAY, date_text, iso_on_days, relative_day

TEXT_TIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
TEXT_DAY = r"^\d{4}-\d{2}-\d{2}$"


def millis_text(col: str) -> Column:
    """Epoch milliseconds as UTC ``yyyy-MM-dd HH:mm:ss``, fraction truncated."""
    ms = F.col(col)
    days = F.floor(ms / F.lit(MS_PER_DAY))
    secs = F.floor((ms - days * F.lit(MS_PER_DAY)) / F.lit(1000))
    clock = F.format_string("%02d:%02d:%02d", F.floor(secs / 3600), F.floor(secs / 60) % 60, secs % 60)
    return F.when(ms.isNotNull(), F.concat(date_text(F.date_from_unix_date(days.cast("int"))), F.lit(" "), clock))


def text_to_utc(col: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a UTC timestamp; NULL if not a valid time."""
    parsed = F.try_to_timestamp(F.concat(col, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(col.rlike(TEXT_TIME), parsed)


def convert_time_columns(df: DataFrame, millis_col: str = "trigger_time") -> DataFrame:
    """Add ``event_text`` (UTC text of epoch ms) and ``event_ts`` (it, parsed back)."""
    out = df.withColumn("event_text", millis_text(millis_col))
    return out.withColumn("event_ts", text_to_utc(F.col("event_text")))


def shift_day_text(col: Column, n: int) -> Column:
    """A ``yyyy-MM-dd`` text moved by ``n`` calendar days; NULL if not a date."""
    day = F.when(col.rlike(TEXT_DAY), F.try_to_date(col, "yyyy-MM-dd"))
    return date_text(F.date_add(day, n))


def shift_days(df: DataFrame, col: str, n: int = 1) -> DataFrame:
    """Add ``next_day`` and ``prev_day``: ``col`` plus and minus ``n`` days."""
    c = F.col(col)
    return df.withColumn("next_day", shift_day_text(c, n)).withColumn("prev_day", shift_day_text(c, -n))


def filter_relative_day(df: DataFrame, col: str, which: str, now: _dt.datetime) -> DataFrame:
    """Rows whose parsed ad-log time falls on today/yesterday/tomorrow/hour_ago of ``now``."""
    return df.where(iso_on_days(col, [relative_day(now, which)]))
