"""Event-time parsing and UTC day arithmetic.

Every report slices by a UTC calendar day ``[D 00:00, D+1 00:00)``.  Three
time encodings occur in the logs:

- ad logs: text whose leading ``yyyy-M-d'T'H:m:s`` is the event time; any
  suffix (fraction, ``Z``, offset) is ignored and no offset is applied;
- game logs: epoch milliseconds (``trigger_time``);
- payments and accounts: epoch seconds (``pay_time``, ``reg_time``).

Text is parsed as a UTC instant and turned into epoch seconds; days and
hours are integer arithmetic on epochs, and epoch filters compare with
integer bounds computed on the driver.  Nothing depends on the session time
zone, and epoch filters reach the Parquet reader as plain range predicates.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DayLike = "str | _dt.date"

_EPOCH = _dt.date(1970, 1, 1)
MS_PER_DAY = 86_400_000
S_PER_DAY = 86_400



def as_date(day) -> _dt.date:
    """Accept a ``date``, a ``datetime`` or ``yyyy-MM-dd`` text."""
    if isinstance(day, _dt.datetime):
        return day.date()
    if isinstance(day, _dt.date):
        return day
    return _dt.date.fromisoformat(str(day))


def day_label(day) -> str:
    return as_date(day).isoformat()


def dt_key(day) -> str:
    """``yyyyMMdd`` partition key of a day."""
    return as_date(day).strftime("%Y%m%d")


def filing_keys(day, late_days: int = 1) -> list[str]:
    """Partition keys that may hold a day's events: D .. D+late_days."""
    d = as_date(day)
    return [dt_key(d + _dt.timedelta(days=i)) for i in range(late_days + 1)]


def epoch_seconds(day) -> int:
    return (as_date(day) - _EPOCH).days * S_PER_DAY


def epoch_millis(day) -> int:
    return epoch_seconds(day) * 1000


def day_range(first, last) -> list[_dt.date]:
    a, b = as_date(first), as_date(last)
    if b < a:
        raise ValueError(f"empty day range {a}..{b}")
    return [a + _dt.timedelta(days=i) for i in range((b - a).days + 1)]


def hour_ago_day(now: _dt.datetime | None = None) -> _dt.date:
    """The UTC day it was one hour before ``now``: the reports' default day."""
    if now is None:
        now = _dt.datetime.now(_dt.timezone.utc)
    elif now.tzinfo is not None:
        now = now.astimezone(_dt.timezone.utc)
    return (now - _dt.timedelta(hours=1)).date()


def relative_day(now: _dt.datetime, which: str) -> _dt.date:
    """today / yesterday / tomorrow / hour_ago of a UTC run time."""
    if now.tzinfo is not None:
        now = now.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    today = now.date()
    shifts = {"today": 0, "yesterday": -1, "tomorrow": 1}
    if which in shifts:
        return today + _dt.timedelta(days=shifts[which])
    if which == "hour_ago":
        return hour_ago_day(now)
    raise ValueError(f"unknown relative day {which!r}")


# ---------------------------------------------------------------- columns


# The leading time as one token, read as UTC: "Z" is appended and parsed as
# the zone, so the session time zone never shifts it.
ISO_TOKEN = r"^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}"
ISO_FORMAT = "yyyy-M-d'T'H:m:sX"


def iso_event_seconds(col: Column | str) -> Column:
    """Leading ``yyyy-M-d'T'H:m:s`` of a text column as UTC epoch seconds.

    NULL for NULL, junk, a space instead of ``T``, or an impossible date or
    time (month 0, 30 February, hour 24, second 60).  One regular expression
    and one strict parse per row, no repeated sub-expressions.
    """
    c = F.col(col) if isinstance(col, str) else col
    token = F.regexp_extract(c, ISO_TOKEN, 0)
    return F.unix_seconds(F.try_to_timestamp(F.concat(token, F.lit("Z")), F.lit(ISO_FORMAT)))


def iso_event_instant(col: Column | str) -> Column:
    """The leading event time as a ``TIMESTAMP`` (the fields read in UTC)."""
    return F.timestamp_seconds(iso_event_seconds(col))


def iso_day_prefixes(day) -> list[str]:
    """Every text prefix an event time on ``day`` can start with.

    Month and day may be written with one or two digits, so 2024-01-05 can
    start ``2024-01-05T``, ``2024-1-05T``, ``2024-01-5T`` or ``2024-1-5T``.
    """
    d = as_date(day)
    months = {f"{d.month:02d}", str(d.month)}
    days = {f"{d.day:02d}", str(d.day)}
    return sorted(f"{d.year:04d}-{m}-{dd}T" for m in months for dd in days)


def unix_day(day) -> int:
    """Days since 1970-01-01 of a calendar day."""
    return (as_date(day) - _EPOCH).days


def iso_on_days(col: str, days) -> Column:
    """Exact day test on ad-log text for a list of days.

    A ``startswith`` pre-check on the raw column comes first: Parquet can use
    it against row-group statistics (logs are stored in arrival order, so
    other days' row groups are skipped), and the parse only runs on
    candidate rows.
    """
    days = [as_date(d) for d in days]
    pre = None
    for p in (p for d in days for p in iso_day_prefixes(d)):
        hit = F.col(col).startswith(p)
        pre = hit if pre is None else pre | hit
    day_no = F.floor(iso_event_seconds(col) / F.lit(S_PER_DAY))
    numbers = [unix_day(d) for d in days]
    exact = day_no == F.lit(numbers[0]) if len(numbers) == 1 else day_no.isin(numbers)
    return pre & exact


def millis_on_days(col: str, first, last=None) -> Column:
    """Half-open range on epoch milliseconds covering days first..last."""
    last = as_date(first if last is None else last)
    return (F.col(col) >= F.lit(epoch_millis(first))) & (
        F.col(col) < F.lit(epoch_millis(last + _dt.timedelta(days=1)))
    )


def seconds_on_days(col: str, first, last=None) -> Column:
    """Half-open range on epoch seconds covering days first..last."""
    last = as_date(first if last is None else last)
    return (F.col(col) >= F.lit(epoch_seconds(first))) & (
        F.col(col) < F.lit(epoch_seconds(last + _dt.timedelta(days=1)))
    )


def millis_day(col: str | Column) -> Column:
    """UTC date of epoch milliseconds, independent of the session zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(c / F.lit(MS_PER_DAY)).cast("int"))


def seconds_day(col: str | Column) -> Column:
    """UTC date of epoch seconds, independent of the session zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(c / F.lit(S_PER_DAY)).cast("int"))


def seconds_hour(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.pmod(F.floor(c / F.lit(3600)), F.lit(24)).cast("int")


def dt_date(col: str | Column) -> Column:
    """A ``yyyyMMdd`` partition key as a date; NULL if it is not one."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(c, "yyyyMMdd")


def date_text(col: Column) -> Column:
    """A date as ``yyyy-MM-dd``."""
    return F.date_format(col, "yyyy-MM-dd")


def day_lit(day) -> Column:
    return F.lit(day_label(day))
