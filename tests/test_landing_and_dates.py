"""Landing with quarantine, event-time parsing and date transforms on made-up rows."""

import contextlib
import datetime as dt
import io
import os

import pytest

from gamepulse import schemas
from gamepulse.functions.timeparse import iso_event_seconds, relative_day
from gamepulse.operators.dates import convert_time_columns, filter_relative_day, shift_days
from gamepulse.sources.landing import (
    land_page_views,
    land_rake_log,
    read_quarantined_page_views,
    read_rake_log,
    read_typed_page_views,
)

# Made-up create_date values: valid forms, suffixes, and junk.
TIMES = [
    ("2024-01-15T00:00:00", 1705276800),
    ("2024-1-5T3:4:5", 1704423845),
    ("2024-01-15T10:00:00.123+08:00", 1705312800),
    ("2024-01-15T23:59:59Z", 1705363199),
    ("2024-01-15 10:00:00", None),
    ("0000-00-00T00:00:00", None),
    ("2024-02-30T10:00:00", None),
    ("2024-01-15T24:00:00", None),
    ("2024-01-15T10:00:60", None),
    (" 2024-01-15T10:00:00", None),
    ("undefined", None),
    ("NaN", None),
    (None, None),
]


def view_rows(spark):
    rows = [("t1", text, "ip", "v", "Android", "a", "m", "d") for text, _ in TIMES]
    return spark.createDataFrame(rows, schemas.AD_LOG_NEW)


def test_event_time_parse(spark):
    df = spark.createDataFrame([(text,) for text, _ in TIMES], "create_date string")
    got = {r[0]: r[1] for r in df.select("create_date", iso_event_seconds("create_date")).collect()}
    assert got == {text: secs for text, secs in TIMES}


def test_event_time_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        df = spark.createDataFrame([("2024-01-15T00:00:00",)], "create_date string")
        assert df.select(iso_event_seconds("create_date")).first()[0] == 1705276800
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_landing_splits_every_row(spark, scratch_dir):
    raw = view_rows(spark)
    typed, quarantine = os.path.join(scratch_dir, "typed"), os.path.join(scratch_dir, "q")
    land_page_views(raw, typed, quarantine, batch="b1")
    land_page_views(raw, typed, quarantine, batch="b1")  # landing the same batch again replaces it
    good = read_typed_page_views(spark, typed)
    bad = read_quarantined_page_views(spark, typed, quarantine)
    assert good.count() == 4 and bad.count() == len(TIMES) - 4
    assert sorted(r["reason"] for r in bad.collect()).count("null_time") == 1
    days = sorted(r["event_day"] for r in good.collect())
    assert days == ["2024-01-05", "2024-01-15", "2024-01-15", "2024-01-15"]


def test_rake_landing_window(spark, scratch_dir):
    ms = 1705300000000  # 2024-01-15 06:26:40 UTC
    rows = [
        (1, 16101, 5, ms, "20240115"),  # filed on its day
        (1, 16101, 5, ms, "20240116"),  # a day late
        (1, 16101, 5, ms, "20240117"),  # two days late
        (1, 16101, 5, ms, "20240114"),  # filed before its day
        (1, 16101, 5, ms // 1000, "20240115"),  # seconds, not milliseconds
        (1, None, 5, ms, "20240115"),
        (None, 16101, 5, ms, "20240115"),
        (1, 16101, None, ms, "20240115"),  # NULL coin is still a valid row
    ]
    raw = spark.createDataFrame(rows, schemas.LOG_PUMP)
    table, quarantine = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "q")
    land_rake_log(raw, table, quarantine)
    land_rake_log(raw, table, quarantine)
    assert read_rake_log(spark, table).count() == 3
    reasons = sorted(r["reason"] for r in spark.read.parquet(quarantine).collect())
    assert reasons == ["null_field", "null_field", "outside_window", "outside_window", "outside_window"]


def test_relative_days():
    now = dt.datetime(2024, 1, 16, 0, 30)
    assert relative_day(now, "today") == dt.date(2024, 1, 16)
    assert relative_day(now, "yesterday") == dt.date(2024, 1, 15)
    assert relative_day(now, "tomorrow") == dt.date(2024, 1, 17)
    assert relative_day(now, "hour_ago") == dt.date(2024, 1, 15)


def test_filter_relative_day(spark):
    got = filter_relative_day(view_rows(spark), "create_date", "yesterday", dt.datetime(2024, 1, 16, 9))
    assert got.count() == 3


def test_shift_days_calendar(spark):
    df = spark.createDataFrame(
        [("2024-02-28",), ("2024-03-01",), ("2023-12-31",), ("2024-13-01",), ("0000-00-00",), ("2024-1-05",), (None,)],
        "d string",
    )
    got = {r["d"]: (r["next_day"], r["prev_day"]) for r in shift_days(df, "d", 1).collect()}
    assert got["2024-02-28"] == ("2024-02-29", "2024-02-27")
    assert got["2024-03-01"] == ("2024-03-02", "2024-02-29")
    assert got["2023-12-31"] == ("2024-01-01", "2023-12-30")
    for bad in ("2024-13-01", "0000-00-00", "2024-1-05", None):
        assert got[bad] == (None, None)


def test_convert_time_columns(spark):
    rows = [(1, 1, 1, 1705276800999, "20240115"), (1, 1, 1, 1705276800, "20240115"), (1, 1, 1, None, "20240115")]
    out = convert_time_columns(spark.createDataFrame(rows, schemas.LOG_PUMP)).collect()
    assert [r["event_text"] for r in out] == ["2024-01-15 00:00:00", "1970-01-20 17:41:16", None]
    secs = [None if r["event_ts"] is None else r["event_ts"].replace(tzinfo=dt.timezone.utc).timestamp() for r in out]
    assert secs == [1705276800, 1705276, None]


def test_reports_read_landed_page_views_by_day(spark, scratch_dir):
    from gamepulse.plans import ads
    from gamepulse.sources.tables import Tables
    from tests.paths import data_root

    t = Tables(spark, os.path.join(data_root(), "sf0.01"))
    typed, quarantine = os.path.join(scratch_dir, "typed"), os.path.join(scratch_dir, "q")
    land_page_views(t.ad_log_new, typed, quarantine, batch="all")
    landed = t.with_overrides(ad_log_new=read_typed_page_views(spark, typed))
    got = ads.ad_os_daily(landed, "2024-01-15")
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        got.explain()
    assert "PartitionFilters: [isnotnull(event_day" in text.getvalue()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, ads.ad_os_daily(t, "2024-01-15").collect()))


def test_relanding_corrected_rake_rows_leaves_nothing_stale(spark, scratch_dir):
    table, quarantine = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "q")
    good, bad = (7, 22, 5, 1705300000000, "20240115"), (None, 22, 5, 1705300000000, "20240115")
    for landed in ([good, bad], [good, good], [bad, bad]):
        land_rake_log(spark.createDataFrame(landed, schemas.LOG_PUMP), table, quarantine)
        kept = read_rake_log(spark, table).count()
        aside = spark.read.schema("uid long, dt string").parquet(quarantine).count()
        assert (kept, aside) == (landed.count(good), landed.count(bad))


def test_relanding_corrected_page_views_leaves_nothing_stale(spark, scratch_dir):
    typed, quarantine = os.path.join(scratch_dir, "typed"), os.path.join(scratch_dir, "q")
    first, second, junk = "2024-01-15T10:00:00", "2024-01-16T10:00:00", "undefined"
    for other in (False, True):  # rows of another batch stay as they are
        for times in ([first, first, junk], [second, second], [junk, junk], [first]):
            rows = [("t", time, None, None, None, None, None, None) for time in times]
            land_page_views(spark.createDataFrame(rows, schemas.AD_LOG_NEW), typed, quarantine, batch="a/b=1")
            days = sorted(r.event_day for r in read_typed_page_views(spark, typed).collect())
            assert days == sorted([t[:10] for t in times if t != junk] + ["2024-01-15"] * other)
            assert read_quarantined_page_views(spark, typed, quarantine).count() == times.count(junk) + other
        land_page_views(spark.createDataFrame([("t", t, *[None] * 6) for t in (first, junk)], schemas.AD_LOG_NEW), typed, quarantine, batch="2")


@pytest.mark.parametrize("zone", ["UTC", "Asia/Shanghai", "America/New_York"])
def test_event_text_is_utc_in_every_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(1705276800000,), (-1,), (None,)], "trigger_time long")
        out = convert_time_columns(df).selectExpr("event_text", "unix_seconds(event_ts) s").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(r) for r in out] == [("2024-01-15 00:00:00", 1705276800), ("1969-12-31 23:59:59", -1), (None, None)]
