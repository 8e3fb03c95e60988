"""The nine daily reports on hand-built edge cases: day bounds, late filing,
thresholds, blank keys, NULLs and orphan keys."""

import pytest

from gamepulse.functions.timeparse import day_range
from gamepulse.plans import ads, modes, payments
from tests.fixtures import DAY, edge_tables


@pytest.fixture(scope="module")
def t(spark):
    return edge_tables(spark)


def by_source(df, cols):
    return {r["source"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_clicks_day_bounds_and_attribution(t):
    out = by_source(ads.ad_clicks_daily(t, DAY), ads.CLICK_MEASURES)
    assert out == {"a": (2, 1, 1, 1, 0, 0), "b": (0,) * 6, "c": (0,) * 6}


def test_os_report_counts_every_channel(t):
    out = by_source(ads.ad_os_daily(t, DAY), ads.VIEW_MEASURES)
    assert out == {"a": (5, 43, 5, 6, 16, 10), "b": (0,) * 6, "c": (0,) * 6}


def test_region_is_untrimmed_and_thresholded(t):
    rows = ads.ad_region_daily(t, DAY).collect()
    assert [(r["address"], *[r[c] for c in ads.VIEW_MEASURES]) for r in rows] == [
        (" ", 1, 11, 1, 0, 11, 0)
    ]


@pytest.mark.parametrize("report,col", [(ads.ad_device_daily, "phone_model"), (ads.ad_referrer_daily, "domain_name")])
def test_trimmed_dimensions(t, report, col):
    rows = report(t, DAY).collect()
    assert [(r[col], *[r[c] for c in ads.VIEW_MEASURES]) for r in rows] == [("x", 2, 11, 2, 6, 5, 0)]


def _nonzero(row, cols):
    return {c: row[c] for c in cols if row[c] != 0}


def test_mode_players(t):
    rows = {r["source"]: r for r in modes.mode_players_daily(t, DAY).collect()}
    assert set(rows) == {"a", "b"}
    assert _nonzero(rows["a"], modes.PLAYER_COUNT_COLUMNS) == {"cj_count": 2, "x_count": 1}
    assert _nonzero(rows["b"], modes.PLAYER_COUNT_COLUMNS) == {}
    assert rows["a"]["play_wear"] == "s1"


def test_mode_rake(t):
    rows = {r["source"]: r for r in modes.mode_rake_daily(t, DAY).collect()}
    assert _nonzero(rows["a"], modes.RAKE_COLUMNS) == {"cj_tax": 15, "br_tax": -3}
    assert _nonzero(rows["b"], modes.RAKE_COLUMNS) == {}


def test_mode_rake_counts(t):
    rows = {r["source"]: r for r in modes.mode_rake_counts_daily(t, DAY).collect()}
    assert _nonzero(rows["a"], modes.RAKE_COUNT_COLUMNS) == {
        "cj_tax_uc": 2, "cj_tax_c": 3, "br_tax_uc": 1, "br_tax_c": 1,
    }


def test_payments_cohorts_and_realms(t):
    rows = payments.payments_daily(t, DAY).collect()
    got = {(r["source"], r["play_wear"]): tuple(r[c] for c in payments.PAYMENT_MEASURES) for r in rows}
    a = (4, 310, 1, 30, 2, 200)
    c = (1, None, 0, 0, 1, None)
    assert got == {("a", "s1"): a, ("a", "s2"): a, ("c", "s1"): c, ("c", "s2"): c}


def test_backfills_equal_daily_reports(t):
    one = sorted(map(tuple, ads.ad_os_daily(t, DAY).collect()))
    many = ads.ad_os_days(t, day_range("2024-01-14", "2024-01-16"))
    assert sorted(map(tuple, many.where("day_time = '2024-01-15'").collect())) == one
    rake = sorted(map(tuple, modes.mode_rake_daily(t, DAY).collect()))
    rake_many = modes.mode_rake_days(t, day_range("2024-01-14", "2024-01-16")).where("day_time = '2024-01-15'")
    assert sorted(map(tuple, rake_many.collect())) == rake
    pay = sorted(map(tuple, payments.payments_daily(t, DAY).collect()), key=str)
    pay_many = payments.payments_days(t, day_range("2024-01-14", "2024-01-16")).where("day_time = '2024-01-15'")
    assert sorted(map(tuple, pay_many.collect()), key=str) == pay
