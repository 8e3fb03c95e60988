"""Daily run of the nine reports, refresh and backfill publication."""

import datetime as dt
import os

import pytest

from gamepulse.plans import publishing
from gamepulse.sources.tables import Tables
from tests.fixtures import edge_tables
from tests.paths import data_root


@pytest.fixture(scope="module")
def t(spark):
    return Tables(spark, os.path.join(data_root(), "sf0.01"))


def served(t, base, name):
    schema = publishing.BY_NAME[name].build(t, "2024-01-15").schema
    return publishing.read_serving(t, base, name, schema)


def snapshot(t, base):
    return {r.name: sorted(map(tuple, served(t, base, r.name).collect()), key=str) for r in publishing.REPORTS}


def test_daily_run_counts_and_is_repeatable(t, scratch_dir):
    day = dt.date(2024, 1, 15)
    first = {r["report"]: r["rows"] for r in publishing.daily_reports_run(t, scratch_dir, day).collect()}
    assert set(first) == {r.name for r in publishing.REPORTS}
    for r in publishing.REPORTS:
        assert first[r.name] == r.build(t, day).count()
    before = snapshot(t, scratch_dir)
    publishing.daily_reports_run(t, scratch_dir, day)
    assert snapshot(t, scratch_dir) == before


def test_default_day_is_an_hour_ago():
    from gamepulse.functions.timeparse import hour_ago_day

    assert hour_ago_day(dt.datetime(2024, 1, 16, 0, 30)) == dt.date(2024, 1, 15)
    assert hour_ago_day(dt.datetime(2024, 1, 16, 1, 0)) == dt.date(2024, 1, 16)


def test_backfill_leaves_other_days(t, scratch_dir):
    publishing.publish_report(t, scratch_dir, "ad_os_daily", "2024-01-20")
    before = served(t, scratch_dir, "ad_os_daily").where("day_time = '2024-01-20'")
    before = sorted(map(tuple, before.collect()))
    out = publishing.backfill(t, scratch_dir, "ad_os_daily", "2024-01-12", "2024-01-14")
    assert out.count() == 3 * t.source_info.count()
    after = served(t, scratch_dir, "ad_os_daily")
    assert sorted(map(tuple, after.where("day_time = '2024-01-20'").collect())) == before
    assert after.select("day_time").distinct().count() == 4


def test_both_apps_of_a_game_are_published(t, scratch_dir):
    n, repeated = publishing.publish_report(t, scratch_dir, "mode_rake_daily", "2024-01-15")
    assert repeated is None
    rows = served(t, scratch_dir, "mode_rake_daily")
    assert rows.count() == n
    assert rows.select("game_id", "app_id").distinct().groupBy("game_id").count().where("count > 1").count() > 0


def test_repeated_serving_keys_are_reported_not_published(t, scratch_dir):
    channels = t.source_info
    twice = t.with_overrides(source_info=channels.union(channels.where("source = '10001'")))
    n, repeated = publishing.publish_report(twice, scratch_dir, "ad_os_daily", "2024-01-15")
    aside = t.spark.read.parquet(publishing.repeated_keys_path(scratch_dir, publishing.BY_NAME["ad_os_daily"]))
    assert {r.source for r in aside.collect()} == {"10001"}
    assert repeated.count() == aside.count() > 1
    assert served(t, scratch_dir, "ad_os_daily").count() == n - aside.count()


class CountedTables(Tables):
    """Tables that note how often each of them is read."""

    def table(self, name):
        self.reads = getattr(self, "reads", []) + [name]
        return super().table(name)


def test_reports_on_one_log_share_its_reading(spark, scratch_dir):
    edges = edge_tables(spark)  # with blank and missing values, rows on the bounds of a day and unknown players
    counted = CountedTables(spark, edges.root, overrides=edges.overrides)
    days = ["2024-01-14", "2024-01-15", "2024-01-16"]
    wanted = {r.name: days for r in publishing.REPORTS} | {"mode_rake_daily": days[1:], "ad_region_daily": days[1:2]}
    published = publishing.publish_days(counted, scratch_dir, wanted)
    assert {log: counted.reads.count(log) for log in publishing.IN_COMMON} == {"ad_log_new": 1, "log_pump": 1}
    for report in publishing.REPORTS:
        own = report.build_days(edges, wanted[report.name])
        assert published[report.name].columns == own.columns
        assert sorted(map(str, published[report.name].collect())) == sorted(map(str, own.collect()))
