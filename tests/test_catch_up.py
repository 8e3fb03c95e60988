"""Late files: only what they can change is computed again, and it shows in one step."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gamepulse import schemas
from gamepulse.functions.timeparse import iso_event_seconds, seconds_day
from gamepulse.plans import publishing
from gamepulse.sinks.manifest import Manifest
from gamepulse.sources.ledger import changed_days, finished_files
from gamepulse.sources.tables import Tables
from tests.paths import data_root

FIRST, LAST = "2024-01-14", "2024-01-16"
LOGS = ("ad_log", "ad_log_new", "log_coin", "log_pump", "log_player_pay")


def land(t, folder, late):
    """Write the rows of each log that are late, or all others."""
    for name in LOGS:
        if name.startswith("ad_log"):
            is_late = seconds_day(iso_event_seconds("create_date")) == F.lit("2024-01-16").cast("date")
        else:
            is_late = F.col("dt") == "20240116"
        is_late = F.coalesce(is_late, F.lit(False))
        t.table(name).where(is_late if late else ~is_late).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_late_files_refresh_only_their_days(spark, scratch_dir):
    t = Tables(spark, os.path.join(data_root(), "sf0.001"))
    folder, base = f"{scratch_dir}/logs", f"{scratch_dir}/serving"
    land(t, folder, late=False)
    landed = Tables(spark, folder, overrides={n: t.table(n) for n in ("game_info", "playwear_info", "source_info", "ad_cnf", "player")})
    first = publishing.catch_up(landed, base, FIRST, LAST)
    assert all(len(days) == 3 for days in first.values())
    before = Manifest(spark, base).read()
    land(t, folder, late=True)
    # Made-up unfinished upload: it must not count, nor stop the run.
    with open(f"{folder}/log_coin.parquet/half.parquet.tmp", "wb") as file:
        file.write(b"cut off")
    second = publishing.catch_up(landed, base, FIRST, LAST)
    after = Manifest(spark, base).read()
    assert after["version"] == before["version"] + 1
    for report in publishing.REPORTS:
        expected = ["2024-01-16"] if report.log.startswith("ad_log") else ["2024-01-15", "2024-01-16"]
        refreshed = [d.isoformat() for d in second[report.name]]
        assert refreshed == expected if report.log != "log_player_pay" else set(refreshed) <= set(expected)  # few payments here
        old, new = (m["tables"].get(report.name, {}) for m in (before, after))
        assert {p.split("/")[0] for p in new if old.get(p) != new[p]} <= set(expected)
    figures = {(r.report, r.day_time): (r["rows"], r.total) for r in publishing.served_figures(landed, base, FIRST, LAST).collect()}
    for name in ("ad_os_daily", "mode_rake_daily"):
        report = publishing.BY_NAME[name]
        for day in (FIRST, "2024-01-15", LAST):
            want = report.build(t, day).collect()
            assert figures[name, day] == (len(want), sum(v for r in want for c, v in r.asDict().items() if isinstance(v, int) and c != "app_id"))
    assert publishing.catch_up(landed, base, FIRST, LAST) == {r.name: [] for r in publishing.REPORTS}
    assert Manifest(spark, base).read() == after


def test_days_come_from_the_new_files_alone(spark, scratch_dir):
    t = Tables(spark, scratch_dir)
    ms = 1705300000000  # 2024-01-15
    rows = [(1, 22, 5, ms, "20240115"), (1, 22, 5, ms, "20240116"), (1, 22, 5, ms, "20240117"), (1, 22, 5, None, "20240115")]
    for row in rows:
        spark.createDataFrame([row], schemas.LOG_PUMP).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/log_pump.parquet")
    files = {}
    for r in finished_files(t, ["log_pump"]).collect():
        stored = spark.read.parquet(r.path).first()
        files[stored.dt, stored.trigger_time] = r.path
    days = [dt.date(2024, 1, d) for d in (14, 15, 16, 17)]
    assert changed_days(t, "log_pump", [files["20240116", ms]], days) == [days[1]]
    assert changed_days(t, "log_pump", [files["20240117", ms], files["20240115", None]], days) == []


def test_a_failed_catch_up_leaves_everything_as_it_was(spark, scratch_dir, monkeypatch):
    t = Tables(spark, os.path.join(data_root(), "sf0.001"))
    broken = [publishing.BY_NAME["ad_os_daily"], publishing.ServedReport("mode_rake_daily", "log_pump", lambda t, days: 1 / 0, publishing.APP_KEY)]
    monkeypatch.setattr(publishing, "REPORTS", broken)
    monkeypatch.setattr(publishing, "BY_NAME", {r.name: r for r in broken})
    with pytest.raises(ZeroDivisionError):
        publishing.catch_up(t, scratch_dir, FIRST, LAST)
    assert Manifest(spark, scratch_dir).read()["version"] == 0
