"""Streaming jobs: restart from saved progress and end equal to the batch reports."""

import os

import pytest
from pyspark.sql import functions as F

from gamepulse.functions.timeparse import day_range
from gamepulse.plans import ads, modes, payments
from gamepulse.sources.tables import Tables
from gamepulse.streaming import mode_rake
from gamepulse.streaming.ad_os import read_ad_os_stream, run_ad_os_stream
from gamepulse.streaming.mode_rake import read_mode_rake_stream, run_mode_rake_stream
from gamepulse.streaming.payments import read_payments_stream, run_payments_stream
from tests.paths import data_root


def split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` files into ``folder``."""
    df.repartition(parts).write.mode("overwrite").parquet(folder)


def land_by_filing_day(df, folder, days_per_file=3):
    """Land a game log as files in filing-day order, oldest file first, the
    way the log arrives (each file's modification time follows its days)."""
    days = sorted(r["dt"] for r in df.select("dt").distinct().collect())
    for i in range(0, len(days), days_per_file):
        chunk = days[i : i + days_per_file]
        target = os.path.join(folder, f"part{i:03d}")
        df.where(F.col("dt").isin(chunk)).coalesce(1).write.parquet(target)
        for name in os.listdir(target):
            os.utime(os.path.join(target, name), (1_700_000_000 + i, 1_700_000_000 + i))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def t(spark):
    return Tables(spark, os.path.join(data_root(), "sf0.01"))


def test_ad_os_stream_resumes_without_double_counting(spark, t, scratch_dir):
    src, work = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "work")
    views = t.ad_log_new
    first, second = views.randomSplit([0.5, 0.5], seed=7)
    split_into_files(first, os.path.join(src, "a"), 3)
    run_ad_os_stream(spark, src + "/*", t.ad_cnf, t.source_info, work, max_files_per_trigger=1)
    # More files land; the restarted stream must pick up only those.
    split_into_files(second, os.path.join(src, "b"), 2)
    run_ad_os_stream(spark, src + "/*", t.ad_cnf, t.source_info, work, max_files_per_trigger=1)
    got = read_ad_os_stream(spark, work).where("day_time = '2024-01-15'")
    want = ads.ad_os_daily(t, "2024-01-15").where("pv_count > 0")
    assert rows(got) == rows(want)


def test_mode_rake_stream_equals_backfill(spark, t, scratch_dir):
    src, work = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "work")
    land_by_filing_day(t.log_pump, src)
    run_mode_rake_stream(t, src + "/*", "2024-01-12", "2024-01-16", work, max_files_per_trigger=1)
    got = read_mode_rake_stream(t, work, "2024-01-12", "2024-01-16")
    want = modes.mode_rake_days(t, day_range("2024-01-12", "2024-01-16")).drop("app_id")
    assert rows(got) == rows(want)


def test_payments_stream_equals_daily_channel_report(spark, t, scratch_dir):
    src, work = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "work")
    land_by_filing_day(t.log_player_pay, src)
    run_payments_stream(t, src + "/*", "2024-01-12", "2024-01-16", work, max_files_per_trigger=1)
    got = read_payments_stream(spark, work)
    want = payments.payments_channel_days(t, "2024-01-12", "2024-01-16")
    assert rows(got) == rows(want)


def test_payments_and_rake_streams_resume_after_more_files_land(spark, t, scratch_dir):
    early = "20240114"
    for log, run, read, want in (
        (t.log_player_pay, run_payments_stream, lambda w: read_payments_stream(spark, w),
         payments.payments_channel_days(t, "2024-01-12", "2024-01-16")),
        (t.log_pump, run_mode_rake_stream, lambda w: read_mode_rake_stream(t, w, "2024-01-12", "2024-01-16"),
         modes.mode_rake_days(t, day_range("2024-01-12", "2024-01-16")).drop("app_id")),
    ):
        src = os.path.join(scratch_dir, f"in-{id(log)}")
        work = os.path.join(scratch_dir, f"work-{id(log)}")
        land_by_filing_day(log.where(F.col("dt") <= early), os.path.join(src, "a"))
        run(t, src + "/*/*", "2024-01-12", "2024-01-16", work, max_files_per_trigger=1)
        land_by_filing_day(log.where(F.col("dt") > early), os.path.join(src, "b"))
        run(t, src + "/*/*", "2024-01-12", "2024-01-16", work, max_files_per_trigger=1)
        assert rows(read(work)) == rows(want)


def test_ad_os_replayed_batch_replaces_its_contribution(spark, t, scratch_dir):
    from gamepulse.streaming.ad_os import AdOsStream

    job = AdOsStream(spark, t.ad_cnf, t.source_info, scratch_dir)
    first, second = t.ad_log_new.randomSplit([0.5, 0.5], seed=3)
    job.process(first, 0)
    job.process(second, 1)
    job.process(second, 1)  # the same micro-batch again, as after a restart
    job.process(spark.createDataFrame([], t.ad_log_new.schema), 2)
    got = read_ad_os_stream(spark, scratch_dir).where("day_time = '2024-01-15'")
    want = ads.ad_os_daily(t, "2024-01-15").where("pv_count > 0")
    assert rows(got) == rows(want)
    assert len([p for p in job.runs.parts() if p.startswith("2024-01-15/")]) <= 2


def test_rows_filed_early_count_when_their_file_arrives_last(spark, t, scratch_dir):
    first, last = "2024-01-12", "2024-01-16"
    for log, run, read, want in (
        (t.log_player_pay, run_payments_stream, lambda w: read_payments_stream(spark, w), payments.payments_channel_days(t, first, last)),
        (t.log_pump, run_mode_rake_stream, lambda w: read_mode_rake_stream(t, w, first, last), modes.mode_rake_days(t, day_range(first, last)).drop("app_id")),
    ):
        src, work = (os.path.join(scratch_dir, f"{kind}-{id(log)}") for kind in ("in", "work"))
        for i, part in enumerate((log.where("dt > '20240114'"), log.where("dt <= '20240114'"))):
            part.coalesce(1).write.parquet(os.path.join(src, str(i)))
            run(t, src + "/*", first, last, work, max_files_per_trigger=1)
        assert rows(read(work)) == rows(want)


def test_a_rake_batch_that_runs_again_counts_once(spark, scratch_dir):
    table = mode_rake._table(spark, scratch_dir)

    def sums(coins):
        zeros = [0] * (len(mode_rake.RAKE_COLUMNS) - 1)
        return spark.createDataFrame([("2024-01-15", "g", 1, "a", coins, *zeros)], mode_rake.KEYS + mode_rake.RAKE_COLUMNS)

    for batch_id, coins, total in [(0, 5, 5), (1, 7, 12), (1, 7, 12), (2, 1, 13), (2, 1, 13), (3, 4, 17)]:
        mode_rake.add_batch(table, sums(coins), batch_id)
        row = table.read().first()
        assert row.cj_tax + row.cj_tax_earlier == total
