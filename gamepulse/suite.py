"""The standard query set: every report and analysis bound to fixed parameters.

Each function takes ``(spark, root)``, reads the input tables under ``root``
(``<root>/<table>.parquet``) and returns the result DataFrame without running
it.  The parameters are fixed, like the validation parameters of a benchmark,
so results can be compared across engines and over time: the report day is
2024-01-15, ranges run 2024-01-10 to 2024-01-23 and the hourly refresh runs
at 2024-01-16 00:30 UTC.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from gamepulse.operators import dates
from gamepulse.plans import ads, modes, payments, player_sets, players, publishing, quality, sessions
from gamepulse.session import work_dir
from gamepulse.sinks import text
from gamepulse.sinks.tolerant import Constraint, split_by_constraints
from gamepulse.sources import landing
from gamepulse.sources.tables import Tables
from gamepulse.streaming import ad_os as ad_os_stream_job
from gamepulse.streaming import mode_rake as mode_rake_stream_job
from gamepulse.streaming import payments as payments_stream_job

REPORT_DAY = _dt.date(2024, 1, 15)
RANGE_FIRST = _dt.date(2024, 1, 10)
RANGE_LAST = _dt.date(2024, 1, 23)
WEEK_END = _dt.date(2024, 1, 21)
WEEK_START = _dt.date(2024, 1, 10)
RUN_TIME = _dt.datetime(2024, 1, 16, 0, 30, tzinfo=_dt.timezone.utc)


def _t(spark: SparkSession, root: str) -> Tables:
    """Fresh for every query, so that a game or channel added since the last one counts."""
    return Tables(spark, root)


# ---- the nine daily reports: computed, upserted into a serving table, returned


def _published(spark: SparkSession, root: str, name: str) -> DataFrame:
    return publishing.run_report(_t(spark, root), work_dir(spark, "serving"), name, REPORT_DAY)


def ad_clicks_daily(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, root, "ad_clicks_daily")


def ad_os_daily(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, root, "ad_os_daily")


def ad_region_daily(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, root, "ad_region_daily")


def ad_device_daily(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, root, "ad_device_daily")


def ad_referrer_daily(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, root, "ad_referrer_daily")


def mode_players_daily(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, root, "mode_players_daily")


def mode_rake_daily(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, root, "mode_rake_daily")


def mode_rake_counts_daily(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, root, "mode_rake_counts_daily")


def payments_daily(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, root, "payments_daily")


# ---- ad analyses


def ad_clicks_by_token_daily(spark: SparkSession, root: str) -> DataFrame:
    return ads.ad_clicks_by_token_daily(_t(spark, root), REPORT_DAY)


def ad_hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    return ads.ad_hourly_traffic(_t(spark, root), REPORT_DAY)


def ad_os_weekly_visitors(spark: SparkSession, root: str) -> DataFrame:
    return ads.ad_os_weekly_visitors(_t(spark, root), WEEK_END)


def ad_region_os_mix(spark: SparkSession, root: str) -> DataFrame:
    return ads.ad_region_os_mix(_t(spark, root), REPORT_DAY)


def ad_top_referrers(spark: SparkSession, root: str) -> DataFrame:
    return ads.ad_top_referrers(_t(spark, root), REPORT_DAY)


def ad_top_ips(spark: SparkSession, root: str) -> DataFrame:
    return ads.ad_top_ips(_t(spark, root), REPORT_DAY)


def ad_visitor_return_days(spark: SparkSession, root: str) -> DataFrame:
    return ads.ad_visitor_return_days(_t(spark, root), RANGE_FIRST, RANGE_LAST)


def ad_tokens_without_traffic(spark: SparkSession, root: str) -> DataFrame:
    return ads.ad_tokens_without_traffic(_t(spark, root), REPORT_DAY, REPORT_DAY)


def ad_uv_approx(spark: SparkSession, root: str) -> DataFrame:
    return ads.ad_uv_approx(_t(spark, root), REPORT_DAY)


def ad_os_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Recompute the page-view report for every day of the range and upsert each day."""
    base = work_dir(spark, "serving")
    return publishing.backfill(_t(spark, root), base, "ad_os_daily", RANGE_FIRST, RANGE_LAST)


# ---- players and modes


def registrations_daily(spark: SparkSession, root: str) -> DataFrame:
    return players.registrations_daily(_t(spark, root), REPORT_DAY)


def game_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    return players.game_daily_kpis(_t(spark, root), REPORT_DAY)


def new_player_pay_conversion(spark: SparkSession, root: str) -> DataFrame:
    return players.new_player_pay_conversion(_t(spark, root), REPORT_DAY)


def channel_funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    return players.channel_funnel_daily(_t(spark, root), REPORT_DAY)


def daily_active_players(spark: SparkSession, root: str) -> DataFrame:
    return modes.daily_active_players(_t(spark, root), REPORT_DAY)


def active_players_approx(spark: SparkSession, root: str) -> DataFrame:
    return modes.active_players_approx(_t(spark, root), REPORT_DAY)


def mode_activity_long(spark: SparkSession, root: str) -> DataFrame:
    return modes.mode_activity_long(_t(spark, root), REPORT_DAY)


def mode_players_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Seven days of stored player sets, united."""
    return player_sets.mode_players_weekly(_t(spark, root), work_dir(spark, "player-sets"), WEEK_END)


def active_players_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Daily, weekly and monthly active players from stored player sets."""
    base = work_dir(spark, "player-sets")
    return player_sets.active_players_rolling(_t(spark, root), base, RANGE_FIRST, RANGE_LAST)


def rake_per_active_player(spark: SparkSession, root: str) -> DataFrame:
    return modes.rake_per_active_player(_t(spark, root), REPORT_DAY)


def top_rake_players(spark: SparkSession, root: str) -> DataFrame:
    return modes.top_rake_players(_t(spark, root), REPORT_DAY)


def mode_rake_share(spark: SparkSession, root: str) -> DataFrame:
    return modes.mode_rake_share(_t(spark, root), REPORT_DAY)


def rake_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return modes.rake_quantiles_approx(_t(spark, root), REPORT_DAY)


def player_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    return modes.player_daily_activity(_t(spark, root))


def lapsed_players_weekly(spark: SparkSession, root: str) -> DataFrame:
    return modes.lapsed_players_weekly(_t(spark, root), WEEK_START)


def mode_rake_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Recompute the rake report for every day of the range and upsert each day."""
    base = work_dir(spark, "serving")
    return publishing.backfill(_t(spark, root), base, "mode_rake_daily", RANGE_FIRST, RANGE_LAST).drop("app_id")


# ---- payments


def payments_channel_daily(spark: SparkSession, root: str) -> DataFrame:
    return payments.payments_channel_daily(_t(spark, root), REPORT_DAY)


def payments_range_totals(spark: SparkSession, root: str) -> DataFrame:
    return payments.payments_range_totals(_t(spark, root), RANGE_FIRST, RANGE_LAST)


def payments_weekly_channel(spark: SparkSession, root: str) -> DataFrame:
    return payments.payments_weekly_channel(_t(spark, root), WEEK_END)


def revenue_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return payments.revenue_by_hour(_t(spark, root), REPORT_DAY)


def payment_status_daily(spark: SparkSession, root: str) -> DataFrame:
    return payments.payment_status_daily(_t(spark, root), REPORT_DAY)


def first_payment_day(spark: SparkSession, root: str) -> DataFrame:
    return payments.first_payment_day(_t(spark, root))


def top_payers_daily(spark: SparkSession, root: str) -> DataFrame:
    return payments.top_payers_daily(_t(spark, root), REPORT_DAY)


def revenue_by_reg_cohort(spark: SparkSession, root: str) -> DataFrame:
    return payments.revenue_by_reg_cohort(_t(spark, root))


def payer_repeat_rate(spark: SparkSession, root: str) -> DataFrame:
    return payments.payer_repeat_rate(_t(spark, root), REPORT_DAY)


def arppu_daily(spark: SparkSession, root: str) -> DataFrame:
    return payments.arppu_daily(_t(spark, root), REPORT_DAY)


def payments_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Recompute the payments report for every day of the range and upsert each day."""
    base = work_dir(spark, "serving")
    return publishing.backfill(_t(spark, root), base, "payments_daily", RANGE_FIRST, RANGE_LAST)


# ---- data quality


def ad_log_unattributed(spark: SparkSession, root: str) -> DataFrame:
    return quality.ad_log_unattributed(_t(spark, root))


def ad_os_unmatched_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.ad_os_unmatched_values(_t(spark, root))


def unknown_mode_codes(spark: SparkSession, root: str) -> DataFrame:
    return quality.unknown_mode_codes(_t(spark, root))


def ad_log_repeated_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.ad_log_repeated_rows(_t(spark, root))


def payment_repeated_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.payment_repeated_rows(_t(spark, root))


def game_log_lateness(spark: SparkSession, root: str) -> DataFrame:
    return quality.game_log_lateness(_t(spark, root))


def players_outside_spine(spark: SparkSession, root: str) -> DataFrame:
    return quality.players_outside_spine(_t(spark, root))


# ---- date transforms


def filter_relative_day(spark: SparkSession, root: str) -> DataFrame:
    """Page views on the day it was one hour before the run time."""
    return dates.filter_relative_day(_t(spark, root).ad_log_new, "create_date", "hour_ago", RUN_TIME)


def convert_time_columns(spark: SparkSession, root: str) -> DataFrame:
    """Add UTC text and a parsed timestamp for the epoch-millisecond time of rake rows."""
    return dates.convert_time_columns(_t(spark, root).log_pump)


def shift_days(spark: SparkSession, root: str) -> DataFrame:
    """Move the day part of page-view times one calendar day forward and back."""
    days = _t(spark, root).ad_log_new.select(F.substring("create_date", 1, 10).alias("day_text"))
    return dates.shift_days(days, "day_text", 1)


# ---- publishing


def daily_reports_run(spark: SparkSession, root: str) -> DataFrame:
    """Run and publish all nine daily reports; one row per report with its row count."""
    return publishing.daily_reports_run(_t(spark, root), work_dir(spark, "serving"), REPORT_DAY)


def current_day_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Hourly refresh: publish the page-view report of the day it was an hour before the run."""
    return publishing.current_day_refresh(_t(spark, root), work_dir(spark, "serving"), RUN_TIME)


# Declared constraints of the payments serving table.
PAYMENTS_CONSTRAINTS = [
    Constraint("day_time", required=True),
    Constraint("game_id", required=True, max_length=64),
    Constraint("source", required=True, max_length=64),
    Constraint("play_wear", required=True),
]


def upsert_tolerant_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Publish the payments report tolerantly; return the rows breaking declared constraints."""
    t = _t(spark, root)
    rows = payments.payments_daily(t, REPORT_DAY)
    valid, rejects = split_by_constraints(rows, PAYMENTS_CONSTRAINTS)
    publishing.publish_rows(t, work_dir(spark, "serving"), publishing.BY_NAME["payments_daily"], valid)
    return rejects


def export_rows_text(spark: SparkSession, root: str) -> DataFrame:
    """Append the ad tokens to a text folder as bracketed lines and read them back."""
    folder = work_dir(spark, "export")
    text.export_rows_text(_t(spark, root).ad_cnf, folder)
    return text.read_lines(spark, folder)


# ---- landing


def ad_log_parse_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Land page views as typed rows by event day; rows without a valid time go to a quarantine."""
    work = work_dir(spark, "landing")
    landing.land_page_views(_t(spark, root).ad_log_new, f"{work}/page_views", f"{work}/quarantine", batch="all")
    return landing.read_typed_page_views(spark, f"{work}/page_views")


def ingest_rake_log_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Land rake rows by filing day; rows no daily report can count go to a quarantine."""
    work = work_dir(spark, "landing")
    landing.land_rake_log(_t(spark, root).log_pump, f"{work}/log_pump", f"{work}/quarantine")
    return landing.read_rake_log(spark, f"{work}/log_pump")


# ---- streams (the table's files are the stream's source)


def ad_os_stream(spark: SparkSession, root: str) -> DataFrame:
    """Keep the per-channel daily page-view measures current from a page-view stream."""
    t = _t(spark, root)
    work = work_dir(spark, "ad-os-stream")
    ad_os_stream_job.run_ad_os_stream(spark, t.path("ad_log_new") + "*", t.ad_cnf, t.source_info, work)
    return ad_os_stream_job.read_ad_os_stream(spark, work)


def mode_rake_stream(spark: SparkSession, root: str) -> DataFrame:
    """Maintain daily rake per mode and main channel from a rake-log stream."""
    t = _t(spark, root)
    work = work_dir(spark, "mode-rake-stream")
    mode_rake_stream_job.run_mode_rake_stream(t, t.path("log_pump") + "*", RANGE_FIRST, RANGE_LAST, work)
    return mode_rake_stream_job.read_mode_rake_stream(t, work, RANGE_FIRST, RANGE_LAST)


def payments_stream(spark: SparkSession, root: str) -> DataFrame:
    """Maintain daily payers and revenue per game and channel from a payment stream."""
    t = _t(spark, root)
    work = work_dir(spark, "payments-stream")
    payments_stream_job.run_payments_stream(t, t.path("log_player_pay") + "*", RANGE_FIRST, RANGE_LAST, work)
    return payments_stream_job.read_payments_stream(spark, work)


def ad_click_through_daily(spark: SparkSession, root: str) -> DataFrame:
    return ads.ad_click_through_daily(_t(spark, root), REPORT_DAY)


def retention_daily(spark: SparkSession, root: str) -> DataFrame:
    return players.retention_daily(_t(spark, root), REPORT_DAY)


def player_sessions(spark: SparkSession, root: str) -> DataFrame:
    return sessions.player_sessions(_t(spark, root))


def peak_concurrent_players(spark: SparkSession, root: str) -> DataFrame:
    return sessions.peak_concurrent_players(_t(spark, root))


def payments_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return payments.payments_reconciliation(_t(spark, root))


def player_value_scores(spark: SparkSession, root: str) -> DataFrame:
    return payments.player_value_scores(_t(spark, root))
