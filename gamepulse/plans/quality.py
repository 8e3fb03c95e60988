"""Data-quality diagnostics: what the daily reports drop, and why.

Each check explains a gap between raw logs and published figures: unreadable
times, unknown tokens or channels, unmatched OS values and mode codes, rows
stored twice, filing lateness and players no report can show.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.codes import KNOWN_MODE_CODES
from gamepulse.functions.timeparse import date_text, dt_date, iso_event_seconds, millis_day, seconds_day
from gamepulse.operators.joins import game_apps
from gamepulse.plans.ads import os_unmatched
from gamepulse.sources.tables import Tables


def ad_log_unattributed(t: Tables) -> DataFrame:
    """Page views the ad reports drop, per day and first reason."""
    cnf = t.ad_cnf.select("token", F.col("game_id").alias("c_game"), F.col("source").alias("c_source"))
    registered = t.source_info.select(
        F.col("game_id").alias("c_game"), F.col("source").alias("c_source"), F.lit(True).alias("registered")
    ).distinct()
    rows = (
        t.ad_log_new.select("token", "create_date")
        .withColumn("event_sec", iso_event_seconds("create_date"))
        .join(cnf, "token", "left")
        .join(registered, ["c_game", "c_source"], "left")
    )
    reason = (
        F.when(F.col("event_sec").isNull(), F.lit("no_time"))
        .when(F.col("c_game").isNull(), F.lit("unknown_token"))
        .when(F.col("registered").isNull(), F.lit("unregistered_channel"))
    )
    dropped = rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
    agg = dropped.groupBy(date_text(seconds_day("event_sec")).alias("day_time"), "reason").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("token").alias("tokens")
    )
    return agg.select("day_time", "reason", "rows", "tokens")


def ad_os_unmatched_values(t: Tables) -> DataFrame:
    """OS values outside every OS column, with daily views and visitors."""
    rows = (
        t.ad_log_new.select("create_date", "os", "pvi")
        .where(os_unmatched("os"))
        .withColumn("event_sec", iso_event_seconds("create_date"))
        .where(F.col("event_sec").isNotNull())
    )
    agg = rows.groupBy(date_text(seconds_day("event_sec")).alias("day_time"), "os").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("pvi").alias("visitors")
    )
    return agg.select("day_time", "os", "rows", "visitors")


def unknown_mode_codes(t: Tables) -> DataFrame:
    """Mode codes no mode report counts, with rows and players per log."""
    parts = []
    for name in ("log_coin", "log_pump"):
        rows = t.table(name).select("uid", "system_type")
        rows = rows.where(F.col("system_type").isNull() | ~F.col("system_type").isin(KNOWN_MODE_CODES))
        parts.append(rows.withColumn("log_name", F.lit(name)))
    rows = parts[0].unionByName(parts[1])
    return rows.groupBy("log_name", "system_type").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("uid").alias("players")
    )


def ad_log_repeated_rows(t: Tables) -> DataFrame:
    """Distinct page-view rows stored more than once, with their copy counts."""
    df = t.ad_log_new
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def payment_repeated_rows(t: Tables) -> DataFrame:
    """Payment rows stored more than once and the revenue they would double count."""
    df = t.log_player_pay
    rep = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return rep.withColumn("surplus_amount", (F.col("amount") * (F.col("copies") - 1)).cast("bigint"))


def game_log_lateness(t: Tables) -> DataFrame:
    """Rows per log, event day and days between event day and filing day."""
    parts = [
        t.log_coin.select(millis_day("trigger_time").alias("event_day"), "dt").withColumn("log_name", F.lit("log_coin")),
        t.log_pump.select(millis_day("trigger_time").alias("event_day"), "dt").withColumn("log_name", F.lit("log_pump")),
        t.log_player_pay.select(seconds_day("pay_time").alias("event_day"), "dt").withColumn(
            "log_name", F.lit("log_player_pay")
        ),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).where(F.col("event_day").isNotNull())
    rows = rows.withColumn("lag_days", F.datediff(dt_date("dt"), F.col("event_day")).cast("int"))
    agg = rows.groupBy("log_name", "event_day", "lag_days").agg(F.count(F.lit(1)).alias("rows"))
    return agg.select(
        "log_name",
        date_text(F.col("event_day")).alias("event_day"),
        "lag_days",
        "rows",
        F.coalesce(F.col("lag_days").isin(0, 1), F.lit(False)).alias("in_daily_window"),
    )


def players_outside_spine(t: Tables) -> DataFrame:
    """Players no mode report can show: no game, unregistered or not level 1."""
    apps = game_apps(t.game_info)
    levels = t.source_info.groupBy("game_id", "source").agg(
        F.max(F.col("level") == 1).alias("main")
    )
    rows = (
        t.player.select("id", "app_id", "channel_id")
        .join(apps, "app_id", "left")
        .join(levels.withColumnRenamed("source", "channel_id"), ["game_id", "channel_id"], "left")
    )
    reason = (
        F.when(F.col("game_id").isNull(), F.lit("no_game"))
        .when(F.col("main").isNull(), F.lit("unregistered"))
        .when(~F.col("main"), F.lit("not_level_1"))
    )
    out = rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return out.groupBy("game_id", "channel_id", "reason").agg(F.count(F.lit(1)).alias("players"))
