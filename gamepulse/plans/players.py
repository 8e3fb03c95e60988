"""Player-centred reports: registrations, headline figures, conversion, funnel."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.timeparse import as_date, day_lit, seconds_on_days
from gamepulse.operators.aggregates import count_when
from gamepulse.operators.joins import densify, game_apps, players_of_games
from gamepulse.plans.ads import attributed, view_measures
from gamepulse.plans.modes import windowed_log
from gamepulse.plans.payments import successful_payments
from gamepulse.sources.tables import Tables


def _new_players(t: Tables, day) -> DataFrame:
    """Players of a game registered on D: ``id, game_id, channel_id``.

    The ``reg_time`` range reaches the Parquet reader, so only the day's
    accounts are read from the (large) player table.
    """
    reg = t.player.where(seconds_on_days("reg_time", day)).select("id", "app_id", "channel_id")
    return players_of_games(reg, t.game_info).select("id", "game_id", "channel_id")


def _main_channels(t: Tables) -> DataFrame:
    return t.source_info.where(F.col("level") == 1).select("game_id", "source")


def _by_channel(df: DataFrame, channels: DataFrame) -> DataFrame:
    """Keep rows whose ``channel_id`` is one of the game's listed channels."""
    return df.join(
        channels.withColumnRenamed("source", "channel_id"), ["game_id", "channel_id"], "left_semi"
    )


def registrations_daily(t: Tables, day) -> DataFrame:
    """New accounts per game and main channel, zero for every idle level-1 channel."""
    channels = _main_channels(t)
    new = _by_channel(_new_players(t, day), channels)
    agg = new.groupBy("game_id", F.col("channel_id").alias("source")).agg(
        F.count(F.lit(1)).alias("new_players")
    )
    out = densify(channels, agg, ["game_id", "source"], ["new_players"])
    return out.select(day_lit(day).alias("day_time"), "game_id", "source", "new_players")


def _payer_ids(t: Tables, day) -> DataFrame:
    return successful_payments(t, day).select("player_id").distinct()


def new_player_pay_conversion(t: Tables, day) -> DataFrame:
    """Share of a day's new players on each main channel who also paid that day."""
    channels = _main_channels(t)
    new = _by_channel(_new_players(t, day), channels)
    paid = new.join(_payer_ids(t, day), new["id"] == F.col("player_id"), "left")
    agg = paid.groupBy("game_id", F.col("channel_id").alias("source")).agg(
        F.count(F.lit(1)).alias("new_players"),
        count_when(F.col("player_id").isNotNull()).alias("new_payers"),
    )
    out = densify(channels, agg, ["game_id", "source"], ["new_players", "new_payers"])
    conv = F.when(F.col("new_players") > 0, F.col("new_payers") / F.col("new_players")).cast("double")
    return out.select(
        day_lit(day).alias("day_time"), "game_id", "source", "new_players", "new_payers", conv.alias("conversion")
    )


def channel_funnel_daily(t: Tables, day) -> DataFrame:
    """Ad views and visitors, new players, new payers and revenue per channel."""
    channels = t.source_info.select("game_id", "source")
    ads = attributed(t, "ad_log_new", [day]).groupBy("game_id", "source").agg(*view_measures())
    ads = ads.select("game_id", "source", F.col("pv_count").alias("ad_views"), F.col("uv_count").alias("ad_visitors"))

    new = _by_channel(_new_players(t, day), channels)
    new = new.join(_payer_ids(t, day), new["id"] == F.col("player_id"), "left")
    fresh = new.groupBy("game_id", F.col("channel_id").alias("source")).agg(
        F.count(F.lit(1)).alias("new_players"),
        count_when(F.col("player_id").isNotNull()).alias("new_payers"),
    )

    per_payer = successful_payments(t, day).groupBy("player_id").agg(F.sum("amount").alias("amount"))
    players = _by_channel(
        players_of_games(t.player.select("id", "app_id", "channel_id"), t.game_info),
        channels,
    )
    money = (
        per_payer.join(players, per_payer["player_id"] == players["id"], "inner")
        .groupBy("game_id", F.col("channel_id").alias("source"))
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("revenue"))
    )
    measures = ["ad_views", "ad_visitors", "new_players", "new_payers", "revenue"]
    out = channels
    for part in (ads, fresh, money):
        out = out.join(part, ["game_id", "source"], "left")
    out = out.fillna(0, measures)
    return out.select(
        day_lit(day).alias("day_time"), "game_id", "source", *[F.col(m).cast("bigint").alias(m) for m in measures]
    )


def game_daily_kpis(t: Tables, day) -> DataFrame:
    """Active players, new players, payers, revenue and rake per game on a day.

    The three logs are reduced to one row per player id in a single
    aggregation (union, then ``groupBy``), joined once to the players of
    each game, then rolled up per game.
    """
    coin = windowed_log(t.log_coin, day).select(
        "uid", F.lit(1).alias("plays"), F.lit(0).alias("rakes"), F.lit(None).cast("bigint").alias("coin"),
        F.lit(0).alias("pays"), F.lit(None).cast("bigint").alias("amount"),
    )
    pump = windowed_log(t.log_pump, day).select(
        "uid", F.lit(0).alias("plays"), F.lit(1).alias("rakes"), "coin",
        F.lit(0).alias("pays"), F.lit(None).cast("bigint").alias("amount"),
    )
    pay = successful_payments(t, day).select(
        F.col("player_id").alias("uid"), F.lit(0).alias("plays"), F.lit(0).alias("rakes"),
        F.lit(None).cast("bigint").alias("coin"), F.lit(1).alias("pays"), "amount",
    )
    per = coin.unionByName(pump).unionByName(pay).groupBy("uid").agg(
        F.sum("plays").alias("plays"), F.sum("rakes").alias("rakes"), F.sum("coin").alias("coin"),
        F.sum("pays").alias("pays"), F.sum("amount").alias("amount"),
    )
    players = players_of_games(t.player.select("id", "app_id"), t.game_info)
    activity = (
        per.join(players, per["uid"] == players["id"], "inner")
        .groupBy("game_id")
        .agg(
            count_when(F.col("plays") > 0).alias("active_players"),
            count_when(F.col("pays") > 0).alias("payers"),
            F.sum("amount").alias("revenue"),
            F.sum("coin").alias("rake_coins"),
            F.sum("rakes").alias("rake_events"),
        )
    )
    fresh = _new_players(t, day).groupBy("game_id").agg(F.count(F.lit(1)).alias("new_players"))
    games = game_apps(t.game_info).select("game_id").distinct()
    out = games.join(activity, "game_id", "left").join(fresh, "game_id", "left")
    measures = ["active_players", "new_players", "payers", "revenue", "rake_coins", "rake_events"]
    out = out.fillna(0, measures)
    return out.select(
        day_lit(day).alias("day_time"), "game_id", *[F.col(m).cast("bigint").alias(m) for m in measures]
    )


def retention_daily(t: Tables, day, later_days: tuple[int, ...] = (1, 7)) -> DataFrame:
    """Day-N retention of the players who registered on ``day``, per game and main channel.

    A new player is retained on day D+N when it has a ``log_coin`` row of that
    day filed within the daily window (``dt`` the event day or the next).
    Output per level-1 channel: ``new_players``, then ``retained_dN`` and
    ``retention_dN`` (a share, NULL without new players) for each N.
    """
    channels = _main_channels(t)
    new = _by_channel(_new_players(t, day), channels)
    d = as_date(day)
    flags = []
    for n in later_days:
        active = windowed_log(t.log_coin, d + _dt.timedelta(days=n)).select(F.col("uid").alias(f"a{n}")).distinct()
        new = new.join(active, new["id"] == active[f"a{n}"], "left")
        flags.append(n)
    agg = new.groupBy("game_id", F.col("channel_id").alias("source")).agg(
        F.count(F.lit(1)).alias("new_players"),
        *[count_when(F.col(f"a{n}").isNotNull()).alias(f"retained_d{n}") for n in flags],
    )
    counts = ["new_players", *[f"retained_d{n}" for n in flags]]
    out = densify(channels, agg, ["game_id", "source"], counts)
    rates = [
        F.when(F.col("new_players") > 0, F.col(f"retained_d{n}") / F.col("new_players"))
        .cast("double")
        .alias(f"retention_d{n}")
        for n in flags
    ]
    return out.select(day_lit(d).alias("day_time"), "game_id", "source", *counts, *rates)
