"""Game-mode reports: players, rake and rake counts per game mode and main channel.

A game-log row counts for day D when it was filed under ``dt`` D or D+1 and
its ``trigger_time`` (epoch ms) falls inside D; its player (``uid = id``)
gives the app and channel.  The spine is every app of a game paired with the
game's level-1 channels, so idle channels show zeros.

Plan shape, chosen for scale:

1. the day's rows are read with ``dt`` partition pruning and a
   ``trigger_time`` range pushed to Parquet, and only known mode codes;
2. they are reduced to one narrow row per player and mode with its rows and
   coin sum (map-side partial aggregation collapses bots and whales before
   any shuffle);
3. those rows join the players by id, the only join of large tables; where
   the players are stored in buckets of ids (``sources.players``), they stay put;
4. a final aggregation per app and channel turns them into distinct players per
   mode (one row per player and mode), rows and sums, and the tiny result
   densifies the spine.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.codes import DEFAULT_REALM, KNOWN_MODE_CODES, MODE_NAMES, PLAYER_MODES, RAKE_MODES
from gamepulse.functions.timeparse import (
    as_date,
    date_text,
    day_label,
    day_lit,
    filing_keys,
    millis_day,
    millis_on_days,
)
from gamepulse.operators.aggregates import (
    code_distinct,
    code_rows,
    code_sum,
    count_when,
    per_entity_codes,
)
from gamepulse.operators.filters import project_report
from gamepulse.operators.joins import by_player, channel_spine, densify, players_of_games, players_on_spine
from gamepulse.operators.ranking import top_k_per_group
from gamepulse.sources.tables import Tables, filed_within

ONE_DAY = _dt.timedelta(days=1)

PLAYER_COUNT_COLUMNS = [f"{p}_count" for p, _ in PLAYER_MODES]
RAKE_COLUMNS = [f"{p}_tax" for p, _ in RAKE_MODES]
RAKE_COUNT_COLUMNS = [c for p, _ in RAKE_MODES for c in (f"{p}_tax_uc", f"{p}_tax_c")]


def windowed_log(log: DataFrame, day, codes: list[int] | None = None) -> DataFrame:
    """Rows of a game log that a report for ``day`` sees (see ``windowed_days``)."""
    return windowed_days(log, [day], codes).drop("event_day")


def windowed_days(log: DataFrame, days: Sequence, codes: list[int] | None = None) -> DataFrame:
    """Rows that count on one of ``days``, with that day as ``event_day``.

    A row counts on its event day when it was filed that day or the next.
    The ``dt`` list prunes partitions; the ``trigger_time`` range is a plain
    comparison that Parquet statistics can use.
    """
    days = sorted({as_date(d) for d in days})
    rows = log.where(F.col("dt").isin(sorted({k for d in days for k in filing_keys(d)})))
    rows = rows.where(millis_on_days("trigger_time", days[0], days[-1]))
    if codes is not None:
        rows = rows.where(F.col("system_type").isin(codes))
    if len(days) == 1:  # the two conditions above say it all
        return rows.withColumn("event_day", F.lit(days[0]))
    rows = rows.withColumn("event_day", millis_day("trigger_time"))
    return rows.where(F.col("event_day").isin(days) & filed_within(F.col("event_day")))


def spine_of(t: Tables) -> DataFrame:
    """``(game_id, app_id, source)`` for every app and level-1 channel."""
    return channel_spine(t.game_info, t.source_info, level=1)


def spine_players(t: Tables) -> DataFrame:
    """Players whose app and channel are a spine row: ``id, game_id, app_id, source``."""
    player = t.player.select("id", "app_id", "channel_id")
    return players_on_spine(player, spine_of(t)).select("id", "game_id", "app_id", "source")


def _mode_report(
    t: Tables,
    days: Sequence,
    log_name: str,
    codes: list[int],
    value_col: str | None,
    measures: list[Column],
    names: list[str],
) -> DataFrame:
    rows = windowed_days(t.table(log_name), days, codes)
    per_player = per_entity_codes(rows, ["event_day"], "uid", "system_type", value_col)
    players = t.player.select("id", "app_id", F.col("channel_id").alias("source"))
    agg = by_player(per_player, players).groupBy("event_day", "app_id", "source").agg(*measures)
    spine = spine_of(t).withColumn("event_day", F.explode(F.array(*[F.lit(as_date(d)) for d in days])))
    out = densify(spine, agg, ["event_day", "app_id", "source"], names)
    columns = [date_text(F.col("event_day")).alias("day_time"), "game_id", "source", *names]
    return project_report(out, [*columns, F.lit(DEFAULT_REALM).alias("play_wear"), "app_id"])


def mode_players_days(t: Tables, days: Sequence) -> DataFrame:
    """``mode_players_daily`` for each of ``days`` in one pass."""
    measures = [
        F.lit(0).cast("bigint").alias(f"{p}_count") if c is None else code_distinct("system_type", c).alias(f"{p}_count")
        for p, c in PLAYER_MODES
    ]
    codes = [c for _, c in PLAYER_MODES if c is not None]
    return _mode_report(t, days, "log_coin", codes, None, measures, PLAYER_COUNT_COLUMNS)


def rake_days(t: Tables, days: Sequence) -> DataFrame:
    """The measures of both rake reports for each of ``days`` in one pass."""
    measures = [code_sum("system_type", c).alias(f"{p}_tax") for p, c in RAKE_MODES]
    for p, c in RAKE_MODES:
        measures.append(code_distinct("system_type", c).alias(f"{p}_tax_uc"))
        measures.append(code_rows("system_type", c).alias(f"{p}_tax_c"))
    return _mode_report(t, days, "log_pump", KNOWN_MODE_CODES, "coin", measures, RAKE_COLUMNS + RAKE_COUNT_COLUMNS)


def _rake_on(t: Tables, days: Sequence, rake: DataFrame | None, names: list[str]) -> DataFrame:
    """The measures ``names`` of ``rake_days``, taken from ``rake`` if that is at hand."""
    rows = rake_days(t, days) if rake is None else rake.where(F.col("day_time").isin([day_label(d) for d in days]))
    return rows.select("day_time", "game_id", "source", *names, "play_wear", "app_id")


def mode_rake_days(t: Tables, days: Sequence, rake: DataFrame | None = None) -> DataFrame:
    """``mode_rake_daily`` for each of ``days`` in one pass over the log, or from its ``rake_days``."""
    return _rake_on(t, days, rake, RAKE_COLUMNS)


def mode_rake_counts_days(t: Tables, days: Sequence, rake: DataFrame | None = None) -> DataFrame:
    """``mode_rake_counts_daily`` for each of ``days`` in one pass over the log, or from its ``rake_days``."""
    return _rake_on(t, days, rake, RAKE_COUNT_COLUMNS)


def mode_players_daily(t: Tables, day) -> DataFrame:
    """Distinct players per game mode, per app and main channel, every game."""
    return mode_players_days(t, [day])


def mode_rake_daily(t: Tables, day) -> DataFrame:
    """Coins raked per game mode, per app and main channel, every game."""
    return mode_rake_days(t, [day])


def mode_rake_counts_daily(t: Tables, day) -> DataFrame:
    """Distinct raked players and rake events per game mode and main channel."""
    return mode_rake_counts_days(t, [day])


# ------------------------------------------------------------ analyses


def mode_name(col: str = "system_type") -> Column:
    return F.element_at(F.create_map(*[x for c, n in MODE_NAMES.items() for x in (F.lit(c), F.lit(n))]), F.col(col))


def game_players(t: Tables) -> DataFrame:
    """``id, game_id, channel_id, reg_time`` of players whose app has a game."""
    return players_of_games(
        t.player.select("id", "app_id", "channel_id", "reg_time"), t.game_info
    ).select("id", "game_id", "channel_id", "reg_time")


def _active_by_channel(t: Tables, day) -> DataFrame:
    """Per ``(game_id, source)``: players of the game's apps on that main channel
    with any ``log_coin`` row of the day, one row per player with its events."""
    rows = windowed_log(t.log_coin, day)
    per_player = rows.groupBy("uid").agg(F.count(F.lit(1)).alias("events"))
    return per_player.join(spine_players(t), F.col("uid") == F.col("id"), "inner")


def _main_channels(t: Tables) -> DataFrame:
    return t.source_info.where(F.col("level") == 1).select("game_id", "source")


def daily_active_players(t: Tables, day) -> DataFrame:
    """Distinct players active in any mode per game and main channel, zero-filled."""
    agg = _active_by_channel(t, day).groupBy("game_id", "source").agg(
        F.count(F.lit(1)).alias("active_players"), F.sum("events").cast("bigint").alias("events")
    )
    out = densify(_main_channels(t), agg, ["game_id", "source"], ["active_players", "events"])
    return out.select(day_lit(day).alias("day_time"), "game_id", "source", "active_players", "events")


def active_players_approx(t: Tables, day, lg_config_k: int = 14) -> DataFrame:
    """Daily active players per game and main channel from HLL sketches.

    The sketch is mergeable (``hll_union_agg``), so daily sketches can be
    stored and rolled up into weekly or monthly actives without rescans.
    """
    agg = _active_by_channel(t, day).groupBy("game_id", "source").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.hll_sketch_estimate(F.hll_sketch_agg("uid", lg_config_k)).cast("double").alias("active_estimate"),
    )
    out = densify(_main_channels(t), agg, ["game_id", "source"], ["events", "active_estimate"])
    return out.select(day_lit(day).alias("day_time"), "game_id", "source", "events", "active_estimate")


def _known_mode_rows(t: Tables, log_name: str, day) -> DataFrame:
    return windowed_log(t.table(log_name), day, KNOWN_MODE_CODES)


def mode_activity_long(t: Tables, day) -> DataFrame:
    """Players, raked players, rake events and coins per game, channel and mode."""
    coin = _known_mode_rows(t, "log_coin", day).select(
        "uid", "system_type", F.lit(1).alias("play"), F.lit(0).alias("rake"), F.lit(None).cast("bigint").alias("coin")
    )
    pump = _known_mode_rows(t, "log_pump", day).select(
        "uid", "system_type", F.lit(0).alias("play"), F.lit(1).alias("rake"), "coin"
    )
    per_player = coin.unionByName(pump).groupBy("uid", "system_type").agg(
        F.sum("play").alias("plays"), F.sum("rake").alias("rakes"), F.sum("coin").alias("coins")
    )
    joined = per_player.join(game_players(t), F.col("uid") == F.col("id"), "inner")
    agg = joined.groupBy("game_id", "channel_id", "system_type").agg(
        count_when(F.col("plays") > 0).alias("players"),
        count_when(F.col("rakes") > 0).alias("rake_players"),
        F.sum("rakes").cast("bigint").alias("rake_events"),
        F.coalesce(F.sum("coins"), F.lit(0)).cast("bigint").alias("rake_coins"),
    )
    return agg.select(
        day_lit(day).alias("day_time"),
        "game_id",
        F.col("channel_id").alias("source"),
        mode_name().alias("mode"),
        "system_type",
        "players",
        "rake_players",
        "rake_events",
        "rake_coins",
    )


def rake_per_active_player(t: Tables, day) -> DataFrame:
    """Rake coins per active player of each game and mode on a day.

    Both logs are reduced to one row per player and mode before the join.
    """
    coin = _known_mode_rows(t, "log_coin", day).select("uid", "system_type", F.lit(1).alias("play"), F.lit(None).cast("bigint").alias("coin"))
    pump = _known_mode_rows(t, "log_pump", day).select("uid", "system_type", F.lit(0).alias("play"), "coin")
    per_player = coin.unionByName(pump).groupBy("uid", "system_type").agg(F.max("play").alias("played"), F.sum("coin").alias("coins"))
    joined = per_player.join(game_players(t), F.col("uid") == F.col("id"), "inner")
    agg = joined.groupBy("game_id", "system_type").agg(
        F.sum("played").cast("bigint").alias("active_players"),
        F.coalesce(F.sum("coins"), F.lit(0)).cast("bigint").alias("rake_coins"),
    )
    each = F.when(F.col("active_players") > 0, F.col("rake_coins") / F.col("active_players")).cast("double")
    columns = [day_lit(day).alias("day_time"), "game_id", mode_name().alias("mode"), "system_type"]
    return agg.select(*columns, "active_players", "rake_coins", each.alias("rake_per_player"))


def top_rake_players(t: Tables, day, k: int = 10) -> DataFrame:
    """The k players with most rake per game on a day."""
    rows = windowed_log(t.log_pump, day)
    per_player = rows.groupBy("uid").agg(
        F.coalesce(F.sum("coin"), F.lit(0)).cast("bigint").alias("rake_coins"),
        F.count(F.lit(1)).alias("rake_events"),
    )
    joined = per_player.join(game_players(t), F.col("uid") == F.col("id"), "inner")
    ranked = top_k_per_group(
        joined.select("game_id", "uid", "rake_coins", "rake_events"),
        ["game_id"],
        [F.col("rake_coins").desc(), F.col("uid").asc()],
        k,
        bucket_by=["uid"],
    )
    return ranked.select(
        day_lit(day).alias("day_time"), "game_id", F.col("rank").cast("int"), "uid", "rake_coins", "rake_events"
    )


def mode_rake_share(t: Tables, day) -> DataFrame:
    """Each mode's share of a game's rake on a day."""
    rows = _known_mode_rows(t, "log_pump", day)
    per_player = rows.groupBy("uid", "system_type").agg(F.sum("coin").alias("coins"))
    joined = per_player.join(game_players(t), F.col("uid") == F.col("id"), "inner")
    agg = joined.groupBy("game_id", "system_type").agg(
        F.coalesce(F.sum("coins"), F.lit(0)).cast("bigint").alias("rake_coins")
    )
    # At most twelve rows per game: the per-game total is a tiny aggregate.
    totals = agg.groupBy("game_id").agg(F.sum("rake_coins").alias("total"))
    out = agg.join(totals, "game_id")
    share = F.when(F.col("total") != 0, F.col("rake_coins") / F.col("total")).cast("double")
    return out.select(
        day_lit(day).alias("day_time"), "game_id", mode_name().alias("mode"), "rake_coins", share.alias("share")
    )


def rake_quantiles_approx(t: Tables, day, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of coins per rake event, per game and mode."""
    rows = _known_mode_rows(t, "log_pump", day).where(F.col("coin").isNotNull())
    joined = rows.join(game_players(t).select("id", "game_id"), F.col("uid") == F.col("id"), "inner")
    agg = joined.groupBy("game_id", "system_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("coin", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select(
        day_lit(day).alias("day_time"),
        "game_id",
        mode_name().alias("mode"),
        "events",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def player_daily_activity(t: Tables) -> DataFrame:
    """Per player and event day: play and rake events, coins raked, modes played."""
    coin = t.log_coin.where(F.col("trigger_time").isNotNull()).select(
        "uid", "trigger_time", "system_type", F.lit(1).alias("play"), F.lit(0).alias("rake"),
        F.lit(None).cast("bigint").alias("coin"),
    )
    pump = t.log_pump.where(F.col("trigger_time").isNotNull()).select(
        "uid", "trigger_time", "system_type", F.lit(0).alias("play"), F.lit(1).alias("rake"), "coin"
    )
    rows = coin.unionByName(pump).withColumn("day", millis_day("trigger_time"))
    agg = rows.groupBy("uid", "day").agg(
        F.sum("play").cast("bigint").alias("play_events"),
        F.sum("rake").cast("bigint").alias("rake_events"),
        F.coalesce(F.sum("coin"), F.lit(0)).cast("bigint").alias("rake_coins"),
        F.count_distinct("system_type").alias("modes_played"),
    )
    return agg.select("uid", date_text(F.col("day")).alias("day"), "play_events", "rake_events", "rake_coins", "modes_played")


def lapsed_players_weekly(t: Tables, first) -> DataFrame:
    """Players active in the week from ``first`` but not in the week after."""
    a = as_date(first)
    b = a + _dt.timedelta(days=7)
    rows = t.log_coin.where(millis_on_days("trigger_time", a, a + _dt.timedelta(days=13)))
    week2 = millis_on_days("trigger_time", b, b + _dt.timedelta(days=6))
    per_player = rows.groupBy("uid").agg(
        count_when(~week2).alias("w1"), count_when(week2).alias("w2")
    )
    joined = per_player.where(F.col("w1") > 0).join(game_players(t), F.col("uid") == F.col("id"), "inner")
    agg = joined.groupBy("game_id", "channel_id").agg(
        F.count(F.lit(1)).alias("active_week1"), count_when(F.col("w2") == 0).alias("lapsed")
    )
    return agg.select(
        day_lit(a).alias("week_start"),
        "game_id",
        F.col("channel_id").alias("source"),
        "active_week1",
        "lapsed",
        (F.col("lapsed") / F.col("active_week1")).cast("double").alias("lapse_rate"),
    )
