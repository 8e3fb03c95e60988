"""Attribution joins, channel spines and zero-filled densification.

All joins are equi-joins; NULL keys never match.  No join carries a hint:
Spark broadcasts a side whose size it knows to be small, before or during the
run, and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.operators.aggregates import zero_fill


def attribute_by_token(log: DataFrame, ad_cnf: DataFrame) -> DataFrame:
    """Give each ad-log row the game and channel of its token (inner join)."""
    cnf = ad_cnf.select("token", "game_id", "source")
    return log.join(cnf, "token", "inner")


def keep_registered_channels(df: DataFrame, source_info: DataFrame) -> DataFrame:
    """Keep rows whose ``(game_id, source)`` is a registered channel, any level.

    A semi join: a repeated ``source_info`` row never repeats a log row.
    """
    channels = source_info.select("game_id", "source")
    return df.join(channels, ["game_id", "source"], "left_semi")


def game_apps(game_info: DataFrame) -> DataFrame:
    """Distinct ``(game_id, app_id)`` pairs; repeated rows collapse."""
    return game_info.select("game_id", "app_id").distinct()


def channel_spine(
    game_info: DataFrame, source_info: DataFrame, level: int | None = 1
) -> DataFrame:
    """Every app of a game paired with each of the game's channels.

    ``level=1`` keeps main channels only.  Output: ``game_id, app_id, source``.
    """
    channels = source_info
    if level is not None:
        channels = channels.where(F.col("level") == level)
    return game_apps(game_info).join(
        channels.select("game_id", "source"), "game_id", "inner"
    )


def players_of_games(player: DataFrame, game_info: DataFrame) -> DataFrame:
    """Players with the game of their app; players without a game drop.

    ``game_info`` is de-duplicated first, so a repeated row never repeats a
    player.
    """
    return player.join(game_apps(game_info), "app_id", "inner")


def players_on_spine(player: DataFrame, spine: DataFrame) -> DataFrame:
    """Players whose ``(app_id, channel_id)`` is a spine row.

    Output: the player's columns, with ``channel_id`` as ``source``, and ``game_id``.
    """
    channels = spine.withColumnRenamed("source", "channel_id")
    return player.join(channels, ["app_id", "channel_id"], "inner").withColumnRenamed("channel_id", "source")


def join_with_copies(
    df: DataFrame, dimension: DataFrame, on: str, columns: Sequence[str], sums: Sequence[str]
) -> DataFrame:
    """Inner join with the distinct ``columns`` of a dimension, whose repeated rows count.

    Where the dimension holds a row n times, the columns ``sums`` are multiplied
    by n instead of repeating the row, so counts of entities stay right.
    """
    once = dimension.groupBy(*columns).agg(F.count(F.lit(1)).alias("__copies"))
    joined = df.join(once, on, "inner")
    return joined.select(
        *[(F.col(c) * F.col("__copies")).alias(c) if c in sums else F.col(c) for c in joined.columns if c != "__copies"]
    )


def fan_out_realms(df: DataFrame, playwear_info: DataFrame, sums: Sequence[str]) -> DataFrame:
    """Repeat each row once per realm (``play_wear``) of its game."""
    return join_with_copies(df, playwear_info, "game_id", ["game_id", "play_wear"], sums)


def densify(spine: DataFrame, measures: DataFrame, keys: Sequence[str], measure_cols: Sequence[str]) -> DataFrame:
    """Left join from the spine so idle keys appear, with 0 for their measures."""
    return zero_fill(spine.join(measures, list(keys), "left"), measure_cols)


def by_player(log: DataFrame, player: DataFrame, uid: str = "uid") -> DataFrame:
    """Join per-player rows to their player record on ``uid = id``."""
    return log.join(player, log[uid] == player["id"], "inner")
