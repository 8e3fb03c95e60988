"""Reports over per-game databases.

Some deployments keep each game's accounts and logs in a database of its own,
where player ids are only unique within the game.  ``all_games`` reads those
databases as one set of tables, with ids that carry their game, so every report
runs once for all games and lands them in one serving table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from gamepulse.functions.timeparse import as_date, day_label, hour_ago_day
from gamepulse.plans import publishing
from gamepulse.sources.tables import Tables

#: The tables that every game has for itself, and the column that holds the player.
PER_GAME_TABLES = {"player": "id", "log_coin": "uid", "log_pump": "uid", "log_player_pay": "player_id"}

MODE_REPORTS = ("mode_players_daily", "mode_rake_daily", "mode_rake_counts_daily")
PER_GAME_REPORTS = (*MODE_REPORTS, "payments_daily")


def all_games(shared: Tables, databases: Mapping[str, Tables]) -> Tables:
    """The shared tables, with players and logs taken from every game's own database.

    ``databases`` maps a game id to the tables of that game's database.  With n
    games, player p of the i-th game gets the id ``p * n + i``: equal ids of two
    games stay apart in every join and count.  Players whose app belongs to
    another game are left out.  A database that lacks one of the tables is an
    error.
    """
    if not databases:
        raise ValueError("no game databases given")
    games = sorted(databases)

    def union(name: str) -> DataFrame:
        player = PER_GAME_TABLES[name]
        own_id = F.col(player) * len(games)
        parts = [
            databases[g].table(name).withColumn(player, own_id + i).withColumn("own_game", F.lit(g))
            for i, g in enumerate(games)
        ]
        return reduce(DataFrame.unionByName, parts)

    frames = {name: union(name).drop("own_game") for name in PER_GAME_TABLES if name != "player"}
    apps = shared.game_info.select(F.col("game_id").alias("own_game"), "app_id")
    players = union("player")
    frames["player"] = players.join(apps, ["own_game", "app_id"], "left_semi").drop("own_game")
    return shared.with_overrides(**frames)


def across_games(shared: Tables, databases: Mapping[str, Tables], report: Callable[..., DataFrame], day) -> DataFrame:
    """``report`` for ``day`` over all games' own databases."""
    return report(all_games(shared, databases), day)


def published_measures(t: Tables, base: str, name: str, day) -> DataFrame:
    """A serving table's rows of ``day`` with one row per measure."""
    report = publishing.BY_NAME[name]
    schema = report.build(t, day).schema
    rows = publishing.serving_table(t, base, report, schema).read([day_label(day)])
    if "app_id" not in rows.columns:
        rows = rows.withColumn("app_id", F.lit(None).cast("int"))
    keys = ["day_time", "game_id", "app_id", "source", "play_wear"]
    measures = [f.name for f in schema if isinstance(f.dataType, LongType)]
    return rows.unpivot(keys, measures, "measure", "value").select(F.lit(name).alias("report"), *keys, "measure", "value")


def per_game_databases_run(
    shared: Tables, databases: Mapping[str, Tables], base: str, day=None, names: tuple[str, ...] = PER_GAME_REPORTS
) -> DataFrame:
    """Run and publish the reports on players and logs for all games (default: the UTC day an hour ago).

    Returns what the serving tables hold for the day, one row per measure.
    """
    d = as_date(day) if day is not None else hour_ago_day()
    t = all_games(shared, databases)
    publishing.publish_days(t, base, {name: [d] for name in names})
    return reduce(DataFrame.unionByName, (published_measures(t, base, name, d) for name in names))
