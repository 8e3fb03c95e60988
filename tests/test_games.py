"""Per-game databases: the same player id names different players in each game."""

import pytest
from pyspark.errors import AnalysisException

from gamepulse import schemas
from gamepulse.plans import games, modes
from gamepulse.sources.tables import Tables

DAY = "2024-01-15"
MS = 1705300000000


def frames(spark, rows):
    return {name: spark.createDataFrame(data, schemas.TABLES[name]) for name, data in rows.items()}


def test_ids_collide_without_mixing_games(spark):
    # Made-up shared dimensions for two games, and one database per game.
    shared = Tables(spark, None, overrides=frames(spark, {
        "game_info": [("g1", 1), ("g2", 2)],
        "source_info": [("g1", "a", 1), ("g2", "b", 1)],
        "playwear_info": [("g1", "s1"), ("g2", "s1")],
    }))
    g1 = Tables(spark, None, overrides=frames(spark, {
        "player": [(7, 1, "a", 0)],
        "log_pump": [(7, 16101, 10, MS, "20240115")], "log_coin": [], "log_player_pay": [],
    }))
    g2 = Tables(spark, None, overrides=frames(spark, {
        "player": [(7, 2, "b", 0)],
        "log_pump": [(7, 22, 5, MS, "20240115"), (7, 22, 1, MS, "20240116")],
        "log_coin": [], "log_player_pay": [],
    }))
    out = games.across_games(shared, {"g1": g1, "g2": g2}, modes.mode_rake_daily, DAY).collect()
    got = {(r["game_id"], r["source"]): (r["cj_tax"], r["br_tax"]) for r in out}
    assert got == {("g1", "a"): (10, 0), ("g2", "b"): (0, 6)}


def test_a_game_without_its_log_is_an_error(spark, scratch_dir):
    # Made-up tables; the shared log must not stand in for the game's own.
    shared = Tables(spark, None, overrides=frames(spark, {
        "game_info": [("g1", 1)], "source_info": [("g1", "a", 1)], "playwear_info": [("g1", "s1")],
        "log_pump": [(7, 16101, 999, MS, "20240115")],
    }))
    with pytest.raises(AnalysisException):
        games.across_games(shared, {"g1": Tables(spark, scratch_dir)}, modes.mode_rake_daily, DAY)
