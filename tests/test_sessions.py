"""Players online at once, on made-up logs."""

from gamepulse import schemas
from gamepulse.functions.timeparse import MS_PER_DAY
from gamepulse.plans.sessions import GAP_MS, peak_concurrent_players
from gamepulse.sources.tables import Tables

START = 19723 * MS_PER_DAY  # 2024-01-01


def tables(spark, plays):
    """``plays`` are players and the times of their rows, in ms after ``START``."""
    filed = [(uid, 1, START + ms, f"202401{1 + ms // MS_PER_DAY:02d}") for uid, ms in plays]
    frames = {
        "log_coin": spark.createDataFrame(filed, "uid long, system_type int, trigger_time long, dt string"),
        "log_pump": spark.createDataFrame([], schemas.LOG_PUMP),
        "player": spark.createDataFrame([(1, "a"), (2, "a")], "id long, app_id string").selectExpr("id", "app_id", "'c' AS channel_id", "0L AS reg_time"),
        "game_info": spark.createDataFrame([("g", "a")], "game_id string, app_id string"),
    }
    return Tables(spark, None, overrides=frames)


def test_players_stay_online_over_midnight(spark):
    # player 1 never leaves for two and a half days, player 2 comes at noon and leaves at midnight exactly
    plays = [(1, ms) for ms in range(0, 5 * MS_PER_DAY // 2, GAP_MS)] + [(2, MS_PER_DAY // 2), (2, MS_PER_DAY - GAP_MS)]
    days = {r.day_time: (r.peak_players, r.peak_time - START, r.average_players) for r in peak_concurrent_players(tables(spark, plays)).collect()}
    hour = 1 / 24
    assert days == {
        "2024-01-01": (2, MS_PER_DAY // 2, 1 + hour),
        "2024-01-02": (1, MS_PER_DAY, 1.0),
        "2024-01-03": (1, 2 * MS_PER_DAY, 0.5),
    }


def test_changes_of_players_online_are_found_once(spark):
    plan = peak_concurrent_players(tables(spark, [(1, 0)]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("lag(") == 1
