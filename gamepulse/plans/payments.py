"""Payment reports: payers and revenue per game, channel, realm and cohort.

A payment counts for day D when it was filed under ``dt`` D or D+1, its
``pay_time`` (epoch seconds) is inside D and ``pay_status`` is 1.  Payments
are first reduced to one row per ``(player_id, app_id)`` (sum, count), which
collapses retried callbacks and whales map-side; the small per-payer frame is
then joined to players and dimensions.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.timeparse import (
    as_date,
    date_text,
    day_lit,
    day_range,
    filing_keys,
    seconds_day,
    seconds_hour,
    seconds_on_days,
)
from gamepulse.operators.aggregates import count_when
from gamepulse.operators.filters import filter_equals
from gamepulse.operators.joins import fan_out_realms, game_apps, join_with_copies, players_of_games
from gamepulse.operators.ranking import top_k_per_group
from gamepulse.operators.running import total_before
from gamepulse.session import checkpointed
from gamepulse.sources.tables import Tables, filed_within, scan_day_partitions

ONE_DAY = _dt.timedelta(days=1)

PAYMENT_MEASURES = [
    "pay_count",
    "pay_money",
    "new_pay_count",
    "new_pay_money",
    "old_pay_count",
    "old_pay_money",
]


def successful_payments(t: Tables, day) -> DataFrame:
    """Successful payments of day D filed under D or D+1."""
    pay = scan_day_partitions(t.log_player_pay, day).where(seconds_on_days("pay_time", day))
    return filter_equals(pay, "pay_status", 1)


def successful_payments_days(t: Tables, days: Sequence) -> DataFrame:
    """Successful payments of ``days``, each filed on its day or the next, with that day as ``pay_day``."""
    days = sorted({as_date(d) for d in days})
    pay = t.log_player_pay.where(F.col("dt").isin(sorted({k for d in days for k in filing_keys(d)})))
    pay = pay.where(seconds_on_days("pay_time", days[0], days[-1]) & (F.col("pay_status") == 1))
    pay = pay.withColumn("pay_day", seconds_day("pay_time"))
    return pay.where(F.col("pay_day").isin(days) & filed_within(F.col("pay_day")))


def _per_payer(pay: DataFrame, keys: list[str]) -> DataFrame:
    return pay.groupBy(*keys).agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("payments")
    )


def _cohort(day, reg_col: str = "reg_time") -> Column:
    """True if registered on D, False if before or after, NULL if unknown."""
    return seconds_on_days(reg_col, day)


def _cohort_measures(is_new: Column, value: str = "amount") -> list[Column]:
    """Payers and revenue in all, of new and of old players, over rows with one payer each."""
    is_old = ~is_new
    return [
        F.count(F.lit(1)).alias("pay_count"),
        F.sum(value).cast("bigint").alias("pay_money"),
        count_when(is_new).alias("new_pay_count"),
        F.sum(F.when(is_new, F.col(value)).otherwise(F.lit(0))).cast("bigint").alias("new_pay_money"),
        count_when(is_old).alias("old_pay_count"),
        F.sum(F.when(is_old, F.col(value)).otherwise(F.lit(0))).cast("bigint").alias("old_pay_money"),
    ]


def _payers_with_players(t: Tables, pay: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Per ``(player_id, app_id)`` sums joined to the player with that id and app."""
    keys = (extra_keys or []) + ["player_id", "app_id"]
    per = _per_payer(pay, keys)
    player = t.player.select("id", F.col("app_id").alias("p_app"), "channel_id", "reg_time")
    return per.join(
        player, (per["player_id"] == player["id"]) & (per["app_id"] == player["p_app"]), "inner"
    ).drop("id", "p_app")


def payments_days(t: Tables, days: Sequence) -> DataFrame:
    """Payers and revenue per day, game, player channel and realm, new vs. old players.

    Every ``game_info`` row of the app and every realm of the game repeat a
    payment, so each realm carries the game's full figures.  Players are added
    up per channel first; repeated dimension rows then multiply sums, not rows.
    """
    payers = _payers_with_players(t, successful_payments_days(t, days), ["pay_day"])
    rows = join_with_copies(payers, t.game_info, "app_id", ["game_id", "app_id"], ["amount"])
    is_new = seconds_day("reg_time") == F.col("pay_day")
    agg = rows.groupBy("pay_day", "game_id", "channel_id").agg(*_cohort_measures(is_new))
    money = [m for m in PAYMENT_MEASURES if m.endswith("money")]
    return fan_out_realms(agg, t.playwear_info, money).select(
        date_text(F.col("pay_day")).alias("day_time"),
        "game_id",
        F.col("channel_id").alias("source"),
        *PAYMENT_MEASURES,
        "play_wear",
    )


def payments_daily(t: Tables, day) -> DataFrame:
    """``payments_days`` for one day."""
    return payments_days(t, [day])


def channel_measures(is_new: Column) -> list[Column]:
    return [F.sum("payments").cast("bigint").alias("payments"), *_cohort_measures(is_new)]


CHANNEL_COLUMNS = ["payments", *PAYMENT_MEASURES]


def payments_channel_daily(t: Tables, day) -> DataFrame:
    """Payers and revenue per game and player channel, each payment once."""
    payers = _payers_with_players(t, successful_payments(t, day))
    rows = payers.join(game_apps(t.game_info), "app_id", "inner")
    agg = rows.groupBy("game_id", "channel_id").agg(*channel_measures(_cohort(day)))
    return agg.select(
        day_lit(day).alias("day_time"), "game_id", F.col("channel_id").alias("source"), *CHANNEL_COLUMNS
    )


def payments_channel_days(t: Tables, first, last) -> DataFrame:
    """``payments_channel_daily`` for every day of first..last in one pass."""
    pay = successful_payments_days(t, day_range(first, last))
    payers = _payers_with_players(t, pay, ["pay_day"])
    rows = payers.join(game_apps(t.game_info), "app_id", "inner")
    is_new = seconds_day("reg_time") == F.col("pay_day")
    agg = rows.groupBy("pay_day", "game_id", "channel_id").agg(*channel_measures(is_new))
    return agg.select(
        date_text(F.col("pay_day")).alias("day_time"),
        "game_id",
        F.col("channel_id").alias("source"),
        *CHANNEL_COLUMNS,
    )


def payments_range_totals(t: Tables, first, last) -> DataFrame:
    """Payers (once across the range), revenue and payments per game and channel."""
    pay = successful_payments_days(t, day_range(first, last))
    payers = _payers_with_players(t, pay)
    rows = payers.join(game_apps(t.game_info), "app_id", "inner")
    agg = rows.groupBy("game_id", "channel_id").agg(
        F.count_distinct("player_id").alias("payers"),
        F.sum("amount").cast("bigint").alias("revenue"),
        F.sum("payments").cast("bigint").alias("payments"),
    )
    return agg.select(
        day_lit(first).alias("range_start"),
        day_lit(last).alias("range_end"),
        "game_id",
        F.col("channel_id").alias("source"),
        "payers",
        "revenue",
        "payments",
    )


def payments_weekly_channel(t: Tables, week_end) -> DataFrame:
    """``payments_range_totals`` over the seven days ending ``week_end``."""
    e = as_date(week_end)
    week = payments_range_totals(t, e - _dt.timedelta(days=6), e)
    return week.select(F.col("range_end").alias("week_end"), "game_id", "source", "payers", "revenue", "payments")


def _game_payments(t: Tables, pay: DataFrame) -> DataFrame:
    """Payments whose app has a game; repeated ``game_info`` rows do not repeat them."""
    return pay.join(game_apps(t.game_info), "app_id", "inner")


def revenue_by_hour(t: Tables, day) -> DataFrame:
    """Successful revenue, payers and payments per game and UTC hour."""
    pay = _game_payments(t, successful_payments(t, day)).withColumn("hour", seconds_hour("pay_time"))
    agg = pay.groupBy("game_id", "hour").agg(
        F.sum("amount").cast("bigint").alias("revenue"),
        F.count_distinct("player_id").alias("payers"),
        F.count(F.lit(1)).alias("payments"),
    )
    return agg.select(day_lit(day).alias("day_time"), "game_id", "hour", "revenue", "payers", "payments")


def payment_status_daily(t: Tables, day) -> DataFrame:
    """Attempts, payers and amounts per game and payment status on a day."""
    pay = scan_day_partitions(t.log_player_pay, day).where(seconds_on_days("pay_time", day))
    rows = pay.join(game_apps(t.game_info), "app_id", "left")
    agg = rows.groupBy("game_id", "pay_status").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("player_id").alias("payers"),
        F.sum("amount").cast("bigint").alias("amount"),
    )
    return agg.select(day_lit(day).alias("day_time"), "game_id", "pay_status", "attempts", "payers", "amount")


def top_payers_daily(t: Tables, day, k: int = 10) -> DataFrame:
    """The k players who spent most per game on a day."""
    pay = _game_payments(t, successful_payments(t, day))
    per = pay.groupBy("game_id", "player_id").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("pay_money"),
        F.count(F.lit(1)).alias("payments"),
    )
    ranked = top_k_per_group(
        per, ["game_id"], [F.col("pay_money").desc(), F.col("player_id").asc()], k, bucket_by=["player_id"]
    )
    return ranked.select(
        day_lit(day).alias("day_time"), "game_id", F.col("rank").cast("int"), "player_id", "pay_money", "payments"
    )


def _all_successful(t: Tables) -> DataFrame:
    return t.log_player_pay.where((F.col("pay_status") == 1) & F.col("pay_time").isNotNull())


def first_payment_day(t: Tables) -> DataFrame:
    """Each paying player's first successful payment and days from registration."""
    first = _all_successful(t).groupBy("player_id").agg(F.min("pay_time").alias("first_pay_time"))
    player = t.player.select("id", "app_id", "channel_id", "reg_time")
    rows = first.join(player, first["player_id"] == player["id"], "inner")
    pay_day = seconds_day("first_pay_time")
    return rows.select(
        "player_id",
        "app_id",
        "channel_id",
        "first_pay_time",
        date_text(pay_day).alias("first_pay_day"),
        F.datediff(pay_day, seconds_day("reg_time")).cast("int").alias("reg_to_pay_days"),
    )


def revenue_by_reg_cohort(t: Tables) -> DataFrame:
    """Revenue and payers per registration day and days since registration."""
    pay = _all_successful(t).withColumn("pay_day", seconds_day("pay_time"))
    per = pay.groupBy("player_id", "pay_day").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("payments")
    )
    players = players_of_games(
        t.player.where(F.col("reg_time").isNotNull()).select("id", "app_id", "reg_time"),
        t.game_info,
    )
    rows = per.join(players, per["player_id"] == players["id"], "inner").withColumn(
        "reg_day", seconds_day("reg_time")
    )
    agg = rows.groupBy(
        "game_id", "reg_day", F.datediff("pay_day", "reg_day").cast("int").alias("days_since_reg")
    ).agg(
        F.count_distinct("player_id").alias("payers"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("revenue"),
        F.sum("payments").cast("bigint").alias("payments"),
    )
    return agg.select(
        "game_id", date_text(F.col("reg_day")).alias("reg_day"), "days_since_reg", "payers", "revenue", "payments"
    )


def payer_repeat_rate(t: Tables, day, horizon_days: int = 7) -> DataFrame:
    """Share of a day's payers who pay the same game again within the next week."""
    d = as_date(day)
    end = d + _dt.timedelta(days=horizon_days)
    pay = _game_payments(t, _all_successful(t).where(seconds_on_days("pay_time", d, end)))
    on_day = seconds_on_days("pay_time", d)
    per = pay.groupBy("game_id", "player_id").agg(
        count_when(on_day).alias("on_day"), count_when(~on_day).alias("later")
    )
    agg = per.where(F.col("on_day") > 0).groupBy("game_id").agg(
        F.count(F.lit(1)).alias("payers"), count_when(F.col("later") > 0).alias("repeaters")
    )
    return agg.select(
        day_lit(d).alias("day_time"),
        "game_id",
        "payers",
        "repeaters",
        (F.col("repeaters") / F.col("payers")).cast("double").alias("repeat_rate"),
    )


def arppu_daily(t: Tables, day) -> DataFrame:
    """Revenue per paying player and per active player for each game."""
    from gamepulse.plans.modes import windowed_log

    pay = _game_payments(t, successful_payments(t, day))
    money = pay.groupBy("game_id").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("revenue"),
        F.count_distinct("player_id").alias("payers"),
    )
    active_ids = windowed_log(t.log_coin, day).select("uid").distinct()
    players = players_of_games(t.player.select("id", "app_id"), t.game_info)
    active = (
        active_ids.join(players, F.col("uid") == F.col("id"), "inner")
        .groupBy("game_id")
        .agg(F.count(F.lit(1)).alias("active_players"))
    )
    games = t.game_info.select("game_id").distinct()
    out = games.join(money, "game_id", "left").join(active, "game_id", "left")
    out = out.fillna(0, ["revenue", "payers", "active_players"])
    return out.select(
        day_lit(day).alias("day_time"),
        "game_id",
        F.col("revenue").cast("bigint").alias("revenue"),
        F.col("payers").cast("bigint").alias("payers"),
        F.col("active_players").cast("bigint").alias("active_players"),
        F.when(F.col("payers") > 0, F.col("revenue") / F.col("payers")).cast("double").alias("arppu"),
        F.when(F.col("active_players") > 0, F.col("revenue") / F.col("active_players")).cast("double").alias("arpu"),
    )


# ------------------------------------------------------------ what the reports leave out


def payments_reconciliation(t: Tables) -> DataFrame:
    """All successful payments by day, game and the first reason why the daily reports leave them out.

    Those that count have the reason ``counted``.  ``surplus_*`` is what repeated
    rows, such as retried callbacks, add.  Equal rows are counted before the joins.
    """
    rows = t.log_player_pay.where(F.col("pay_status") == 1)
    rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    rows = rows.join(game_apps(t.game_info), "app_id", "left")
    rows = rows.join(t.player.select(F.col("id").alias("player_id"), F.col("app_id").alias("own_app"), F.lit(True).alias("known")), "player_id", "left")
    day = seconds_day("pay_time")
    reason = (
        F.when(F.col("pay_time").isNull(), "no_time")
        .when(~F.coalesce(filed_within(day), F.lit(False)), "outside_window")
        .when(F.col("game_id").isNull(), "no_game")
        .when(F.col("known").isNull(), "unknown_player")
        .when(~F.coalesce(F.col("own_app") == F.col("app_id"), F.lit(False)), "other_app")
        .otherwise("counted")
    )
    amount = F.coalesce("amount", F.lit(0))
    return rows.groupBy(date_text(day).alias("day_time"), "game_id", reason.alias("reason")).agg(
        F.sum("copies").alias("payments"),
        F.sum(F.col("copies") * amount).alias("revenue"),
        F.sum(F.col("copies") - 1).alias("surplus_payments"),
        F.sum((F.col("copies") - 1) * amount).alias("surplus_revenue"),
    )


#: What payers are scored by, with the score's name and the width of the value blocks that are ranked together.
VALUE_SCORES = [
    ("last_pay_time", "recency_score", 3600),
    ("payments", "frequency_score", 100),
    ("revenue", "revenue_score", 10_000),
]


def _score_starts(payers: DataFrame, value: str, score: str, block: int) -> DataFrame:
    """Per game the smallest value of each score from 1 to 5: at most five, however many payers."""
    counts = payers.groupBy("game_id", value).agg(F.count(F.lit(1)).alias("payers"))
    below = total_before(counts, ["game_id"], value, "payers", block)
    total = payers.groupBy("game_id").agg(F.count(F.lit(1)).alias("total"))
    scored = below.join(total, "game_id").withColumn("score", F.expr("5 * before div total"))
    starts = scored.groupBy("game_id", "score").agg(F.min(value).alias("start"))
    # a score that nobody has starts where the next one does
    each = F.transform(F.sequence(F.lit(1), F.lit(4)), lambda s: F.array_min(F.transform(F.filter("all", lambda x: x["score"] >= s), lambda x: x["start"])))
    return starts.groupBy("game_id").agg(F.collect_list(F.struct("score", "start")).alias("all")).select("game_id", each.alias(score))


def player_value_scores(t: Tables) -> DataFrame:
    """Every payer with scores from 1 to 5 for how recently, how often and how much they paid.

    A score says in which fifth of the game's payers a player is; equal values score equally.
    """
    pay = t.log_player_pay.where((F.col("pay_status") == 1) & F.col("pay_time").isNotNull())
    payers = pay.groupBy("player_id").agg(
        F.max("pay_time").alias("last_pay_time"),
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum("amount"), F.lit(0)).alias("revenue"),
    )
    players = t.player.select(F.col("id").alias("player_id"), "app_id").join(game_apps(t.game_info), "app_id")
    payers = checkpointed(payers.join(players, "player_id").select("game_id", "player_id", *[v for v, _, _ in VALUE_SCORES]))
    out = payers
    for value, score, block in VALUE_SCORES:
        out = out.join(_score_starts(payers, value, score, block), "game_id").withColumn(score, F.expr(f"size(filter({score}, start -> start <= {value})) + 1"))
    return out.select("game_id", "player_id", *[v for v, _, _ in VALUE_SCORES], *[s for _, s, _ in VALUE_SCORES])
