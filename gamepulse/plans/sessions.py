"""Play sessions and players online at the same time, from the play and rake logs.

A player's rows belong to one session until more than half an hour passes
between two of them.  Rows within the same half hour of the clock are never that
far apart, so each player's half hours are added up first.  The order of rows
then only matters between half hours, of which a day has 48, however many rows a
bot writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.timeparse import MS_PER_DAY, date_text, millis_day
from gamepulse.plans.modes import game_players
from gamepulse.sources.tables import Tables, filed_within

GAP_MS = 30 * 60 * 1000
MINUTE_MS = 60_000


def _game_rows(t: Tables) -> DataFrame:
    """The timed rows of both logs; play rows rake nothing."""
    plays = t.log_coin.select("uid", "system_type", "trigger_time", "dt", F.lit(0).alias("raked"), F.lit(None).cast("long").alias("coin"))
    rakes = t.log_pump.select("uid", "system_type", "trigger_time", "dt", F.lit(1).alias("raked"), "coin")
    return plays.unionByName(rakes).where(F.col("trigger_time").isNotNull())


def _half_hour():
    return (F.col("trigger_time") - F.pmod("trigger_time", F.lit(GAP_MS))).alias("half_hour")


def _sessions(rows: DataFrame) -> DataFrame:
    parts = rows.groupBy("uid", _half_hour()).agg(
        F.min("trigger_time").alias("first"),
        F.max("trigger_time").alias("last"),
        F.sum(1 - F.col("raked")).alias("plays"),
        F.sum("raked").alias("rakes"),
        F.sum("coin").alias("coins"),
        F.collect_set("system_type").alias("modes"),
    )
    in_order = Window.partitionBy("uid").orderBy("half_hour")
    apart = F.coalesce(F.col("first") - F.lag("last").over(in_order) > GAP_MS, F.lit(True))
    parts = parts.withColumn("apart", apart.cast("int"))
    return parts.withColumn("session", F.sum("apart").over(in_order)).groupBy("uid", "session").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("plays").alias("play_events"),
        F.sum("rakes").alias("rake_events"),
        F.coalesce(F.sum("coins"), F.lit(0)).alias("rake_coins"),
        F.size(F.array_distinct(F.flatten(F.collect_list("modes")))).cast("bigint").alias("modes_played"),
    )


def player_sessions(t: Tables) -> DataFrame:
    """One row per session: its player, first and last event, events, coins raked and modes played."""
    return _sessions(_game_rows(t)).drop("session")


def _changes(rows: DataFrame) -> DataFrame:
    """When each player comes online and leaves: ``uid``, ``day``, ``at`` in that day, and 1 or -1.

    Who is online over midnight leaves at the end of the day and comes again at the start of the next.
    """
    parts = rows.groupBy("uid", _half_hour()).agg(F.min("trigger_time").alias("first"), F.max("trigger_time").alias("last")).drop("half_hour")
    # Spark would merge these partitions by their size when compressed, a tenth of what sorting them takes.
    parts = parts.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "uid")
    in_order = Window.partitionBy("uid").orderBy("first")
    parts = parts.select("uid", "first", "last", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after"))
    comes = F.coalesce(F.col("first") - F.col("before") > GAP_MS, F.lit(True))
    leaves = F.coalesce(F.col("after") - F.col("last") > GAP_MS, F.lit(True))
    day, end = F.floor(F.col("first") / MS_PER_DAY), F.col("last") + GAP_MS
    last_day = F.floor(F.when(leaves, end - 1).otherwise(F.col("after")) / MS_PER_DAY)

    def change(when, day, at, players):
        return F.when(when, F.struct(day.alias("day"), at.cast("long").alias("at"), F.lit(players).alias("change")))

    changes = F.array(
        change(comes, day, F.col("first") - day * MS_PER_DAY, 1),
        change(last_day > day, day, F.lit(MS_PER_DAY), -1),
        change(last_day > day, last_day, F.lit(0), 1),
        change(leaves, last_day, end - last_day * MS_PER_DAY, -1),
    )
    return parts.select("uid", F.inline(F.array_compact(changes)))


def peak_concurrent_players(t: Tables) -> DataFrame:
    """Most and average players online at once per game and day, and when the peak began.

    A row keeps its player online for half an hour.  Rows filed later than the
    next day and players without a game don't count.
    """
    counted = _game_rows(t).where(filed_within(millis_day("trigger_time")))
    changes = _changes(counted).join(game_players(t).select(F.col("id").alias("uid"), "game_id"), "uid")
    # A day's changes are added up minute by minute, so that no task sorts a whole day.
    minute = ["game_id", "day", "minute"]
    changes = changes.select("game_id", "day", F.floor(F.col("at") / MINUTE_MS).alias("minute"), "at", "change")
    players = F.sum("change").over(Window.partitionBy(*minute).orderBy("at"))  # with all changes of the same moment
    minutes = changes.withColumn("players", players).groupBy(*minute).agg(
        F.sum("change").alias("change"),
        F.max(F.struct("players", (-F.col("at")).alias("earliest"))).alias("peak"),
        F.sum(-F.col("change") * F.col("at")).alias("online_ms"),
    )
    earlier = Window.partitionBy("game_id", "day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.withColumn("before", F.coalesce(F.sum("change").over(earlier), F.lit(0)))
    peak = F.max(F.struct((F.col("before") + F.col("peak.players")).alias("players"), "peak.earliest"))
    found = minutes.groupBy("game_id", "day").agg(peak.alias("peak"), F.sum("online_ms").alias("online_ms"))
    return found.select(
        date_text(F.date_from_unix_date(F.col("day").cast("int"))).alias("day_time"),
        "game_id",
        F.col("peak.players").alias("peak_players"),
        (F.col("day") * MS_PER_DAY - F.col("peak.earliest")).alias("peak_time"),
        (F.col("online_ms") / F.lit(MS_PER_DAY)).alias("average_players"),
    )
