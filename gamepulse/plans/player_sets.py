"""Sets of active players per day that add up over any period.

Distinct players cannot be summed over days, but sets of them can be united.
Every player gets a number once; a day's players of a game and mode are then
bitmaps over blocks of numbers, exact and at most one bit for each player and
day.  Weekly and monthly figures come from the stored days, and a newly filed
day is added without reading the log of earlier ones.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gamepulse.functions.codes import KNOWN_MODE_CODES
from gamepulse.functions.timeparse import as_date, date_text, day_label, day_lit, day_range
from gamepulse.operators.joins import densify
from gamepulse.plans.modes import game_players, mode_name, windowed_days
from gamepulse.session import checkpointed
from gamepulse.sinks.serving import KeyedTable
from gamepulse.sources.tables import Tables

NUMBERS = StructType().add("batch", "string").add("id", "long").add("game_id", "string").add("number", "long")
SETS = (
    StructType().add("day_time", "string").add("game_id", "string").add("system_type", "integer")
    .add("block", "long").add("players", "binary")
)


class PlayerSets:
    """Stored daily player sets under the folder ``base``."""

    def __init__(self, t: Tables, base: str):
        self._t = t
        self._numbers = KeyedTable(t.spark, f"{base}/player_numbers", ["batch", "id"], NUMBERS, day_col="batch")
        self._sets = KeyedTable(t.spark, f"{base}/player_sets", SETS.names[:-1], SETS)

    def _number_new_players(self) -> None:
        """Give a number to players of a game that have none.

        Numbers are dense within each task's share of the players, so a block
        of them fills its bitmap although ids are far apart.
        """
        known = checkpointed(self._numbers.read())
        new = game_players(self._t).select("id", "game_id").join(known, "id", "left_anti")
        start = known.agg(F.coalesce(F.max("number") + 1, F.lit(0))).first()[0]
        number = F.monotonically_increasing_id() + start
        self._numbers.publish(new.select(F.lit(str(start)).alias("batch"), "id", "game_id", number.alias("number")))

    def add_days(self, days: Sequence) -> None:
        """Compute the sets of ``days`` from their ``dt`` partitions and store them.

        A day that is stored already is computed again, as after late files.
        """
        self._number_new_players()
        played = windowed_days(self._t.log_coin, days).select("event_day", "uid", "system_type").distinct()
        numbered = played.join(self._numbers.read(), F.col("uid") == F.col("id"), "inner")
        block = F.bitmap_bucket_number("number").alias("block")
        sets = numbered.groupBy(date_text(F.col("event_day")).alias("day_time"), "game_id", "system_type", block).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("players")
        )
        self._sets.publish(sets)

    def _read(self, days: Sequence[_dt.date]) -> DataFrame:
        return self._sets.read([day_label(d) for d in days])

    def mode_players(self, days: Sequence) -> DataFrame:
        """Distinct players per game and known mode over all of ``days`` together."""
        stored = self._read([as_date(d) for d in days]).where(F.col("system_type").isin(KNOWN_MODE_CODES))
        united = stored.groupBy("game_id", "system_type", "block").agg(F.bitmap_or_agg("players").alias("players"))
        return united.groupBy("game_id", "system_type").agg(F.sum(F.bitmap_count("players")).alias("players"))

    def rolling_players(self, first, last, windows: Sequence[int]) -> DataFrame:
        """Distinct players of each game in any mode over the last 1, 7, ... days, for every day of first..last."""
        days = day_range(first, last)
        longest = max(windows)
        stored = self._read(day_range(days[0] - _dt.timedelta(days=longest - 1), days[-1]))
        daily = stored.groupBy("day_time", "game_id", "block").agg(F.bitmap_or_agg("players").alias("players"))
        age = F.explode(F.sequence(F.lit(0), F.lit(longest - 1)))
        seen = daily.withColumn("age", age).withColumn("day", F.date_add(F.to_date("day_time"), F.col("age")))
        seen = seen.where(F.col("day").between(F.lit(days[0]), F.lit(days[-1])))
        counts = [
            F.bitmap_count(F.bitmap_or_agg(F.when(F.col("age") < n, F.col("players")))).alias(f"active_{n}d") for n in windows
        ]
        per_block = seen.groupBy("day", "game_id", "block").agg(*counts)
        names = [f"active_{n}d" for n in windows]
        active = per_block.groupBy("day", "game_id").agg(*[F.sum(n).alias(n) for n in names])
        spine = self._t.game_info.select("game_id").distinct()
        spine = spine.withColumn("day", F.explode(F.array(*[F.lit(d) for d in days])))
        out = densify(spine, active, ["day", "game_id"], names)
        return out.select(date_text(F.col("day")).alias("day_time"), "game_id", *names)


def mode_players_weekly(t: Tables, base: str, week_end) -> DataFrame:
    """Distinct players per game and mode over the seven days ending ``week_end``, from stored days."""
    e = as_date(week_end)
    days = day_range(e - _dt.timedelta(days=6), e)
    sets = PlayerSets(t, base)
    sets.add_days(days)
    players = sets.mode_players(days)
    return players.select(day_lit(e).alias("week_end"), "game_id", mode_name().alias("mode"), "system_type", "players")


def active_players_rolling(t: Tables, base: str, first, last) -> DataFrame:
    """Players active in the last 1, 7 and 30 days, per game and day, from stored days."""
    days = day_range(as_date(first) - _dt.timedelta(days=29), last)
    sets = PlayerSets(t, base)
    sets.add_days(days)
    rolling = sets.rolling_players(first, last, (1, 7, 30))
    return rolling.select("day_time", "game_id", *[F.col(f"active_{n}d").cast("double") for n in (1, 7, 30)])
