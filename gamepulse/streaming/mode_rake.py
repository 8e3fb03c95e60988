"""Daily rake per mode and main channel maintained from a rake-log stream.

A rake row counts for its event day d only when filed under ``dt`` d or d+1,
but its file may arrive after those of later days.  Each micro-batch is reduced
to sums per day, app and channel, which are added to a keyed table of the same
grain; nothing else is kept.  A row of that table holds the latest batch's share
apart from all earlier ones, so a batch that runs again after a stop replaces
its share instead of adding it twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from gamepulse import schemas
from gamepulse.functions.codes import DEFAULT_REALM, KNOWN_MODE_CODES, RAKE_MODES
from gamepulse.functions.timeparse import date_text, day_range
from gamepulse.operators.aggregates import code_sum, per_entity_codes
from gamepulse.operators.joins import by_player, densify
from gamepulse.plans.modes import RAKE_COLUMNS, spine_of, spine_players, windowed_days
from gamepulse.session import checkpointed
from gamepulse.sinks.serving import KeyedTable
from gamepulse.sources.tables import Tables
from gamepulse.streaming.common import file_stream, run

KEYS = ["day_time", "game_id", "app_id", "source"]
EARLIER = [f"{c}_earlier" for c in RAKE_COLUMNS]
STATE_SCHEMA = StructType(
    [
        StructField("day_time", StringType()),
        StructField("game_id", StringType()),
        StructField("app_id", IntegerType()),
        StructField("source", StringType()),
        StructField("batch", LongType()),
    ]
    + [StructField(c, LongType()) for c in RAKE_COLUMNS + EARLIER]
)


def _table(spark: SparkSession, work: str) -> KeyedTable:
    return KeyedTable(spark, f"{work}/serving/mode_rake_by_app", KEYS, STATE_SCHEMA)


def add_batch(table: KeyedTable, sums: DataFrame, batch_id: int) -> None:
    """Add a micro-batch's sums to the stored ones, in place of what the same batch added before."""
    sums = checkpointed(sums)
    days = [r[0] for r in sums.select("day_time").distinct().collect()]
    stored = table.read(days).select(*KEYS, "batch", *[F.col(c).alias(f"{c}_last") for c in RAKE_COLUMNS], *EARLIER)
    again = F.col("batch") == batch_id

    def earlier(name: str):
        kept = F.when(again, F.col(f"{name}_earlier")).otherwise(F.col(f"{name}_earlier") + F.col(f"{name}_last"))
        return F.coalesce(kept, F.lit(0)).alias(f"{name}_earlier")

    merged = sums.join(stored, KEYS, "left")
    table.publish(merged.select(*KEYS, F.lit(batch_id).alias("batch"), *RAKE_COLUMNS, *map(earlier, RAKE_COLUMNS)))


def run_mode_rake_stream(
    t: Tables,
    source: str,
    first,
    last,
    work: str,
    *,
    max_files_per_trigger: int | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Follow the rake log at ``source``; ``once`` reads what is there and stops."""
    days = day_range(first, last)
    # Every micro-batch joins the players; read them once.
    players = checkpointed(spine_players(t))
    table = _table(t.spark, work)
    sums = [code_sum("system_type", code).alias(f"{p}_tax") for p, code in RAKE_MODES]

    def publish(batch: DataFrame, batch_id: int) -> None:
        per_player = per_entity_codes(windowed_days(batch, days, KNOWN_MODE_CODES), ["event_day"], "uid", "system_type", "coin")
        day = date_text(F.col("event_day")).alias("day_time")
        add_batch(table, by_player(per_player, players).groupBy(day, *KEYS[1:]).agg(*sums), batch_id)

    stream = file_stream(t.spark, source, schemas.LOG_PUMP, max_files_per_trigger)
    return run(stream.writeStream.foreachBatch(publish), f"{work}/checkpoint", once)


def read_mode_rake_stream(t: Tables, work: str, first, last) -> DataFrame:
    """The stream's result in ``mode_rake_daily`` form for every day of the range."""
    days = day_range(first, last)
    sums = [(F.col(c) + F.col(f"{c}_earlier")).alias(c) for c in RAKE_COLUMNS]
    stored = _table(t.spark, work).read().select(F.to_date("day_time").alias("event_day"), *KEYS[1:], *sums)
    spine = spine_of(t).withColumn("event_day", F.explode(F.sequence(F.lit(days[0]), F.lit(days[-1]))))
    out = densify(spine, stored, ["event_day", "game_id", "app_id", "source"], RAKE_COLUMNS)
    return out.select(
        date_text(F.col("event_day")).alias("day_time"),
        "game_id",
        "source",
        *RAKE_COLUMNS,
        F.lit(DEFAULT_REALM).alias("play_wear"),
    )
