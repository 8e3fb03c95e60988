"""Daily payers and revenue per game and player channel from a payment stream.

Distinct payers cannot be summed across micro-batches, so the stream keeps
one aggregate per ``(day, player_id, app_id)`` in Spark's state store (a
streaming aggregation over a one-day event window; files may arrive in any
order, so no watermark drops a day of the range).  Each micro-batch upserts the
updated per-payer rows into a keyed payer table, then recomputes the days it
touched from that table and upserts them into the serving table.  Both
upserts are idempotent, so a restart from the checkpoint counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from gamepulse import schemas
from gamepulse.functions.timeparse import as_date, date_text, seconds_day, seconds_on_days
from gamepulse.operators.joins import game_apps
from gamepulse.plans.payments import CHANNEL_COLUMNS, channel_measures
from gamepulse.session import checkpointed
from gamepulse.sinks.serving import KeyedTable
from gamepulse.sources.tables import Tables, filed_within
from gamepulse.streaming.common import file_stream, run

PAYER_KEYS = ["day_time", "player_id", "app_id"]
PAYER_SCHEMA = StructType(
    [
        StructField("day_time", StringType()),
        StructField("player_id", LongType()),
        StructField("app_id", IntegerType()),
        StructField("amount", LongType()),
        StructField("payments", LongType()),
    ]
)
SERVING_KEYS = ["day_time", "game_id", "source"]
SERVING_SCHEMA = StructType(
    [StructField(c, StringType()) for c in SERVING_KEYS] + [StructField(c, LongType()) for c in CHANNEL_COLUMNS]
)


def _tables(spark: SparkSession, work: str) -> tuple[KeyedTable, KeyedTable]:
    payers = KeyedTable(spark, f"{work}/state/payers", PAYER_KEYS, PAYER_SCHEMA)
    serving = KeyedTable(spark, f"{work}/serving/payments_channel_daily", SERVING_KEYS, SERVING_SCHEMA)
    return payers, serving


def channel_figures(t: Tables, per_payer: DataFrame) -> DataFrame:
    """``payments_channel_daily`` rows from per-payer day aggregates."""
    player = t.player.select(F.col("id"), F.col("app_id").alias("p_app"), "channel_id", "reg_time")
    rows = per_payer.join(
        player, (per_payer["player_id"] == player["id"]) & (per_payer["app_id"] == player["p_app"]), "inner"
    ).join(game_apps(t.game_info), "app_id", "inner")
    is_new = date_text(seconds_day("reg_time")) == F.col("day_time")
    agg = rows.groupBy("day_time", "game_id", "channel_id").agg(*channel_measures(is_new))
    return agg.select("day_time", "game_id", F.col("channel_id").alias("source"), *CHANNEL_COLUMNS)


def run_payments_stream(
    t: Tables,
    source: str,
    first,
    last,
    work: str,
    *,
    max_files_per_trigger: int | None = None,
    once: bool = True,
) -> StreamingQuery:
    spark = t.spark
    a, b = as_date(first), as_date(last)
    stream = file_stream(spark, source, schemas.LOG_PLAYER_PAY, max_files_per_trigger)
    rows = (
        stream.where(F.col("pay_status") == 1)
        .where(seconds_on_days("pay_time", a, b))
        .where(filed_within(seconds_day("pay_time")))
        .withColumn("pay_ts", F.timestamp_seconds("pay_time"))
    )
    agg = rows.groupBy(F.window("pay_ts", "1 day").alias("w"), "player_id", "app_id").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("payments")
    )
    payers, serving = _tables(spark, work)

    def publish(batch: DataFrame, batch_id: int) -> None:
        start_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("w.start")) / 86400).cast("int"))
        updated = checkpointed(batch.select(
            date_text(start_day).alias("day_time"), "player_id", "app_id",
            F.col("amount").cast("bigint").alias("amount"), F.col("payments").cast("bigint").alias("payments"),
        ))
        days = [r[0] for r in updated.select("day_time").distinct().collect()]
        if not days:
            return
        payers.publish(updated)
        current = payers.read().where(F.col("day_time").isin(days))
        serving.publish(channel_figures(t, current))

    query = agg.writeStream.outputMode("update").foreachBatch(publish)
    return run(query, f"{work}/checkpoint", once)


def read_payments_stream(spark: SparkSession, work: str) -> DataFrame:
    return _tables(spark, work)[1].read()
