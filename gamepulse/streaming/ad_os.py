"""Per-channel daily page-view measures kept current from a page-view stream.

Rows count for the UTC day of their own time however late they arrive, so no
watermark can bound the state; distinct visitors and IPs need the values seen
per day.  Every micro-batch adds its counts as a run of each day it touches
(``plans.view_runs``) and updates those days in the serving table.  Counts, table
and the number of the batch appear in one step, so a batch that Spark runs again
after a restart is known to be in already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from gamepulse import schemas
from gamepulse.functions.timeparse import date_text
from gamepulse.plans.ads import VIEW_MEASURES
from gamepulse.plans.view_runs import ViewRuns, channel_views, count_values
from gamepulse.sinks.manifest import Manifest
from gamepulse.sinks.serving import KeyedTable, commit
from gamepulse.streaming.common import file_stream, run

SERVING_SCHEMA = StructType(
    [StructField(c, StringType()) for c in ("day_time", "game_id", "source")]
    + [StructField(c, LongType()) for c in VIEW_MEASURES]
)
KEYS = ["day_time", "game_id", "source"]
_LAST_BATCH = "last_batch"


class AdOsStream:
    """What the stream keeps under ``work``: runs of counts and the serving table."""

    def __init__(self, spark: SparkSession, ad_cnf: DataFrame, source_info: DataFrame, work: str):
        self.spark = spark
        self.ad_cnf = ad_cnf
        self.source_info = source_info
        self.base = f"{work}/serving"
        self.runs = ViewRuns(spark, self.base)
        self.serving = KeyedTable(spark, f"{self.base}/ad_os_daily", KEYS, SERVING_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if int(Manifest(self.spark, self.base).read()["files_read"].get(_LAST_BATCH, -1)) >= batch_id:
            return
        staged, counts = self.runs.stage(count_values(batch))
        if staged.parts:
            rows = channel_views(counts, self.ad_cnf, self.source_info).withColumn("day_time", date_text(F.col("event_day")))
            commit(self.spark, self.base, [staged, self.serving.stage(rows)], {_LAST_BATCH: str(batch_id)})


def run_ad_os_stream(
    spark: SparkSession,
    source: str,
    ad_cnf: DataFrame,
    source_info: DataFrame,
    work: str,
    *,
    max_files_per_trigger: int | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Start (and with ``once``, finish) the stream; progress lives under ``work``."""
    job = AdOsStream(spark, ad_cnf, source_info, work)
    stream = file_stream(spark, source, schemas.AD_LOG_NEW, max_files_per_trigger)
    return run(stream.writeStream.foreachBatch(job.process), f"{work}/checkpoint", once)


def read_ad_os_stream(spark: SparkSession, work: str) -> DataFrame:
    return KeyedTable(spark, f"{work}/serving/ad_os_daily", KEYS, SERVING_SCHEMA).read()
