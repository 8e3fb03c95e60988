"""Landing raw logs as typed, partitioned tables with a quarantine.

Each landing job splits its input in one pass into rows the reports can use
and rows they cannot, writes both, and loses nothing: valid plus quarantined
rows are exactly the input rows.  Landing the same batch or filing day again
replaces what it left before instead of adding copies.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gamepulse import schemas
from gamepulse.functions.timeparse import date_text, iso_event_seconds, millis_day, seconds_day
from gamepulse.sinks.manifest import Manifest


def _write_partitioned(df: DataFrame, path: str, *cols: str) -> None:
    # No repartition by the partition columns: one day of raw logs must not
    # funnel into one task.  Each task writes its own files per partition.
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def _replace_days(df: DataFrame, path: str, days: set[str]) -> None:
    """Write the ``dt`` partitions of ``df``; those of ``days`` without rows become empty."""
    _write_partitioned(df, path, "dt")
    for day in days - {r[0] for r in df.select("dt").distinct().collect()}:
        df.limit(0).drop("dt").write.mode("overwrite").parquet(f"{path}/dt={day}")


def land_page_views(raw: DataFrame, typed_path: str, quarantine_path: str, batch: str) -> None:
    """Typed page views partitioned by ``event_day``; rows without a time quarantined.

    ``event_time`` is the leading ``yyyy-M-d'T'H:m:s`` of ``create_date`` read
    as UTC (suffix and offset ignored).  Quarantine reasons: ``null_time``
    (no ``create_date``) and ``bad_time`` (text without a valid time).
    A day's late rows arrive in later batches and add to it.  Landing a batch
    again replaces all of its rows, typed and quarantined, in one step: readers
    follow the manifest under ``typed_path`` to each batch's latest load.
    """
    labelled = (
        raw.withColumn("event_sec", iso_event_seconds("create_date"))
        .withColumn("event_time", F.timestamp_seconds("event_sec"))
        .withColumn("event_day", date_text(seconds_day("event_sec")))
        .drop("event_sec")
        .withColumn(
            "reason",
            F.when(F.col("create_date").isNull(), F.lit("null_time")).when(
                F.col("event_time").isNull(), F.lit("bad_time")
            ),
        )
    )
    load = f"batch={quote(batch, safe='')}/load={uuid.uuid4().hex}"
    good = labelled.where(F.col("reason").isNull()).drop("reason")
    good.write.partitionBy("event_day").parquet(f"{typed_path}/{load}")
    bad = labelled.where(F.col("reason").isNotNull()).drop("event_time", "event_day")
    bad.write.parquet(f"{quarantine_path}/{load}")
    Manifest(raw.sparkSession, typed_path).change(lambda c: c["tables"].setdefault("loads", {}).update({batch: load}))


def _latest_loads(spark: SparkSession, typed_path: str, path: str, schema: StructType) -> DataFrame:
    loads = Manifest(spark, typed_path).read()["tables"].get("loads", {})
    if not loads:
        return spark.createDataFrame([], schema)
    files = spark.read.schema(schema).option("basePath", path)  # keeps the folders' names as partition columns
    return files.parquet(*[f"{path}/{load}" for load in loads.values()]).select(*schema.names)


def read_typed_page_views(spark: SparkSession, typed_path: str) -> DataFrame:
    """Landed page views with ``event_time``, partitioned by ``event_day``."""
    schema = StructType(list(schemas.AD_LOG_NEW.fields)).add("event_time", "timestamp").add("event_day", "string")
    return _latest_loads(spark, typed_path, typed_path, schema)


def read_quarantined_page_views(spark: SparkSession, typed_path: str, quarantine_path: str) -> DataFrame:
    """Page views set aside when landing, with the ``reason``."""
    schema = StructType(list(schemas.AD_LOG_NEW.fields)).add("reason", "string")
    return _latest_loads(spark, typed_path, quarantine_path, schema)


def land_rake_log(raw: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Rake rows partitioned by filing day ``dt``; rows no report can count quarantined.

    A row is valid when ``uid``, ``system_type`` and ``trigger_time`` are set
    and its event day (UTC date of ``trigger_time`` in ms) is the ``dt`` day
    or the day before.  Reasons: ``null_field`` or ``outside_window``.
    """
    filed = F.try_to_date(F.col("dt"), "yyyyMMdd")
    lag = F.datediff(filed, millis_day("trigger_time"))
    missing = F.col("uid").isNull() | F.col("system_type").isNull() | F.col("trigger_time").isNull()
    labelled = raw.withColumn(
        "reason",
        F.when(missing, F.lit("null_field")).when(
            ~F.coalesce(lag.isin(0, 1), F.lit(False)), F.lit("outside_window")
        ),
    )
    days = {r[0] for r in raw.select("dt").distinct().collect()}
    _replace_days(labelled.where(F.col("reason").isNull()).drop("reason"), table_path, days)
    _replace_days(labelled.where(F.col("reason").isNotNull()), quarantine_path, days)


def read_rake_log(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(schemas.LOG_PUMP).parquet(table_path).select(*schemas.LOG_PUMP.names)
