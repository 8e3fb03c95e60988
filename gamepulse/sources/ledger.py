"""Which input files have been read, and which days new files can change."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.timeparse import iso_event_seconds, millis_day, seconds_day
from gamepulse.sources.files import FINISHED_FILES_GLOB
from gamepulse.sources.tables import Tables, filed_within


def _event_day(log: str) -> tuple[Column, bool]:
    """The day an event of the log counts on, and whether it must be filed that day or the next."""
    if log in ("ad_log", "ad_log_new"):
        return seconds_day(iso_event_seconds("create_date")), False
    return (seconds_day("pay_time") if log == "log_player_pay" else millis_day("trigger_time")), True


def finished_files(t: Tables, logs: Sequence[str]) -> DataFrame:
    """One row per finished file of the logs: ``log, path, length, modificationTime``.

    Files are listed, not opened.  A file that is written anew under its old
    name changes its length or time and so counts as another file.
    """

    def files(log: str) -> DataFrame:
        found = t.spark.read.format("binaryFile").option("pathGlobFilter", FINISHED_FILES_GLOB)
        found = found.option("recursiveFileLookup", "true").load(t.path(log))
        return found.select(F.lit(log).alias("log"), F.col("_metadata.file_path").alias("path"), "length", "modificationTime")

    return reduce(DataFrame.union, map(files, logs))


def changed_days(t: Tables, log: str, paths: Sequence[str], days: Sequence[_dt.date]) -> list[_dt.date]:
    """Those of ``days`` whose reports count rows of the log's files ``paths``.

    The condition on the file name keeps Spark from opening any other file.
    """
    day, filed = _event_day(log)
    rows = t.table(log).where(F.col("_metadata.file_path").isin(list(paths))).withColumn("event_day", day)
    if filed:
        rows = rows.where(filed_within(F.col("event_day")))
    return sorted(r[0] for r in rows.where(F.col("event_day").isin(list(days))).select("event_day").distinct().collect())
