"""Publishing the nine daily reports to their keyed serving tables.

Each report has a serving table under a base folder, keyed by the report's
grain.  A run computes a report once (checkpointed), upserts it, and can be
repeated or restarted: the upsert is idempotent and rewrites only the parts it
touches.  A run over several reports or days shows readers everything at once.
Rows that repeat a serving key are set aside and returned instead of letting an
arbitrary one win.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from gamepulse.functions.timeparse import as_date, day_label, day_range, hour_ago_day, iso_on_days
from gamepulse.operators.joins import densify
from gamepulse.plans import ads, modes, payments
from gamepulse.plans.view_runs import ViewRuns, channel_views, count_values
from gamepulse.session import checkpointed, run_folder
from gamepulse.sinks.manifest import Manifest
from gamepulse.sinks.serving import KeyedTable, StagedRows, commit
from gamepulse.sources.ledger import changed_days, finished_files
from gamepulse.sources.tables import Tables

BASE_KEY = ("day_time", "game_id", "source")
REALM_KEY = BASE_KEY + ("play_wear",)
APP_KEY = REALM_KEY + ("app_id",)


@dataclass(frozen=True)
class ServedReport:
    name: str
    log: str  #: the log table whose rows it counts
    build_days: Callable[..., DataFrame]  #: of tables and days, and what reports on the log have in common if that is stored
    keys: tuple[str, ...]

    def build(self, t: Tables, day) -> DataFrame:
        return self.build_days(t, [day])


REPORTS: list[ServedReport] = [
    ServedReport("ad_clicks_daily", "ad_log", ads.ad_clicks_days, BASE_KEY),
    ServedReport("ad_os_daily", "ad_log_new", ads.ad_os_days, BASE_KEY),
    ServedReport("ad_region_daily", "ad_log_new", ads.ad_region_days, BASE_KEY + ("address",)),
    ServedReport("ad_device_daily", "ad_log_new", ads.ad_device_days, BASE_KEY + ("phone_model",)),
    ServedReport("ad_referrer_daily", "ad_log_new", ads.ad_referrer_days, BASE_KEY + ("domain_name",)),
    ServedReport("mode_players_daily", "log_coin", modes.mode_players_days, APP_KEY),
    ServedReport("mode_rake_daily", "log_pump", modes.mode_rake_days, APP_KEY),
    ServedReport("mode_rake_counts_daily", "log_pump", modes.mode_rake_counts_days, APP_KEY),
    ServedReport("payments_daily", "log_player_pay", payments.payments_days, REALM_KEY),
]
BY_NAME = {r.name: r for r in REPORTS}


def serving_table(t: Tables, base: str, report: ServedReport, schema: StructType) -> KeyedTable:
    return KeyedTable(t.spark, f"{base.rstrip('/')}/{report.name}", report.keys, schema)


def repeated_keys_path(base: str, report: ServedReport) -> str:
    return f"{base.rstrip('/')}/{report.name}__repeated_keys"


def _keep_aside(base: str, report: ServedReport, staged: StagedRows) -> None:
    """Write rows that repeat a serving key beside the serving table, one partition per day."""
    if staged.repeated is not None:
        rows = staged.repeated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        rows.partitionBy("day_time").parquet(repeated_keys_path(base, report))


def stage_rows(t: Tables, base: str, report: ServedReport, rows: DataFrame) -> StagedRows:
    """Write checkpointed report rows for a later ``commit``."""
    table = serving_table(t, base, report, rows.schema)
    staged = table.stage(rows, on_duplicate="set_aside", materialized=True)
    _keep_aside(base, report, staged)
    return staged


def publish_rows(t: Tables, base: str, report: ServedReport, rows: DataFrame) -> DataFrame | None:
    """Upsert checkpointed report rows into the report's serving table.

    Returns the rows that repeat a serving key, if any; they are not published
    but written to ``<report>__repeated_keys`` beside the serving table.
    """
    staged = stage_rows(t, base, report, rows)
    commit(t.spark, base, [staged])
    return staged.repeated


def publish_report(t: Tables, base: str, name: str, day=None) -> tuple[int, DataFrame | None]:
    """Compute report ``name`` for ``day`` (default: the UTC day an hour ago)
    and publish it; returns (rows, rows set aside for repeating a key)."""
    report = BY_NAME[name]
    rows = checkpointed(report.build(t, as_date(day) if day is not None else hour_ago_day()))
    return rows.count(), publish_rows(t, base, report, rows)


def run_report(t: Tables, base: str, name: str, day=None) -> DataFrame:
    """Compute report ``name`` for ``day`` (default: the UTC day an hour ago),
    upsert it into its serving table and return the computed rows.

    The returned frame is the materialised report (all of its rows, also
    those set aside for repeating a serving key), so it costs nothing to read.
    """
    report = BY_NAME[name]
    rows = checkpointed(report.build(t, as_date(day) if day is not None else hour_ago_day()))
    publish_rows(t, base, report, rows)
    return rows


def read_serving(t: Tables, base: str, name: str, schema: StructType) -> DataFrame:
    return serving_table(t, base, BY_NAME[name], schema).read()


#: What the reports on one log have in common, computed once if a run publishes several of them.
IN_COMMON: dict[str, Callable[[Tables, Sequence], DataFrame]] = {
    "ad_log_new": ads.page_views,
    "log_pump": modes.rake_days,
}


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    """``rows`` written to ``folder``, so that each report reads only the columns that it needs."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def publish_days(
    t: Tables, base: str, wanted: dict[str, Sequence], files_read: dict[str, str] | None = None, parallelism: int = 3
) -> dict[str, DataFrame]:
    """Compute the ``wanted`` days of each report and publish all of them in one step.

    The reports are independent and each is small next to the cluster, so their
    Spark jobs are submitted side by side; any failure is raised and then
    nothing is published.  Returns the computed rows of each report.
    """

    def stage(name: str, *common: DataFrame) -> tuple[DataFrame, StagedRows]:
        rows = checkpointed(BY_NAME[name].build_days(t, wanted[name], *common))
        return rows, stage_rows(t, base, BY_NAME[name], rows)

    names = [name for name, days in wanted.items() if days]
    on_log = {log: [n for n in names if BY_NAME[n].log == log] for log in IN_COMMON}
    on_log = {log: sharing for log, sharing in on_log.items() if len(sharing) > 1}
    alone = [n for n in names if BY_NAME[n].log not in on_log]
    with ExitStack() as folders, ThreadPoolExecutor(max_workers=parallelism) as pool:
        common = {}
        for log, sharing in on_log.items():
            rows = IN_COMMON[log](t, sorted({d for n in sharing for d in wanted[n]}))
            common[log] = pool.submit(_stored, rows, folders.enter_context(run_folder(t.spark, log)))
        running = {n: pool.submit(stage, n) for n in alone}
        for log, sharing in on_log.items():
            running |= {n: pool.submit(stage, n, common[log].result()) for n in sharing}
        done = {n: running[n].result() for n in names}
    commit(t.spark, base, [staged for _, staged in done.values()], files_read)
    return {name: done[name][0] for name in names}


RUN_SCHEMA = StructType(
    [
        StructField("report", StringType(), False),
        StructField("day_time", StringType(), False),
        StructField("rows", LongType(), False),
    ]
)


def daily_reports_run(
    t: Tables, base: str, day=None, now: _dt.datetime | None = None, parallelism: int = 3
) -> DataFrame:
    """Run and publish all nine reports for one day (default: an hour ago).

    Every report is an idempotent upsert of its own day, so a run that stopped
    partway is simply started again; a failing write raises.
    """
    d = as_date(day) if day is not None else hour_ago_day(now)
    published = publish_days(t, base, {r.name: [d] for r in REPORTS}, parallelism=parallelism)
    counts = [(name, day_label(d), rows.count()) for name, rows in published.items()]
    return t.spark.createDataFrame(counts, RUN_SCHEMA)


def catch_up(t: Tables, base: str, first, last, parallelism: int = 3) -> dict[str, list[_dt.date]]:
    """Recompute and publish what log files that arrived since the last catch-up can change.

    The serving folder remembers the files that its tables cover.  New files
    name the days (of first..last) whose rows they hold; only those days of the
    reports on that log are computed again.  All of them, and the new list of
    files, appear in one step, so a stopped run changes nothing.  The first run
    computes every day.  Returns the refreshed days of each report.
    """
    spark, days = t.spark, day_range(first, last)
    logs = sorted({r.log for r in REPORTS})
    current = checkpointed(finished_files(t, logs))
    before = Manifest(spark, base).read()["files_read"].get("logs")
    changed = {log: days for log in logs}
    if before:
        known = spark.read.schema(current.schema).parquet(f"{base}/{before}")
        paths: dict[str, list[str]] = {log: [] for log in logs}
        for log, path in current.join(known, current.columns, "left_anti").select("log", "path").collect():
            paths[log].append(path)  # as many as have landed since the last run
        if not any(paths.values()):
            return {r.name: [] for r in REPORTS}
        changed = {log: changed_days(t, log, new, days) if new else [] for log, new in paths.items()}
    listed = f"_files_read/{uuid.uuid4().hex}"
    current.write.parquet(f"{base}/{listed}")
    wanted = {r.name: changed[r.log] for r in REPORTS}
    publish_days(t, base, wanted, {"logs": listed}, parallelism)
    return wanted


def served_figures(t: Tables, base: str, first, last) -> DataFrame:
    """Per serving table and day of first..last its ``rows`` and ``total``, the sum of all its measures.

    A quick way to see which days a run has changed; a day without rows has 0.
    """
    days = [day_label(d) for d in day_range(first, last)]

    def figures(report: ServedReport) -> DataFrame:
        rows = read_serving(t, base, report.name, report.build(t, hour_ago_day()).schema)
        measures = [F.coalesce(F.col(f.name), F.lit(0)) for f in rows.schema if isinstance(f.dataType, LongType)]
        total = F.sum(reduce(Column.__add__, measures)).alias("total")
        rows = rows.groupBy("day_time").agg(F.count(F.lit(1)).alias("rows"), total)
        return rows.select(F.lit(report.name).alias("report"), "day_time", "rows", "total")

    every = t.spark.createDataFrame([(r.name, d) for r in REPORTS for d in days], "report string, day_time string")
    found = reduce(DataFrame.union, map(figures, REPORTS))
    return densify(every, found, ["report", "day_time"], ["rows", "total"])


def _new_page_views(t: Tables, day: _dt.date, current: DataFrame, before: DataFrame | None) -> tuple[DataFrame, bool]:
    """The day's page views in files that are not in ``before``, and whether they are all there are.

    If a file of ``before`` is gone or was written anew, everything counts again.
    """
    rows = t.ad_log_new.where(iso_on_days("create_date", [day]))
    if before is None or not before.join(current, current.columns, "left_anti").isEmpty():
        # a file that lands after the listing waits for the next refresh
        listed = rows.withColumn("path", F.col("_metadata.file_path")).join(current.select("path"), "path", "left_semi")
        return listed, True
    new = current.join(before, current.columns, "left_anti").select("path").collect()  # what an hour brings
    return rows.where(F.col("_metadata.file_path").isin([r.path for r in new])), False


def current_day_refresh(t: Tables, base: str, now: _dt.datetime) -> DataFrame:
    """Hourly refresh of the page-view report for the day it was an hour ago.

    The day's first refresh reads all log files, later ones only those that have
    landed since; their counts are added to the stored ones (``view_runs``).
    Counts, report and the list of files read appear in one step, so a refresh
    that stopped is run again.  ``t`` must read the log from a folder.
    """
    spark, d = t.spark, hour_ago_day(now)
    current = checkpointed(finished_files(t, ["ad_log_new"]))
    mark = f"page_views/{day_label(d)}"
    before = Manifest(spark, base).read()["files_read"].get(mark)
    known = spark.read.schema(current.schema).parquet(f"{base}/{before}") if before else None
    views, whole = _new_page_views(t, d, current, known)
    runs = ViewRuns(spark, base)
    staged, counts = runs.stage(count_values(views), anew=[d] if whole else ())
    counts = counts if staged.parts or whole else runs.read(d)  # no new views: the channels may still have changed
    rows = ads.all_channel_days(t, channel_views(counts, t.ad_cnf, t.source_info), [d], ads.VIEW_MEASURES)
    report, rows = BY_NAME["ad_os_daily"], checkpointed(rows)
    listed = f"_files_read/{uuid.uuid4().hex}"
    current.write.parquet(f"{base}/{listed}")
    commit(spark, base, [staged, stage_rows(t, base, report, rows)], {mark: listed})
    return serving_table(t, base, report, rows.schema).read([day_label(d)])


def backfill(t: Tables, base: str, name: str, first, last) -> DataFrame:
    """Recompute report ``name`` for every day of first..last and publish them in one step.

    Days outside the range are left untouched.  Returns the published rows.
    """
    return publish_days(t, base, {name: day_range(first, last)})[name]
