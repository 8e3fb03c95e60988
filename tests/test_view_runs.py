"""Page views counted in runs: the same figures as a full recomputation, from new files alone."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gamepulse import schemas
from gamepulse.plans import ads, publishing
from gamepulse.plans.view_runs import ViewRuns, count_values
from gamepulse.sinks.serving import commit
from gamepulse.sources.tables import Tables
from tests.paths import data_root

NOW = dt.datetime(2024, 1, 16, 0, 30)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def add(spark, runs, base, views):
    """Add (token, ip) views of 2024-01-15 as one run."""
    frame = spark.createDataFrame([(t, "2024-1-15T10:00:00", ip, None, None, None, None, None) for t, ip in views], schemas.AD_LOG_NEW)
    commit(spark, base, [runs.stage(count_values(frame))[0]])


def test_runs_grow_by_merging(spark, scratch_dir):
    runs = ViewRuns(spark, scratch_dir)
    numbers = []
    for i in range(7):
        add(spark, runs, scratch_dir, [("a", str(i)), ("b", "same")])
        numbers.append(len(runs.parts()))
    assert max(numbers) <= 3 and numbers.count(1) < 7  # some runs stay as they are, none pile up
    stored = runs.read(dt.date(2024, 1, 15)).groupBy("token", "field", "value").agg(F.sum("views").alias("n")).collect()
    got = {(r.token, r.value): r.n for r in stored if r.field == "referer_ip"}
    assert got == {("a", str(i)): 1 for i in range(7)} | {("b", "same"): 7}


def test_counts_are_grouped_again_only_to_merge_runs(spark, scratch_dir, monkeypatch):
    kind, grouped = type(spark.range(1)), []
    hint = kind.hint

    def watched(self, name, *parameters):
        grouped.append("Aggregate" in self._jdf.queryExecution().optimizedPlan().toString())
        return hint(self, name, *parameters)

    monkeypatch.setattr(kind, "hint", watched)
    runs = ViewRuns(spark, scratch_dir)
    for _ in range(2):
        add(spark, runs, scratch_dir, [("a", "1"), ("a", "1"), ("a", None)])
    assert grouped == [False, True]
    stored = {(r.field, r.value): r.views for r in runs.read(dt.date(2024, 1, 15)).collect()}
    assert stored == {("referer_ip", "1"): 4, ("referer_ip", None): 2, ("pvi", None): 6, ("os", None): 6}


@pytest.fixture
def landed(spark, scratch_dir):
    """Tables whose page views land in a folder of their own, and a function that lands some."""
    t = Tables(spark, os.path.join(data_root(), "sf0.001"))
    others = {n: t.table(n) for n in ("ad_cnf", "source_info")}
    folder = f"{scratch_dir}/log"

    def land(part):
        hour = F.substring("create_date", 12, 2)
        chosen = F.coalesce(F.pmod(F.hash(hour), F.lit(3)) == part, F.lit(part == 0))
        t.ad_log_new.where(chosen).coalesce(1).write.mode("append").parquet(f"{folder}/ad_log_new.parquet")

    return Tables(spark, folder, overrides=others), land


def test_hourly_refresh_reads_new_files_and_equals_the_report(spark, scratch_dir, landed, monkeypatch):
    t, land = landed
    base, read = f"{scratch_dir}/serving", []
    new_views = publishing._new_page_views

    def watched(*args):
        views, whole = new_views(*args)
        read.append((whole, len(set(r[0] for r in views.select("_metadata.file_path").distinct().collect())) if not whole else None))
        return views, whole

    monkeypatch.setattr(publishing, "_new_page_views", watched)
    for part in range(3):
        land(part)
        got = publishing.current_day_refresh(t, base, NOW)
        assert rows(got) == rows(ads.ad_os_daily(t, "2024-01-15"))
    assert rows(publishing.current_day_refresh(t, base, NOW)) == rows(got)
    assert read == [(True, None), (False, 1), (False, 1), (False, 0)]


def test_refresh_follows_changed_channels_and_replaced_files(spark, scratch_dir, landed):
    t, land = landed
    base = f"{scratch_dir}/serving"
    land(0)
    publishing.current_day_refresh(t, base, NOW)
    # Made up for the test: all tokens move to one channel.
    moved = t.with_overrides(ad_cnf=t.ad_cnf.withColumns({"game_id": F.lit("g"), "source": F.lit("s")}), source_info=spark.createDataFrame([("g", "s", 2)], schemas.SOURCE_INFO))
    got = rows(publishing.current_day_refresh(moved, base, NOW).where("game_id = 'g'"))
    assert got == rows(ads.ad_os_daily(moved, "2024-01-15")) and got[0][4] > 0
    first = t.ad_log_new.limit(50).collect()
    spark.createDataFrame(first, schemas.AD_LOG_NEW).write.mode("overwrite").parquet(t.path("ad_log_new"))
    assert rows(publishing.current_day_refresh(t, base, NOW).where("game_id <> 'g'")) == rows(ads.ad_os_daily(t, "2024-01-15"))
