"""Physical plans: partition pruning, no per-bucket Expand, no Python or cartesian steps."""

import contextlib
import io
import os

import pytest

from gamepulse import suite
from gamepulse.plans import modes, publishing
from gamepulse.sources.tables import Tables
from tests.paths import data_root


def plan(df):
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_day_partitions_are_pruned(spark, scratch_dir):
    root = os.path.join(data_root(), "sf0.01")
    t = Tables(spark, root)
    t.log_pump.write.partitionBy("dt").parquet(os.path.join(scratch_dir, "log_pump.parquet"))
    for name in ("player", "game_info", "source_info"):
        t.table(name).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    parted = Tables(spark, scratch_dir)
    df = modes.mode_rake_daily(parted, "2024-01-15")
    text = plan(df)
    scan = [line for line in text.split("\n") if "log_pump.parquet" in line]
    assert scan and "PartitionFilters: [dt#" in scan[0]
    assert "IN (20240115,20240116)" in scan[0]
    base = sorted(map(tuple, modes.mode_rake_daily(t, "2024-01-15").collect()))
    assert sorted(map(tuple, df.collect())) == base


@pytest.mark.parametrize("report", [modes.mode_players_daily, modes.mode_rake_counts_daily])
def test_mode_reports_do_not_expand_rows(spark, report):
    df = report(Tables(spark, os.path.join(data_root(), "sf0.01")), suite.REPORT_DAY)
    text = plan(df)
    assert "FileScan parquet" in text
    assert "Expand" not in text


READ_ONLY = [
    n for n in dir(suite)
    if callable(getattr(suite, n)) and getattr(getattr(suite, n), "__module__", "") == "gamepulse.suite"
    and not n.startswith("_") and n[0].islower()
    and not any(k in n for k in ("stream", "run", "refresh", "backfill", "export", "quarantine", "partitions", "rejects"))
]


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_or_cartesian_steps(spark, name):
    text = plan(getattr(suite, name)(spark, os.path.join(data_root(), "sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, bad


@pytest.mark.parametrize("report", [r.build for r in publishing.REPORTS])
def test_daily_reports_have_no_python_or_cartesian_steps(spark, report):
    text = plan(report(Tables(spark, os.path.join(data_root(), "sf0.001")), suite.REPORT_DAY))
    assert "FileScan parquet" in text
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, bad
