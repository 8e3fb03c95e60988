"""Players stored in buckets of ids: the same reports, and the players stay where they are."""

import os
import re

import pytest

from gamepulse.plans import modes, payments
from gamepulse.sources.players import players_by_id
from gamepulse.sources.tables import Tables
from tests.paths import data_root


@pytest.fixture(scope="module")
def stored(spark):
    t = Tables(spark, os.path.join(data_root(), "sf0.01"))
    return t, players_by_id(t, "players_by_id", 8)


def plan_of(spark, df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", [modes.mode_rake_daily, modes.mode_players_daily, payments.payments_daily])
def test_reports_do_not_shuffle_stored_players(spark, stored, report):
    plain, by_id = stored
    # as if both sides were large, and with the setting that the payment reports need
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.requireAllClusterKeysForCoPartition": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        lines = plan_of(spark, report(by_id, "2024-01-15")).splitlines()
        got = sorted(map(tuple, report(by_id, "2024-01-15").collect()), key=str)
    finally:
        for name in settings:
            spark.conf.unset(name)
    scan = next(i for i, line in enumerate(lines) if "default.players_by_id" in line)
    assert "Bucketed: true" in lines[scan]
    depth, above = len(lines[scan]), []
    for line in reversed(lines[: scan + 1]):  # from the scan up to the join that takes it in
        indent = re.search(r"[A-Za-z*]", line).start()
        if indent < depth:
            depth = indent
            above.append(line)
            if "Join" in line:
                break
    assert "SortMergeJoin" in above[-1] and not any("Exchange" in line for line in above)
    assert got == sorted(map(tuple, report(plain, "2024-01-15").collect()), key=str)


def test_a_table_of_that_name_is_left_alone(spark, stored):
    with pytest.raises(Exception, match="TABLE_OR_VIEW_ALREADY_EXISTS"):
        players_by_id(stored[0], "players_by_id", 8)
