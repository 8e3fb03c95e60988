"""The command line runs a report and a daily run against a data folder."""

import os

from gamepulse.__main__ import main
from gamepulse.plans.ads import ad_os_daily
from gamepulse.plans.payments import payments_daily
from gamepulse.plans.publishing import read_serving
from gamepulse.sources.tables import Tables
from tests.paths import data_root


def test_command_line_publishes(spark, scratch_dir, capsys):
    folder = os.path.join(data_root(), "sf0.001")
    serving = os.path.join(scratch_dir, "serving")
    assert main(["report", "--tables", folder, "--serving", serving, "--name", "ad_os_daily", "--day", "2024-01-15"]) == 0
    assert "ad_os_daily: 87 rows" in capsys.readouterr().out
    assert main(["daily", "--tables", folder, "--serving", serving, "--day", "2024-01-15"]) == 0
    t = Tables(spark, folder)
    assert read_serving(t, serving, "ad_os_daily", ad_os_daily(t, "2024-01-15").schema).count() == 87
    assert main(["backfill", "--tables", folder, "--serving", serving, "--name", "payments_daily",
                 "--first", "2024-01-14", "--last", "2024-01-16"]) == 0
    paid = read_serving(t, serving, "payments_daily", payments_daily(t, "2024-01-15").schema)
    days = {r[0] for r in paid.select("day_time").distinct().collect()}
    assert "2024-01-15" in days
