"""Approximate queries stay within their stated error of the exact figures."""

import math
import os

import pytest

from gamepulse import suite
from tests.duck import run_sql
from tests.paths import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} sample")
    return path


def test_visitor_and_ip_estimates(spark, folder):
    est = {(r["game_id"], r["source"]): r for r in suite.ad_uv_approx(spark, folder).collect()}
    exact = {(r["game_id"], r["source"]): r for r in suite.ad_os_daily(spark, folder).collect()}
    assert est.keys() == exact.keys()
    for key, e in exact.items():
        a = est[key]
        assert a["pv_count"] == e["pv_count"]
        for got, want in ((a["uv_estimate"], e["uv_count"]), (a["ip_estimate"], e["ip_count"])):
            assert got == int(got)
            assert abs(got - want) <= 0.05 * want


def test_active_player_estimates(spark, folder):
    est = {(r["game_id"], r["source"]): r for r in suite.active_players_approx(spark, folder).collect()}
    exact = {(r["game_id"], r["source"]): r for r in suite.daily_active_players(spark, folder).collect()}
    assert est.keys() == exact.keys()
    for key, e in exact.items():
        assert est[key]["events"] == e["events"]
        assert abs(est[key]["active_estimate"] - e["active_players"]) <= 0.05 * e["active_players"]


RAKE_ROWS = """
SELECT g.game_id, c.system_type, c.coin
FROM log_pump c
JOIN player p ON p.id = c.uid
JOIN (SELECT DISTINCT game_id, app_id FROM game_info) g ON g.app_id = p.app_id
WHERE c.dt IN ('20240115', '20240116') AND c.trigger_time >= 1705276800000 AND c.trigger_time < 1705363200000
  AND c.coin IS NOT NULL AND c.system_type IN (16101, 16102, 16103, 16104, 22, 41, 30, 71, 21, 40, 80, 72)
"""


def test_rake_quantiles_are_values_near_the_exact_rank(spark, folder):
    from gamepulse.functions.codes import MODE_NAMES

    _, raw = run_sql(folder, RAKE_ROWS)
    coins = {}
    for game_id, code, coin in raw:
        coins.setdefault((game_id, MODE_NAMES[code]), []).append(coin)
    out = suite.rake_quantiles_approx(spark, folder).collect()
    assert {(r["game_id"], r["mode"]) for r in out} == set(coins)
    for r in out:
        values = sorted(coins[(r["game_id"], r["mode"])])
        n = len(values)
        assert r["events"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (q, got)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
