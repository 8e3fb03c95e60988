"""Properties: partitioning does not change results, catalog and path reads agree,
keyed merge is idempotent and keeps every key."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gamepulse import suite
from gamepulse.plans import ads, modes, payments
from gamepulse.sinks.merge import merge_by_key
from gamepulse.sources.tables import Tables
from tests.paths import data_root

REPORTS = [ads.ad_os_daily, ads.ad_region_daily, modes.mode_rake_counts_daily, payments.payments_daily]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_results_do_not_depend_on_partitioning(spark):
    t = Tables(spark, os.path.join(data_root(), "sf0.01"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([rows(r(t, suite.REPORT_DAY)) for r in REPORTS])
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_catalog_tables_read_like_paths(spark):
    folder = os.path.join(data_root(), "sf0.01")
    paths = Tables(spark, folder)
    spark.sql("CREATE DATABASE IF NOT EXISTS game_db")
    for name in ("ad_log_new", "ad_cnf", "source_info"):
        paths.table(name).write.mode("overwrite").saveAsTable(f"game_db.{name}")
    catalog = Tables(spark, None, database="game_db")
    assert rows(ads.ad_os_daily(catalog, suite.REPORT_DAY)) == rows(ads.ad_os_daily(paths, suite.REPORT_DAY))


keys = st.sampled_from(["a", "b", "c", "d", None])
vals = st.one_of(st.none(), st.integers(-5, 5))


def unique_by_key(items):
    out = {}
    for k, v, w in items:
        out.setdefault(k, (k, v, w))
    return list(out.values())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    target=st.lists(st.tuples(keys, vals, vals), max_size=5).map(unique_by_key),
    updates=st.lists(st.tuples(keys, vals, vals), max_size=5).map(unique_by_key),
)
def test_merge_is_idempotent_and_keeps_keys(spark, target, updates):
    schema = "k string, v int, w int"
    t = spark.createDataFrame(target, schema)
    u = spark.createDataFrame(updates, schema)
    once = merge_by_key(t, u, ["k"], ["v"]).collect()
    expected = {k: (k, v, w) for k, v, w in target}
    for k, v, w in updates:
        expected[k] = (k, v, expected[k][2]) if k in expected else (k, v, w)
    assert sorted(map(tuple, once), key=str) == sorted(expected.values(), key=str)
    twice = merge_by_key(spark.createDataFrame(once, schema), u, ["k"], ["v"]).collect()
    assert sorted(map(tuple, twice), key=str) == sorted(map(tuple, once), key=str)


def test_report_invariants(spark):
    t = Tables(spark, os.path.join(data_root(), "sf0.01"))
    day = suite.REPORT_DAY
    channels = t.source_info.count()
    for report in (ads.ad_clicks_daily, ads.ad_os_daily):
        assert report(t, day).count() == channels
    for r in ads.ad_os_daily(t, day).collect():
        assert r["windows_count"] + r["ios_count"] + r["android_count"] <= r["pv_count"]
        assert r["uv_count"] <= r["pv_count"] and r["ip_count"] <= r["pv_count"]
    for r in modes.mode_rake_counts_daily(t, day).collect():
        for p, _ in modes.RAKE_MODES:
            assert r[f"{p}_tax_uc"] <= r[f"{p}_tax_c"]
    for r in payments.payments_daily(t, day).collect():
        assert r["new_pay_count"] + r["old_pay_count"] <= r["pay_count"]


def test_results_do_not_depend_on_session_time_zone(spark):
    t = Tables(spark, os.path.join(data_root(), "sf0.01"))
    reports = [ads.ad_hourly_traffic, modes.mode_rake_daily, payments.payments_daily]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/Los_Angeles", "Asia/Shanghai"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append([rows(r(t, suite.REPORT_DAY)) for r in reports])
        assert results[0] == results[1] == results[2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_replacing_players_drops_values_derived_from_them(spark):
    t = Tables(spark, os.path.join(data_root(), "sf0.01"))
    before = modes.spine_players(t).count()
    fewer = t.with_overrides(player=t.player.limit(0))
    assert modes.spine_players(fewer).count() == 0
    assert modes.spine_players(t.with_overrides(log_pump=t.log_pump)).count() == before
