"""Small hand-built input tables with the edge cases the reports must handle.

All rows are made up for the tests.  Report day is 2024-01-15 (UTC), epoch
seconds [1705276800, 1705363200).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from gamepulse import schemas
from gamepulse.sources.tables import Tables

DAY = "2024-01-15"
D0 = 1705276800  # first second of the day
D1 = 1705363200  # first second of the next day

DIMENSIONS = {
    "game_info": [("g1", 1)],
    "playwear_info": [("g1", "s1"), ("g1", "s2")],
    "source_info": [("g1", "a", 1), ("g1", "b", 1), ("g1", "c", 2)],
    "ad_cnf": [("t1", "g1", "a"), ("t2", "g1", "a"), ("t3", "g1", "zz")],
    "player": [
        (1, 1, "a", D0),  # new: first second of the day
        (2, 1, "a", D0 - 1),  # old
        (3, 1, "a", None),  # neither
        (4, 1, "a", D1),  # registered after the day: old
        (5, 1, "c", D0 - 1),  # level-2 channel
    ],
}

AD_LOG = [
    ("t1", "2024-01-15T00:00:00", "ip1", "u1", "Load"),  # first second
    ("t2", "2024-01-15T23:59:59", "ip1", "u1", "Btn1Click"),  # last second, same visitor
    ("t1", "2024-01-15T10:00:00.123+08:00", "ip2", None, "Other"),  # suffix ignored
    ("t1", "2024-01-16T00:00:00", "ip3", "u3", "Load"),  # next day
    ("t1", "2024-01-15 10:00:00", "ip4", "u4", "Load"),  # no T
    ("t3", "2024-01-15T10:00:00", "ip5", "u5", "Load"),  # unregistered channel
    ("t9", "2024-01-15T10:00:00", "ip6", "u6", "Load"),  # unknown token
]


def _views():
    spec = [
        (6, "ip1", "u1", "Windows", "x"),
        (5, "ip2", "u2", "iPad", " x"),  # joins "x" only when trimmed
        (10, "ip3", "u3", "Android", "y"),  # exactly 10: below the threshold
        (11, "ip4", "u4", "iPhone/iPod", " "),  # blank only when trimmed
        (11, "ip5", "u5", "android", None),  # wrong case: no OS column
    ]
    rows = []
    for copies, ip, pvi, os_, dim in spec:
        for i in range(copies):
            rows.append(("t1", f"2024-01-15T10:{i:02d}:00", ip, pvi, os_, dim, dim, dim))
    return rows


LOG_PUMP = [
    (1, 16101, 10, D0 * 1000, "20240115"),  # first millisecond
    (1, 16101, 5, D1 * 1000 - 1, "20240116"),  # last millisecond, filed a day late
    (2, 16101, None, 1705300000000, "20240115"),  # counted, adds no coins
    (2, 22, -3, 1705300000000, "20240115"),
    (1, 16101, 100, D1 * 1000, "20240116"),  # next day
    (1, 16101, 100, 1705300000000, "20240117"),  # filed two days late
    (9, 16101, 100, 1705300000000, "20240115"),  # unknown player
    (5, 16101, 100, 1705300000000, "20240115"),  # level-2 channel
    (1, 99, 100, 1705300000000, "20240115"),  # unknown mode
]

LOG_PLAYER_PAY = [
    (1, 1, 10, D0, 1, "20240115"),
    (1, 1, 20, D1 - 1, 1, "20240116"),  # same payer, filed a day late
    (2, 1, 40, 1705300000, 1, "20240115"),
    (3, 1, 80, 1705300000, 1, "20240115"),  # in the total only
    (4, 1, 160, 1705300000, 1, "20240115"),
    (5, 1, None, 1705300000, 1, "20240115"),  # channel c's only payment
    (2, 1, 999, 1705300000, 0, "20240115"),  # not successful
    (2, 2, 999, 1705300000, 1, "20240115"),  # unknown app
]


def edge_tables(spark: SparkSession) -> Tables:
    rows = dict(DIMENSIONS)
    rows["ad_log"] = AD_LOG
    rows["ad_log_new"] = _views()
    rows["log_pump"] = LOG_PUMP
    rows["log_coin"] = [(u, s, t, d) for u, s, _, t, d in LOG_PUMP]
    rows["log_player_pay"] = LOG_PLAYER_PAY
    frames = {
        name: spark.createDataFrame(data, schemas.TABLES[name]) for name, data in rows.items()
    }
    return Tables(spark, None, overrides=frames)
