"""Declared schemas of the input tables.

Input is always read with these schemas, never inferred, so a malformed or
half-written file cannot silently change a column's type.  ``dt`` is a
``yyyyMMdd`` string: left to partition discovery it would become an integer.
"""

from __future__ import annotations

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


S, I, L = StringType(), IntegerType(), LongType()

GAME_INFO = _schema(("game_id", S), ("app_id", I))
PLAYWEAR_INFO = _schema(("game_id", S), ("play_wear", S))
SOURCE_INFO = _schema(("game_id", S), ("source", S), ("level", I))
AD_CNF = _schema(("token", S), ("game_id", S), ("source", S))
PLAYER = _schema(("id", L), ("app_id", I), ("channel_id", S), ("reg_time", L))
AD_LOG = _schema(
    ("token", S), ("create_date", S), ("referer_ip", S), ("uuid", S), ("log_type", S)
)
AD_LOG_NEW = _schema(
    ("token", S),
    ("create_date", S),
    ("referer_ip", S),
    ("pvi", S),
    ("os", S),
    ("address", S),
    ("phone_model", S),
    ("domain_name", S),
)
LOG_COIN = _schema(("uid", L), ("system_type", I), ("trigger_time", L), ("dt", S))
LOG_PUMP = _schema(
    ("uid", L), ("system_type", I), ("coin", L), ("trigger_time", L), ("dt", S)
)
LOG_PLAYER_PAY = _schema(
    ("player_id", L),
    ("app_id", I),
    ("amount", L),
    ("pay_time", L),
    ("pay_status", I),
    ("dt", S),
)

TABLES: dict[str, StructType] = {
    "game_info": GAME_INFO,
    "playwear_info": PLAYWEAR_INFO,
    "source_info": SOURCE_INFO,
    "ad_cnf": AD_CNF,
    "player": PLAYER,
    "ad_log": AD_LOG,
    "ad_log_new": AD_LOG_NEW,
    "log_coin": LOG_COIN,
    "log_pump": LOG_PUMP,
    "log_player_pay": LOG_PLAYER_PAY,
}

# Fixed-size lookup tables; everything else grows with traffic.
DIMENSIONS = ("game_info", "playwear_info", "source_info", "ad_cnf")
