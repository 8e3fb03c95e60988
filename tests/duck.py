"""Run reference SQL in DuckDB over a folder of input tables and compare results."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float) and not math.isnan(v):
        return round(v, 9)
    return v


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def same_rows(spark_rows, duck_rows) -> tuple[bool, str]:
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if a == b:
        return True, ""
    sa, sb = set(a), set(b)
    return False, (
        f"spark {len(a)} rows, sql {len(b)} rows; "
        f"only spark: {sorted(sa - sb, key=_key)[:5]}; only sql: {sorted(sb - sa, key=_key)[:5]}"
    )
