"""Set-based upsert into a relational table over JDBC.

Rows are refused before anything is written when they repeat a key.  They
are then written in parallel to a staging table with Spark's JDBC writer
(``numPartitions`` caps the connections, ``batchsize`` the statement
batches), and one set-based statement merges the staging table into the
target.  The statement runs through ``execute``, a callable supplied by the
caller (for example a DB-API cursor's ``execute``), so no database driver is
bound to this module.  A connection failure surfaces as the writer's error.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from gamepulse.sinks.merge import DuplicateKeyError, duplicate_keys


def merge_statement(
    target: str,
    staging: str,
    columns: Sequence[str],
    keys: Sequence[str],
    update_cols: Sequence[str],
    dialect: str = "mysql",
) -> str:
    """The statement that upserts ``staging`` into ``target``.

    ``mysql`` relies on the target's unique key (``ON DUPLICATE KEY UPDATE``);
    ``standard`` is a SQL:2003 ``MERGE`` with null-safe key matching.
    """
    cols = ", ".join(columns)
    if dialect == "mysql":
        updates = ", ".join(f"{c} = VALUES({c})" for c in update_cols)
        return f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} ON DUPLICATE KEY UPDATE {updates}"
    if dialect == "standard":
        on = " AND ".join(
            f"(t.{k} = s.{k} OR (t.{k} IS NULL AND s.{k} IS NULL))" for k in keys
        )
        sets = ", ".join(f"{c} = s.{c}" for c in update_cols)
        vals = ", ".join(f"s.{c}" for c in columns)
        return (
            f"MERGE INTO {target} t USING {staging} s ON {on} "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})"
        )
    raise ValueError(f"unknown dialect {dialect!r}")


def upsert_batched(
    df: DataFrame,
    url: str,
    target: str,
    keys: Sequence[str],
    execute: Callable[[str], object],
    *,
    update_cols: Sequence[str] | None = None,
    properties: dict[str, str] | None = None,
    dialect: str = "mysql",
    max_connections: int = 8,
    batch_size: int = 1000,
) -> str:
    """Stage ``df`` over JDBC and merge it into ``target`` with one statement.

    Returns the staging table's name; the caller drops it after the merge.
    """
    sample = duplicate_keys(df, keys).limit(5).collect()
    if sample:
        raise DuplicateKeyError(f"rows repeat keys {list(keys)}: {[tuple(r) for r in sample]}")
    staging = f"{target}__stage_{uuid.uuid4().hex[:12]}"
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", staging)
        .option("numPartitions", max_connections)
        .option("batchsize", batch_size)
        .options(**(properties or {}))
        .mode("overwrite")
        .save()
    )
    cols = df.columns
    upd = list(update_cols) if update_cols is not None else [c for c in cols if c not in keys]
    execute(merge_statement(target, staging, cols, keys, upd, dialect))
    return staging
