"""Keyed merge (upsert) of DataFrames.

``merge_by_key`` gives serving-table semantics without a table format that
supports ``MERGE``: new keys are inserted, existing keys take the listed
columns from the update (NULL included), nothing is deleted.  Keys match
null-safely, so a NULL channel is one key, not a new row on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """Rows to publish repeat a key; publishing would let an arbitrary one win."""


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key occurs more than once, with ``copies`` = rows sharing it."""
    keys = list(keys)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(counts[k])
        cond = c if cond is None else cond & c
    return df.join(counts, cond, "inner").select(df["*"], counts["copies"])


def split_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``(unique, repeated)``: rows whose key occurs once, and all other rows."""
    keys = list(keys)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__copies"))
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(counts[k])
        cond = c if cond is None else cond & c
    tagged = df.join(counts, cond, "inner").select(df["*"], counts["__copies"])
    unique = tagged.where(F.col("__copies") == 1).drop("__copies")
    repeated = tagged.where(F.col("__copies") > 1).withColumnRenamed("__copies", "copies")
    return unique, repeated


def merge_by_key(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert ``updates`` into ``target`` by ``keys``.

    - keys only in ``target`` keep their row;
    - keys in both take ``update_cols`` from ``updates`` (even NULL) and keep
      ``target``'s other columns;
    - keys only in ``updates`` are inserted as they are.

    ``update_cols`` defaults to every non-key column.  The result has
    ``target``'s columns in its order.  Each side must be unique on ``keys``.
    """
    keys = list(keys)
    cols = target.columns
    if update_cols is None:
        update_cols = [c for c in cols if c not in keys]
    update_cols = set(update_cols)
    t = target.select(*[F.col(c).alias(f"t__{c}") for c in cols], F.lit(True).alias("t__present"))
    u = updates.select(*[F.col(c).alias(f"u__{c}") for c in cols], F.lit(True).alias("u__present"))
    cond = None
    for k in keys:
        c = t[f"t__{k}"].eqNullSafe(u[f"u__{k}"])
        cond = c if cond is None else cond & c
    joined = t.join(u, cond, "full_outer")
    in_u = F.col("u__present").isNotNull()
    in_t = F.col("t__present").isNotNull()
    out = []
    for c in cols:
        if c in keys:
            expr = F.when(in_u, F.col(f"u__{c}")).otherwise(F.col(f"t__{c}"))
        elif c in update_cols:
            expr = F.when(in_u, F.col(f"u__{c}")).otherwise(F.col(f"t__{c}"))
        else:
            expr = F.when(in_t, F.col(f"t__{c}")).otherwise(F.col(f"u__{c}"))
        out.append(expr.cast(target.schema[c].dataType).alias(c))
    return joined.select(*out)
