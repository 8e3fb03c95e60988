"""Conditional, distinct and pivoted aggregation.

Distinct counts split into buckets (players per game mode) are computed in
two levels: first one row per ``(keys, id, code)`` with its row count and
sum, then per-code ``count_if`` / ``sum`` over ``keys``.  That is exact,
needs no ``Expand`` of every input row per bucket, and the first level
collapses hot ids map-side before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def zero_fill(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """``coalesce(col, 0)`` on each measure, keeping the column's type."""
    cols = list(cols)
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(0)).cast(df.schema[c].dataType).alias(c)
            if c in cols
            else F.col(c)
            for c in df.columns
        ]
    )


def count_when(cond: Column) -> Column:
    """Rows meeting ``cond``; 0 (never NULL) for an empty bucket."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")


def sum_when(cond: Column, value: Column) -> Column:
    """Sum of ``value`` over rows meeting ``cond``; other rows add 0."""
    return F.sum(F.when(cond, value).otherwise(F.lit(0))).cast("bigint")


def bucket_condition(col: str, values: Sequence) -> Column:
    vals = list(values)
    return F.col(col) == F.lit(vals[0]) if len(vals) == 1 else F.col(col).isin(vals)


def pivot_counts(col: str, buckets: Sequence[tuple[str, Sequence]]) -> list[Column]:
    """One ``count_if`` column per bucket."""
    return [count_when(bucket_condition(col, vals)).alias(name) for name, vals in buckets]


def per_entity_codes(
    df: DataFrame,
    keys: Sequence[str],
    entity: str,
    code_col: str,
    value_col: str | None = None,
) -> DataFrame:
    """First level: one row per ``(keys, entity, code)`` with ``n`` rows and,
    if ``value_col``, ``v`` = sum of values (NULL values add nothing).

    Narrow rows keep the shuffle small: a player with three modes costs three
    short rows instead of one row with a column pair per possible mode.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    if value_col is not None:
        aggs.append(F.sum(value_col).alias("v"))
    return df.groupBy(*keys, entity, code_col).agg(*aggs)


def code_distinct(code_col: str, code) -> Column:
    """Second level: distinct entities with rows of ``code`` (one row each)."""
    return count_when(F.col(code_col) == F.lit(code))


def code_rows(code_col: str, code) -> Column:
    """Second level: rows of ``code``; 0 when none."""
    return F.coalesce(F.sum(F.when(F.col(code_col) == F.lit(code), F.col("n"))), F.lit(0)).cast("bigint")


def code_sum(code_col: str, code) -> Column:
    """Second level: summed values of ``code``; 0 when none."""
    return F.coalesce(F.sum(F.when(F.col(code_col) == F.lit(code), F.col("v"))), F.lit(0)).cast("bigint")
