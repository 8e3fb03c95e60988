"""Row filters and report projection shared by the reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value`` (successful payments, main channels, one game)."""
    return df.where(F.col(col) == F.lit(value))


def filter_non_blank(df: DataFrame, col: str) -> DataFrame:
    """Drops NULL and the empty string; a single space is kept."""
    return df.where(F.col(col).isNotNull() & (F.col(col) != ""))


def filter_min_support(df: DataFrame, col: str, min_rows: int) -> DataFrame:
    """Groups with at least ``min_rows`` in ``col`` (a HAVING after aggregation)."""
    return df.where(F.col(col) >= min_rows)


def trim_spaces(col: str | Column) -> Column:
    """Strips leading and trailing U+0020 only; tabs and other white space stay."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(" "))


def project_report(
    df: DataFrame, columns: Sequence[str | Column], constants: Mapping[str, object] | None = None
) -> DataFrame:
    """Select the report's columns in order, then append constant columns."""
    extra = [F.lit(v).alias(k) for k, v in (constants or {}).items()]
    return df.select(*columns, *extra)
