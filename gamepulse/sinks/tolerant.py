"""Row-tolerant publishing: set aside rows that break declared constraints.

Instead of sending each row to the target and swallowing whatever fails, the
target's declared constraints are checked in one pass over the rows.  Rows
that meet them are published as a set; the others come back with the first
violated column and why (``game_id:null``, ``source:too_long``).  Any other
failure of the write is raised, never swallowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.session import checkpointed


@dataclass(frozen=True)
class Constraint:
    """A declared constraint of one target column: NOT NULL, a maximum text
    length, and an inclusive value range."""

    column: str
    required: bool = False
    max_length: int | None = None
    min_value: object | None = None
    max_value: object | None = None


def violation(df: DataFrame, constraints: Sequence[Constraint]) -> Column:
    """``<column>:null``, ``<column>:too_long`` or ``<column>:out_of_range``
    for the first broken constraint in the frame's column order, NULL when
    the row is valid."""
    by_col = {c.column: c for c in constraints}
    checks: list[tuple[Column, str]] = []
    for name in df.columns:
        c = by_col.get(name)
        if c is None:
            continue
        if c.required:
            checks.append((F.col(name).isNull(), f"{name}:null"))
        if c.max_length is not None:
            checks.append((F.char_length(F.col(name)) > c.max_length, f"{name}:too_long"))
        if c.min_value is not None:
            checks.append((F.col(name) < F.lit(c.min_value), f"{name}:out_of_range"))
        if c.max_value is not None:
            checks.append((F.col(name) > F.lit(c.max_value), f"{name}:out_of_range"))
    expr = F.lit(None).cast("string")
    for cond, reason in reversed(checks):
        expr = F.when(F.coalesce(cond, F.lit(False)), F.lit(reason)).otherwise(expr)
    return expr


def split_by_constraints(
    df: DataFrame, constraints: Sequence[Constraint], reason_col: str = "reason"
) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejects)``; rejects keep every column plus ``reason``.

    The labelled rows are checkpointed once so both outputs come from the
    same materialised result.
    """
    labelled = checkpointed(df.withColumn(reason_col, violation(df, constraints)))
    valid = labelled.where(F.col(reason_col).isNull()).drop(reason_col)
    rejects = labelled.where(F.col(reason_col).isNotNull())
    return valid, rejects
