"""Shards along a Hilbert curve.

Rows are placed on a Hilbert curve through a grid of several metadata
dimensions and the curve is cut into runs of equal length.  Rows that are close
in every dimension land in the same few shards, so a reader that filters on any
of them skips most files by their minimum and maximum values.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from gamepulse.llm.ordering import ranked
from gamepulse.session import checkpointed

#: Distinct strings of a dimension travel to every task up to this size; more are joined by a shuffle.
BROADCAST_BYTES = 10_000_000


def _text_as_rank(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with the strings of ``column`` replaced by their places among its distinct values; null stays null."""
    values = checkpointed(rows.select(F.col(column).alias("_text")).where(F.col("_text").isNotNull()).distinct())
    count, size = values.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("_text")), F.lit(0))).first()
    places = ranked(values, [F.col("_text")], count, "_place")
    if size + 16 * count <= BROADCAST_BYTES:
        places = F.broadcast(places)
    return rows.join(places, F.col(column) == F.col("_text"), "left").withColumn(column, F.col("_place")).drop("_text", "_place")


def hilbert_index(cells: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each grid cell, ``bits`` bits per dimension.

    Works from the highest bit down: each step turns and mirrors the lower bits
    into the frame of the sub-cube that the higher bits name (J. Skilling,
    "Programming the Hilbert curve", 2004).
    """
    x = [np.asarray(c, np.int64).copy() for c in cells]
    for bit in reversed(range(1, bits)):
        top, low = 1 << bit, (1 << bit) - 1
        for axis in x:
            high = (axis & top) != 0
            swap = np.where(high, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(high, low, swap)
            axis ^= swap
    for before, axis in zip(x, x[1:], strict=False):
        axis ^= before
    flip = np.zeros_like(x[0])
    for bit in range(1, bits):
        flip ^= np.where(x[-1] & (1 << bit), (1 << bit) - 1, 0)
    index = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for axis in x:
            index = (index << 1) | (((axis ^ flip) >> bit) & 1)
    return index


def hilbert_shards(rows: DataFrame, dimensions: Sequence[Column], shards: int, keep: Sequence[str], bits: int = 8) -> DataFrame:
    """Deal ``rows`` into ``shards`` runs along the curve, sizes at most one row apart.

    ``dimensions`` are numeric or string columns; strings count by their place
    among the distinct ones.  Each dimension is cut at its quantiles, so a skewed
    one still uses its whole range.
    Nulls form the lowest cell.  Returns the ``keep`` columns, ``shard`` (from 0)
    and ``slot`` (from 0 in each shard); a kept column of one of these names is
    replaced.  Repeated rows each get a slot.  With fewer rows than shards some
    shards stay empty; an empty table gives an empty result.
    """
    names = [f"_dimension_{i}" for i in range(len(dimensions))]
    kept = [c for c in keep if c not in ("shard", "slot")]
    placed = checkpointed(rows.select(*kept, *(d.alias(n) for d, n in zip(dimensions, names, strict=True))))
    for name in [n for n in names if isinstance(placed.schema[n].dataType, StringType)]:
        placed = _text_as_rank(placed, name)
    placed = placed.withColumns({n: F.col(n).cast("double") for n in names})
    share = [i / (1 << bits) for i in range(1, 1 << bits)]
    summary = placed.agg(F.count(F.lit(1)), *(F.percentile_approx(n, share, 10_000) for n in names)).first()
    total, edges = summary[0], [np.unique(e or []) for e in summary[1:]]

    @F.pandas_udf(LongType())
    def curve(cells: pd.DataFrame) -> pd.Series:
        grid = [
            np.where(cells[c].isna(), 0, np.searchsorted(e, cells[c].fillna(0).to_numpy(), "right"))
            for c, e in zip(cells.columns, edges, strict=True)
        ]
        return pd.Series(hilbert_index(grid, bits))

    spread = F.xxhash64(*kept)  # the rows of a crowded cell still go to several tasks
    dealt = ranked(placed.select(*kept, curve(F.struct(*names)).alias("_curve"), spread.alias("_spread")), [F.col("_curve"), F.col("_spread")], total, "_rank")
    dealt = dealt.withColumn("_rank", F.col("_rank") - 1)
    shard = F.expr(f"_rank * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return dealt.withColumn("shard", shard.cast("int")).select(*kept, "shard", (F.col("_rank") - first).alias("slot"))
