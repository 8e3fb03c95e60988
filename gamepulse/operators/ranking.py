"""Top-k selection that never gathers a whole group into one task.

A per-group window over every candidate would put a hot group (one game with
millions of referring domains) into a single task.  ``top_k_per_group`` first
ranks inside ``(group, hash bucket)`` slices, keeps the best ``k`` of each
slice, then ranks the at most ``k * buckets`` survivors per group.  The result
equals a direct ``row_number`` over the group as long as the ordering is total
(include a unique tie-breaker in ``order``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    *,
    rank_col: str = "rank",
    buckets: int = 64,
    bucket_by: Sequence[str] | None = None,
) -> DataFrame:
    """Rows ranked 1..k within each group under ``order`` (a total order)."""
    group = list(group)
    salt_cols = list(bucket_by) if bucket_by else [c for c in df.columns if c not in group]
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(buckets))
    slice_w = Window.partitionBy(*group, "__slice").orderBy(*order)
    pre = (
        df.withColumn("__slice", salt)
        .withColumn("__r", F.row_number().over(slice_w))
        .where(F.col("__r") <= k)
        .drop("__slice", "__r")
    )
    final_w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(final_w)).where(
        F.col(rank_col) <= k
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top-k: each partition keeps its best k, then one merge of k rows."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
