"""Running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def total_before(df: DataFrame, group: Sequence[str], order: str, amount: str, block: int) -> DataFrame:
    """``df`` with ``before``: the sum of ``amount`` over rows of the group with a smaller ``order``.

    ``order`` is an integer that is unique in its group.  A plain window would sort
    a whole group in one task; here the totals of blocks of ``block`` order values
    are added up first, and then the rows inside each block.
    """
    blocks = [*group, "_block"]
    df = df.withColumn("_block", F.col(order) - F.pmod(order, F.lit(block)))
    earlier = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*blocks).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*blocks).agg(F.sum(amount).alias("_total"))
    totals = totals.select(*blocks, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_earlier"))
    before = F.col("_earlier") + F.coalesce(F.sum(amount).over(inside), F.lit(0))
    return df.join(totals, blocks).withColumn("before", before).drop("_block", "_earlier")
