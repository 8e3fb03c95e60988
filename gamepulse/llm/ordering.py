"""Exact ranks over tables of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.session import checkpointed

#: Rows that one task orders.
ROWS_PER_TASK = 500_000


def ordering_tasks(df: DataFrame, rows: int) -> int:
    """Tasks that order ``rows`` rows: more as the table grows, and a few for small tables too."""
    parallel = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, -(-rows // ROWS_PER_TASK), min(rows // 1000, parallel))


def ranked(df: DataFrame, order: list[Column], rows: int, name: str = "rank") -> DataFrame:
    """``df`` with each row's place (1, 2, 3, ...) under ``order``; ``rows`` is its row count.

    Tasks sort ranges of rows.  The number of rows in all ranges before gives a
    range's first place, so no task sees more than its own range.
    """
    dealt = df.repartitionByRange(ordering_tasks(df, rows), *order).sortWithinPartitions(*order)
    dealt = checkpointed(dealt.withColumn("_at", F.monotonically_increasing_id()))  # range borders are sampled: fix them
    dealt = dealt.withColumn("_range", F.shiftright("_at", 33))
    sizes = dealt.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_at") - F.shiftleft("_range", 33) + F.col("_before") + 1
    # one row for each range, so a broadcast is always small
    return dealt.join(F.broadcast(before), "_range").withColumn(name, place.cast("long")).drop("_at", "_range", "_before")
