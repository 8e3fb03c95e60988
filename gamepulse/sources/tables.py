"""Input tables with declared schemas.

``Tables`` resolves a table name to a DataFrame.  Tables live either as
``<root>/<name>.parquet`` (a file or a directory of files, optionally
partitioned by ``dt``) or, when ``root`` is ``None``, in the session catalog
(optionally under a database, one per game).  Every use reads the table
afresh, and Spark chooses each join's strategy by the sizes it finds, so no
job runs before a report's own plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse import schemas
from gamepulse.functions.timeparse import filing_keys
from gamepulse.sources.files import FINISHED_FILES_GLOB


class Tables:
    """Named input tables of one data set."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        *,
        database: str | None = None,
        overrides: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/") if root else root
        self.database = database
        self.overrides = dict(overrides or {})

    def with_overrides(self, **frames: DataFrame) -> "Tables":
        """A copy whose named tables are replaced by the given frames."""
        return Tables(self.spark, self.root, database=self.database, overrides={**self.overrides, **frames})

    def path(self, name: str) -> str:
        if not self.root:
            raise ValueError("these tables come from the catalog, not a path")
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        schema = schemas.TABLES[name]
        if self.root is None:
            qualified = f"{self.database}.{name}" if self.database else name
            df = self.spark.table(qualified)
            return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        return self.spark.read.schema(schema).option("pathGlobFilter", FINISHED_FILES_GLOB).parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self.table(name)
        raise AttributeError(name)


def scan_day_partitions(df: DataFrame, day, late_days: int = 1, col: str = "dt") -> DataFrame:
    """Rows filed under day D up to D+late_days (``dt`` in ``yyyyMMdd``).

    The filter compares the bare partition column with literals, so a table
    partitioned by ``dt`` is pruned to those directories.
    """
    return df.where(F.col(col).isin(filing_keys(day, late_days)))


def filed_within(event_day: Column, dt_col: str = "dt", late_days: int = 1) -> Column:
    """True when a row's filing day is its event day or at most ``late_days`` later."""
    lag = F.datediff(F.try_to_date(F.col(dt_col), "yyyyMMdd"), event_day)
    return (lag >= 0) & (lag <= late_days)
