"""Plain-text export of rows as ``[v1,v2,...]`` lines.

Values are written as stored (no quoting or escaping), NULL as ``null``.
Exports append to the folder; earlier files are never replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType


def bracket_line(df: DataFrame) -> Column:
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in df.columns]
    return F.concat(F.lit("["), F.concat_ws(",", *fields), F.lit("]"))


def export_rows_text(df: DataFrame, folder: str) -> None:
    """Append one line per row of ``df`` to the text folder."""
    df.select(bracket_line(df).alias("value")).write.mode("append").text(folder)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    schema = StructType([StructField("value", StringType(), True)])
    return spark.read.schema(schema).text(folder).withColumnRenamed("value", "line")
