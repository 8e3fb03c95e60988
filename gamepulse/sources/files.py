"""Reading landing folders while writers are still at work.

Writers upload a file under a name ending in ``tmp`` and rename it when it
is complete.  ``read_finished_files`` skips exactly the files whose name ends
in lower-case ``tmp`` (with or without a dot: ``x.parquet.tmp``, ``ytmp``);
``x.TMP`` is read, and directory names are never tested.  The test is a
file-name glob pushed into Spark's file listing, so skipped files are never
opened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# File names that do not end in "tmp": the last character is not "p", or it
# is "p" after something other than "m", or "mp" after something other than
# "t", or the whole name is "p" or "mp".
FINISHED_FILES_GLOB = "{*[!p],*[!m]p,*[!t]mp,p,mp}"


def read_finished_files(
    spark: SparkSession, folder: str, schema: StructType, fmt: str = "parquet"
) -> DataFrame:
    """All finished files under ``folder`` (recursively), read with ``schema``."""
    return (
        spark.read.format(fmt)
        .schema(schema)
        .option("pathGlobFilter", FINISHED_FILES_GLOB)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
