"""Shared plumbing of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gamepulse.sources.files import FINISHED_FILES_GLOB


def file_stream(
    spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet file stream over ``source`` (a folder or a glob of files)."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", FINISHED_FILES_GLOB)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run(query_builder, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Start a ``DataStreamWriter`` with a checkpoint; with ``once``, process
    everything available and stop."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if once:
        q.awaitTermination()
    return q
