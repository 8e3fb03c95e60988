"""Keyed serving tables on a file system.

Rows of a ``KeyedTable`` lie in parts: one for each day and bucket of keys.
Publishing merges new rows into the stored rows of the parts they touch
(``merge_by_key``), writes those parts to new files and then switches the
folder's manifest over in one step, so:

- other days, and other buckets of the same day, are neither read nor written;
- keys stored earlier but absent from the new rows survive;
- readers see all of a publish or nothing of it, even if it covers many days
  and several tables (``publish_together``); a read that has begun keeps its
  files, because files are never changed;
- publishing the same rows again changes nothing, so a stopped run is simply
  run again.

Replaced files stay until someone deletes them; ``superseded_parts`` lists them.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gamepulse.session import checkpointed
from gamepulse.sinks.manifest import Manifest
from gamepulse.sinks.merge import DuplicateKeyError, duplicate_keys, merge_by_key, split_duplicate_keys


class PublishConflictError(RuntimeError):
    """Another publish changed the same parts while this one was computed; run it again."""


@dataclass(frozen=True)
class StagedRows:
    """Written parts of a table that no reader sees yet."""

    table: str
    replaced: Mapping[str, str | None]  #: the files that each part was merged from
    parts: Mapping[str, str | None]  #: its new files; a part without any is removed
    repeated: DataFrame | None = None  #: rows set aside for repeating a key


def commit(spark: SparkSession, base: str, staged: Sequence[StagedRows], files_read: Mapping[str, str] | None = None) -> None:
    """Show readers all of ``staged`` at once, and note which input files it covers."""

    def switch(contents: dict) -> None:
        for s in staged:
            parts = contents["tables"].setdefault(s.table, {})
            if any(parts.get(part) != files for part, files in s.replaced.items()):
                raise PublishConflictError(f"{s.table} was published by another run at the same time")
            parts.update(s.parts)
            for removed in [part for part, files in s.parts.items() if files is None]:
                del parts[removed]
        contents["files_read"].update(files_read or {})

    Manifest(spark, base).change(switch)


def superseded_parts(spark: SparkSession, base: str) -> list[str]:
    """Folders of earlier versions that the current one no longer uses."""
    manifest = Manifest(spark, base)

    def folders(version: int | None) -> set[str]:
        return {f for parts in manifest.read(version)["tables"].values() for f in parts.values()}

    return sorted({f for version in manifest.versions() for f in folders(version)} - folders(None))


class KeyedTable:
    """A keyed serving table stored under ``path``; its parent folder holds the manifest.

    ``buckets`` splits each day by a hash of the key: more of them make small
    corrections cheaper and large days more parallel.  It may change at any
    time for days not published yet; stored days keep theirs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType,
        *,
        day_col: str = "day_time",
        buckets: int = 4,
    ):
        if day_col not in keys:
            raise ValueError(f"the day column {day_col!r} must be part of the key")
        self.spark = spark
        self.base, self.name = path.rstrip("/").rsplit("/", 1)
        self.keys = list(keys)
        self.schema = schema
        self.day_col = day_col
        self.buckets = buckets

    def parts(self) -> dict[str, str]:
        """The current files of each part, named by day and bucket."""
        return Manifest(self.spark, self.base).read()["tables"].get(self.name, {})

    def _rows(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.base}/{f}" for f in sorted(folders)])

    def read(self, days: Sequence[str] | None = None) -> DataFrame:
        """The stored rows, all or those of ``days`` (none before the first publish)."""
        parts = self.parts()
        return self._rows([f for part, f in parts.items() if days is None or part.split("/")[0] in days])

    def stage(
        self,
        rows: DataFrame,
        update_cols: Sequence[str] | None = None,
        *,
        on_duplicate: str = "raise",
        materialized: bool = False,
    ) -> StagedRows:
        """Merge ``rows`` by key into the parts they touch and write those parts, still unseen.

        ``on_duplicate="raise"`` refuses rows that repeat a key before writing
        anything.  ``"set_aside"`` leaves all rows of a repeated key out and
        returns them (with ``copies``) instead of letting one of them win.
        ``materialized=True`` says that ``rows`` is already checkpointed.
        """
        if on_duplicate not in ("raise", "set_aside"):
            raise ValueError(f"unknown on_duplicate {on_duplicate!r}")
        rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        if not materialized:
            rows = checkpointed(rows)
        day = F.coalesce(F.col(self.day_col).cast("string"), F.lit("none"))
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets))
        part = F.concat(day, F.lit("/"), bucket.cast("string"))
        # One small job: the largest key multiplicity and the parts touched.
        keys = rows.groupBy(*self.keys).agg(F.count(F.lit(1)).alias("copies"))
        check = keys.agg(F.max("copies").alias("most"), F.collect_set(part).alias("parts")).first()
        repeated = None
        if (check["most"] or 0) > 1:
            if on_duplicate == "raise":
                sample = [tuple(r) for r in duplicate_keys(rows, self.keys).limit(5).collect()]
                raise DuplicateKeyError(f"rows repeat keys {self.keys} of {self.name}: {sample}")
            rows, repeated = split_duplicate_keys(rows, self.keys)
        stored = self.parts()
        touched = {p: stored.get(p) for p in check["parts"]}
        if not touched:
            return StagedRows(self.name, {}, {}, repeated)
        before = [f for f in touched.values() if f]
        merged = merge_by_key(self._rows(before), rows, self.keys, update_cols) if before else rows
        written = f"{self.name}/{uuid.uuid4().hex}"
        merged = merged.withColumns({"_day": day, "_bucket": bucket})
        merged.hint("rebalance", "_day", "_bucket").write.partitionBy("_day", "_bucket").parquet(f"{self.base}/{written}")
        folders = {p: "{}/_day={}/_bucket={}".format(written, *p.split("/")) for p in touched}
        if repeated is not None:  # a part may have had nothing but repeated keys
            kept = {r[0] for r in rows.select(part).distinct().collect()}
            folders = {p: f for p, f in folders.items() if p in kept or touched[p]}
        return StagedRows(self.name, touched, folders, repeated)

    def publish(
        self,
        rows: DataFrame,
        update_cols: Sequence[str] | None = None,
        *,
        on_duplicate: str = "raise",
        materialized: bool = False,
    ) -> DataFrame | None:
        """Upsert ``rows`` by key; returns the rows set aside for repeating a key, if any (see ``stage``)."""
        staged = self.stage(rows, update_cols, on_duplicate=on_duplicate, materialized=materialized)
        if staged.parts:
            commit(self.spark, self.base, [staged])
        return staged.repeated
