"""Page views counted once and added up later.

A day that is refreshed every hour, or with every micro-batch, needs its
distinct visitors and IPs again each time.  Instead of reading the day's log
again, each refresh counts only its new rows, by token and value, and stores the
counts as one more run of the day.  A report adds up the runs.

A new run takes in the runs before it that are at most twice its size.  So a day
has few runs (their sizes at least double), and a view is written again only a
few times however many refreshes follow.

Counts are kept by token, without game or channel: a token that is registered
or moved later counts where it belongs at the time of the report.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gamepulse.functions.codes import OS_BUCKETS
from gamepulse.functions.timeparse import iso_event_seconds, seconds_day
from gamepulse.operators.aggregates import bucket_condition, count_when, sum_when
from gamepulse.operators.joins import attribute_by_token, keep_registered_channels
from gamepulse.session import checkpointed
from gamepulse.sinks.manifest import Manifest
from gamepulse.sinks.serving import StagedRows

FIELDS = ["referer_ip", "pvi", "os"]
KEY = ["event_day", "token", "field", "value"]
RUN = StructType().add("event_day", "date").add("token", "string").add("field", "string").add("value", "string").add("views", "long")


def count_values(views: DataFrame) -> DataFrame:
    """Views per day, token and value of each of ``FIELDS``, a missing value included."""
    rows = views.withColumn("event_day", seconds_day(iso_event_seconds("create_date")))
    rows = rows.where(F.col("event_day").isNotNull() & F.col("token").isNotNull())
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in FIELDS]))
    rows = rows.select("event_day", "token", values.alias("v")).select("event_day", "token", "v.field", "v.value")
    return rows.groupBy(*KEY).agg(F.count(F.lit(1)).alias("views"))


def channel_views(counts: DataFrame, ad_cnf: DataFrame, source_info: DataFrame) -> DataFrame:
    """Page-view measures per ``event_day, game_id, source`` from the rows of any runs.

    Values are united first, so the visitors of a busy channel are spread over all tasks.
    """
    channel = ["event_day", "game_id", "source"]
    known = keep_registered_channels(attribute_by_token(counts, ad_cnf), source_info)
    values = known.groupBy(*channel, "field", "value").agg(F.sum("views").alias("views"))
    field, given = F.col("field"), F.col("value").isNotNull()
    return values.groupBy(*channel).agg(
        count_when((field == "referer_ip") & given).alias("ip_count"),
        sum_when(field == "os", F.col("views")).alias("pv_count"),
        count_when((field == "pvi") & given).alias("uv_count"),
        *[sum_when((field == "os") & bucket_condition("value", v), F.col("views")).alias(f"{n}_count") for n, v in OS_BUCKETS],
    )


class ViewRuns:
    """The stored runs of each day, listed in the manifest of the serving folder ``base``."""

    name = "page_view_runs"

    def __init__(self, spark: SparkSession, base: str):
        self._spark, self._base = spark, base.rstrip("/")

    def parts(self) -> dict[str, str]:
        """Folders of the current runs, named ``day/number/views counted, at most``."""
        return Manifest(self._spark, self._base).read()["tables"].get(self.name, {})

    def _rows(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return self._spark.createDataFrame([], RUN)
        return self._spark.read.schema(RUN).parquet(*[f"{self._base}/{f}" for f in sorted(folders)])

    def stage(self, counts: DataFrame, anew: Sequence[_dt.date] = ()) -> tuple[StagedRows, DataFrame]:
        """Store ``counts`` (see ``count_values``) as a run of each of their days, still unseen.

        The runs of the days ``anew`` are dropped instead of added to.  Returns
        what to ``commit``, and all rows of the touched days as they will be then.
        """
        counts, stored = checkpointed(counts), self.parts()
        sizes = {str(r.event_day): r["count"] for r in counts.groupBy("event_day").count().collect()}  # a row for each day
        dropped = {p for p in stored if p.split("/")[0] in map(str, anew)}
        absorbed, added = set(), {}
        for day, size in sizes.items():
            runs = sorted(p for p in stored if p.startswith(f"{day}/"))
            number = int(runs[-1].split("/")[1]) + 1 if runs else 0
            for run in reversed([r for r in runs if r not in dropped]):
                if int(run.split("/")[2]) > 2 * size:
                    break
                size += int(run.split("/")[2])
                absorbed.add(run)
            added[f"{day}/{number:06d}/{size}"] = day
        written = f"{self.name}/{uuid.uuid4().hex}"
        if added:
            merged = counts
            if absorbed:  # the new counts alone have each value once
                merged = counts.unionByName(self._rows([stored[p] for p in absorbed])).groupBy(*KEY).agg(F.sum("views").alias("views"))
            merged = merged.hint("rebalance", "event_day").withColumn("_day", F.col("event_day").cast("string"))
            merged.write.partitionBy("_day").parquet(f"{self._base}/{written}")
        gone = absorbed | dropped
        parts = {p: None for p in gone} | {p: f"{written}/_day={day}" for p, day in added.items()}
        kept = [f for p, f in stored.items() if p not in gone and p.split("/")[0] in sizes]
        rows = self._rows(kept + [f for f in parts.values() if f])
        return StagedRows(self.name, {p: stored.get(p) for p in parts}, parts), rows

    def read(self, day: _dt.date) -> DataFrame:
        """The stored rows of a day."""
        return self._rows([f for p, f in self.parts().items() if p.startswith(f"{day}/")])
