"""Ad-traffic reports: landing-page clicks and page views per game and channel.

An ad-log row counts for the UTC day of its parsed ``create_date``; its token
gives it a game and channel (``ad_cnf``) and the channel must be registered
for the game (``source_info``, any level).  Dimension joins follow the day
filter, so only the day's rows reach them.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.codes import BUTTON_CLICKS, LOAD, OS_BUCKETS, OS_MATCHED
from gamepulse.functions.timeparse import (
    as_date,
    date_text,
    day_lit,
    day_range,
    seconds_day,
    seconds_hour,
    iso_event_seconds,
    iso_on_days,
)
from gamepulse.operators.aggregates import count_when, pivot_counts
from gamepulse.operators.filters import filter_min_support, filter_non_blank, trim_spaces
from gamepulse.operators.joins import attribute_by_token, densify, keep_registered_channels
from gamepulse.operators.ranking import top_k, top_k_per_group
from gamepulse.sources.tables import Tables

OS_COLUMNS = [f"{name}_count" for name, _ in OS_BUCKETS]
VIEW_MEASURES = ["ip_count", "pv_count", "uv_count", *OS_COLUMNS]
CLICK_MEASURES = ["ip_count", "pv_count", "uv_count", *[c for c, _ in BUTTON_CLICKS]]

# Grouping dimension of the three threshold reports: output column and how
# it is derived from the stored value.
DIMENSIONS = {
    "address": lambda c: c,  # kept exactly as stored
    "phone_model": trim_spaces,
    "domain_name": trim_spaces,
}


def timed_rows(log: DataFrame, days: Sequence) -> DataFrame:
    """Ad-log rows whose parsed event time lies on one of ``days``.

    ``log`` is a raw ad log, or a landed one partitioned by ``event_day``
    (see ``sources.landing``), whose day partitions are then pruned.

    Adds ``event_sec`` (UTC epoch seconds) and ``event_day`` (date).
    """
    days = [as_date(d) for d in days]
    if "event_day" in log.columns:
        # A landed page-view table is partitioned by event day: prune to the days.
        log = log.where(F.col("event_day").isin([d.isoformat() for d in days])).drop("event_day")
    return (
        log.where(iso_on_days("create_date", days))
        .withColumn("event_sec", iso_event_seconds("create_date"))
        .withColumn("event_day", seconds_day("event_sec"))
    )


def attributed(t: Tables, log_name: str, days: Sequence) -> DataFrame:
    """Rows of ``days`` with their token's game and a registered channel."""
    rows = attribute_by_token(timed_rows(t.table(log_name), days), t.ad_cnf)
    return keep_registered_channels(rows, t.source_info)


def page_views(t: Tables, days: Sequence) -> DataFrame:
    """What the page-view reports count: attributed rows of ``days``, without token and time."""
    return attributed(t, "ad_log_new", days).select("event_day", "game_id", "source", *DIMENSIONS, "referer_ip", "pvi", "os")


def _views_on(t: Tables, days: Sequence, views: DataFrame | None) -> DataFrame:
    """The ``page_views`` of ``days``, taken from ``views`` if they are at hand."""
    if views is None:
        return page_views(t, days)
    return views.where(F.col("event_day").isin([as_date(d) for d in days]))


def view_measures() -> list[Column]:
    """ip, page views, visitors and views per OS bucket (exact matches)."""
    return [
        F.count_distinct("referer_ip").alias("ip_count"),
        F.count(F.lit(1)).alias("pv_count"),
        F.count_distinct("pvi").alias("uv_count"),
        *pivot_counts("os", [(f"{name}_count", vals) for name, vals in OS_BUCKETS]),
    ]


def click_measures() -> list[Column]:
    return [
        F.count_distinct("referer_ip").alias("ip_count"),
        count_when(F.col("log_type") == LOAD).alias("pv_count"),
        F.count_distinct("uuid").alias("uv_count"),
        *[count_when(F.col("log_type") == v).alias(name) for name, v in BUTTON_CLICKS],
    ]


def _channel_rows(t: Tables) -> DataFrame:
    """One spine row per ``source_info`` row, any level."""
    return t.source_info.select("game_id", "source")


def _channel_days(t: Tables, rows: DataFrame, days: Sequence, measures: list[Column], names: list[str]) -> DataFrame:
    """Measures of attributed rows per day and channel, zero-filled; rows count on their own event day."""
    agg = rows.groupBy("event_day", "game_id", "source").agg(*measures)
    return all_channel_days(t, agg, days, names)


def all_channel_days(t: Tables, agg: DataFrame, days: Sequence, names: list[str]) -> DataFrame:
    """Measures per ``event_day, game_id, source`` as report rows, idle channels included."""
    spine = _channel_rows(t).withColumn("event_day", F.explode(F.array(*[F.lit(as_date(d)) for d in days])))
    out = densify(spine, agg, ["event_day", "game_id", "source"], names)
    return out.select(date_text(F.col("event_day")).alias("day_time"), "game_id", "source", *names)


def ad_clicks_days(t: Tables, days: Sequence) -> DataFrame:
    """``ad_clicks_daily`` for each of ``days`` in one pass over the log."""
    return _channel_days(t, attributed(t, "ad_log", days), days, click_measures(), CLICK_MEASURES)


def ad_os_days(t: Tables, days: Sequence, views: DataFrame | None = None) -> DataFrame:
    """``ad_os_daily`` for each of ``days`` in one pass over the log, or over its ``page_views``."""
    return _channel_days(t, _views_on(t, days, views), days, view_measures(), VIEW_MEASURES)


def dimension_days(
    t: Tables, days: Sequence, dimension: str, min_views: int = 11, views: DataFrame | None = None
) -> DataFrame:
    """Page-view measures per day, channel and value of ``dimension`` with at least ``min_views`` views."""
    derive = DIMENSIONS[dimension]
    rows = _views_on(t, days, views).withColumn(dimension, derive(F.col(dimension)))
    # Blank keys never survive, so drop them before the shuffle.
    rows = filter_non_blank(rows, dimension)
    agg = rows.groupBy("event_day", "game_id", "source", dimension).agg(*view_measures())
    agg = filter_min_support(agg, "pv_count", min_views)
    return agg.select(date_text(F.col("event_day")).alias("day_time"), "game_id", "source", dimension, *VIEW_MEASURES)


def ad_region_days(t: Tables, days: Sequence, views: DataFrame | None = None) -> DataFrame:
    return dimension_days(t, days, "address", views=views)


def ad_device_days(t: Tables, days: Sequence, views: DataFrame | None = None) -> DataFrame:
    return dimension_days(t, days, "phone_model", views=views)


def ad_referrer_days(t: Tables, days: Sequence, views: DataFrame | None = None) -> DataFrame:
    return dimension_days(t, days, "domain_name", views=views)


def ad_clicks_daily(t: Tables, day) -> DataFrame:
    """IPs, page loads, visitors and button clicks per game and channel on a day."""
    return ad_clicks_days(t, [day])


def ad_os_daily(t: Tables, day) -> DataFrame:
    """IPs, page views, visitors and views per OS per game and channel on a day."""
    return ad_os_days(t, [day])


def ad_region_daily(t: Tables, day) -> DataFrame:
    """Page-view measures per visitor region (untrimmed), regions with >10 views."""
    return ad_region_days(t, [day])


def ad_device_daily(t: Tables, day) -> DataFrame:
    """Page-view measures per space-trimmed phone model, models with >10 views."""
    return ad_device_days(t, [day])


def ad_referrer_daily(t: Tables, day) -> DataFrame:
    """Page-view measures per space-trimmed referring domain, domains with >10 views."""
    return ad_referrer_days(t, [day])


# ------------------------------------------------------------ analyses


def ad_clicks_by_token_daily(t: Tables, day) -> DataFrame:
    """Click-report measures per configured ad token, zero for idle tokens.

    Channel registration is not checked: a campaign is judged on its own.
    """
    d = as_date(day)
    cnf = t.ad_cnf.select("token", "game_id", "source")
    rows = timed_rows(t.ad_log, [d]).join(cnf.select("token"), "token", "left_semi")
    agg = rows.groupBy("token").agg(*click_measures())
    out = densify(cnf, agg, ["token"], CLICK_MEASURES)
    return out.select(day_lit(d).alias("day_time"), "token", "game_id", "source", *CLICK_MEASURES)


def ad_hourly_traffic(t: Tables, day) -> DataFrame:
    """Views, visitors and IPs per game, channel and hour of the day."""
    rows = attributed(t, "ad_log_new", [day]).withColumn("hour", seconds_hour("event_sec"))
    agg = rows.groupBy("game_id", "source", "hour").agg(
        F.count_distinct("referer_ip").alias("ip_count"),
        F.count(F.lit(1)).alias("pv_count"),
        F.count_distinct("pvi").alias("uv_count"),
    )
    return agg.select(
        day_lit(day).alias("day_time"),
        F.col("hour").cast("int").alias("hour"),
        "game_id",
        "source",
        "ip_count",
        "pv_count",
        "uv_count",
    )


def ad_os_weekly_visitors(t: Tables, week_end) -> DataFrame:
    """Seven-day page-view measures per channel, each visitor and IP counted once."""
    e = as_date(week_end)
    rows = attributed(t, "ad_log_new", day_range(e - _dt.timedelta(days=6), e))
    agg = rows.groupBy("game_id", "source").agg(*view_measures())
    out = densify(_channel_rows(t), agg, ["game_id", "source"], VIEW_MEASURES)
    return out.select(day_lit(e).alias("week_end"), "game_id", "source", *VIEW_MEASURES)


def os_bucket(col: str = "os") -> Column:
    expr = F.lit("other")
    for name, vals in reversed(OS_BUCKETS):
        expr = F.when(F.col(col).isin(vals), F.lit(name)).otherwise(expr)
    return expr


def ad_region_os_mix(t: Tables, day) -> DataFrame:
    """Views and visitors per game, region and OS bucket; channels pooled."""
    rows = attributed(t, "ad_log_new", [day]).withColumn("os_bucket", os_bucket())
    agg = rows.groupBy("game_id", "address", "os_bucket").agg(
        F.count(F.lit(1)).alias("pv_count"), F.count_distinct("pvi").alias("uv_count")
    )
    return agg.select(day_lit(day).alias("day_time"), "game_id", "address", "os_bucket", "pv_count", "uv_count")


def ad_top_referrers(t: Tables, day, k: int = 10) -> DataFrame:
    """The k referring domains with most views per game on a day."""
    rows = (
        attributed(t, "ad_log_new", [day])
        .withColumn("domain", trim_spaces("domain_name"))
        .where(F.col("domain").isNotNull() & (F.col("domain") != ""))
    )
    agg = rows.groupBy("game_id", "domain").agg(
        F.count(F.lit(1)).alias("pv_count"), F.count_distinct("pvi").alias("uv_count")
    )
    ranked = top_k_per_group(
        agg, ["game_id"], [F.col("pv_count").desc(), F.col("domain").asc()], k, bucket_by=["domain"]
    )
    return ranked.select(
        day_lit(day).alias("day_time"), "game_id", F.col("rank").cast("int"), "domain", "pv_count", "uv_count"
    )


def ad_top_ips(t: Tables, day, k: int = 20) -> DataFrame:
    """The k source IPs with most page views on a day, attributed or not."""
    d = as_date(day)
    rows = timed_rows(t.ad_log_new, [d]).where(F.col("referer_ip").isNotNull())
    agg = rows.groupBy("referer_ip").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("pvi").alias("visitors"),
        F.count_distinct("token").alias("tokens"),
    )
    best = top_k(agg, [F.col("views").desc(), F.col("referer_ip").asc()], k)
    return best.select(
        day_lit(d).alias("day_time"), F.col("rank").cast("int"), "referer_ip", "views", "visitors", "tokens"
    )


def ad_visitor_return_days(t: Tables, first, last) -> DataFrame:
    """Histogram of distinct days seen per visitor, per game and channel."""
    rows = attributed(t, "ad_log_new", day_range(first, last)).where(F.col("pvi").isNotNull())
    per_visitor = rows.groupBy("game_id", "source", "pvi").agg(
        F.count_distinct("event_day").cast("int").alias("days_seen")
    )
    return per_visitor.groupBy("game_id", "source", "days_seen").agg(
        F.count(F.lit(1)).alias("visitors")
    )


def ad_tokens_without_traffic(t: Tables, first, last) -> DataFrame:
    """Configured tokens with no ad_log or ad_log_new row in days first..last."""
    cnf = t.ad_cnf.select("token", "game_id", "source")
    seen = None
    for name in ("ad_log", "ad_log_new"):
        rows = timed_rows(t.table(name).select("token", "create_date"), day_range(first, last))
        toks = rows.select("token").join(cnf.select("token"), "token", "left_semi")
        seen = toks if seen is None else seen.unionByName(toks)
    return cnf.join(seen.distinct(), "token", "left_anti")


def ad_uv_approx(t: Tables, day, lg_config_k: int = 14) -> DataFrame:
    """Per-channel views with HyperLogLog estimates of visitors and IPs.

    One aggregation with mergeable sketches (``hll_sketch_agg``), no
    per-column distinct expansion: cheap enough for the full page-view log.
    The sketches count small sets exactly and large ones within about 1%
    (2^14 buckets); daily sketches can be merged with ``hll_union_agg``.
    """
    rows = attributed(t, "ad_log_new", [day])
    agg = rows.groupBy("game_id", "source").agg(
        F.count(F.lit(1)).alias("pv_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("pvi", lg_config_k)).cast("double").alias("uv_estimate"),
        F.hll_sketch_estimate(F.hll_sketch_agg("referer_ip", lg_config_k)).cast("double").alias("ip_estimate"),
    )
    out = densify(_channel_rows(t), agg, ["game_id", "source"], ["pv_count", "uv_estimate", "ip_estimate"])
    return out.select(day_lit(day).alias("day_time"), "game_id", "source", "pv_count", "uv_estimate", "ip_estimate")


def os_unmatched(col: str = "os") -> Column:
    return F.col(col).isNull() | ~F.col(col).isin(OS_MATCHED)




def ad_click_through_daily(t: Tables, day) -> DataFrame:
    """Landing-page click-through per game and channel on a day.

    ``loads`` and ``clicks`` (any of the three buttons) count rows;
    ``loaders`` and ``clickers`` count distinct visitors (``uuid``) with at
    least one load or click.  Rates are NULL when their divisor is 0.
    Rows are first reduced per visitor, so the distinct counts need no
    per-column expansion and a hot visitor collapses map-side.
    """
    clicks = [v for _, v in BUTTON_CLICKS]
    rows = attributed(t, "ad_log", [day])
    per_visitor = rows.groupBy("game_id", "source", "uuid").agg(
        count_when(F.col("log_type") == LOAD).alias("loads"),
        count_when(F.col("log_type").isin(clicks)).alias("clicks"),
    )
    known = F.col("uuid").isNotNull()
    agg = per_visitor.groupBy("game_id", "source").agg(
        F.sum("loads").cast("bigint").alias("loads"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        count_when(known & (F.col("loads") > 0)).alias("loaders"),
        count_when(known & (F.col("clicks") > 0)).alias("clickers"),
    )
    measures = ["loads", "clicks", "loaders", "clickers"]
    out = densify(_channel_rows(t), agg, ["game_id", "source"], measures)
    def rate(a: str, b: str) -> Column:
        return F.when(F.col(b) > 0, F.col(a) / F.col(b)).cast("double")

    return out.select(
        day_lit(day).alias("day_time"),
        "game_id",
        "source",
        *measures,
        rate("clicks", "loads").alias("click_through"),
        rate("clickers", "loaders").alias("visitor_click_rate"),
    )
