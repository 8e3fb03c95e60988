"""Allow and block rules for URLs.

Every URL is expanded into the host suffixes and path prefixes that a rule
could name.  The expressions meet the rules in an equi-join on a short hash
prefix; the full digest then confirms each match, and the longest rule decides.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Hexadecimal digits of the digest that the join compares.
PREFIX_DIGITS = 8


class Rule(NamedTuple):
    verdict: str  #: ``allow`` or ``block``
    host: str  #: this host and all its subdomains
    path: str  #: paths that start with this text


def host_of(url: Column) -> Column:
    """Host in ASCII lower case; empty for null and for text without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Path as written, up to ``?`` or ``#``; empty for null and for text without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the deciding ``rule`` (null if none fits) and its ``verdict``.

    The rule whose host and path are longest together decides; among equally
    long ones the longer host, then ``block``.  URLs without a fitting rule get
    ``default``.  Repeated pages each keep their row; input columns with the
    names of result columns are replaced.
    """
    judged = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))}).drop("rule", "verdict")
    if not rules:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    spark = pages.sparkSession
    known = spark.createDataFrame([Rule(*r) for r in rules], "verdict string, rule_host string, rule_path string")
    known = known.select(
        "verdict",
        F.concat("rule_host", "rule_path").alias("rule"),
        F.length("rule_host").alias("host_length"),
        F.sha2(F.concat_ws("\n", "rule_host", "rule_path"), 256).alias("rule_digest"),
    ).withColumn("prefix", F.substring("rule_digest", 1, PREFIX_DIGITS))

    labels = max(r.host.count(".") for r in map(lambda r: Rule(*r), rules)) + 1
    lengths = F.array(*(F.lit(n) for n in sorted({len(Rule(*r).path) for r in rules})))
    parts = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))),
        lambda n: F.array_join(F.slice(parts, -n, n), "."),
    )
    prefixes = F.transform(F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    # equal URLs are judged once, which also spreads a crowded host
    sites = judged.filter(F.col("host") != "").select("host", "path").distinct()
    expressions = (
        sites.withColumn("suffix", F.explode(suffixes))
        .withColumn("path_prefix", F.explode(prefixes))
        .withColumn("digest", F.sha2(F.concat_ws("\n", "suffix", "path_prefix"), 256))
    )
    decided = (
        expressions.select("host", "path", "digest", F.substring("digest", 1, PREFIX_DIGITS).alias("prefix"))
        .join(known, "prefix")
        .filter(F.col("digest") == F.col("rule_digest"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("length"), "host_length", F.col("verdict"), F.col("rule"))).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    return judged.join(decided, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))
