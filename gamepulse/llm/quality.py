"""Quality rules with a bitmask ledger.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule; policies and ablations are then bit operations on
stored rows and never read the text again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words.
GAP = r"[\x20\x09-\x0D]+"

#: Words of a window whose repetition within a text counts.
WINDOW = 8

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
    "n_capitals",
    "n_exclamations",
)


@dataclass(frozen=True)
class Policy:
    """A named, versioned choice of rules; a document passes if it fails none of them."""

    name: str
    version: int
    rules: tuple[str, ...]


def _share(measure: str, percent: int, of: str = "n_words") -> Column:
    return 100 * F.col(measure) > percent * F.col(of)


def rules() -> dict[str, Column]:
    """Rule name to failure condition on the measurements.

    A rule's place is its bit in stored ledgers: append new rules, never reorder.
    """
    return {
        "too_short": F.col("n_words") < 20,
        "repeated_passages": _share("n_repeat_words", 30),
        "symbols": _share("n_symbols", 10),
        "exclamations": _share("n_exclamations", 10),
        "capitals": _share("n_capitals", 40, "word_chars"),
        "stutter": _share("n_stutters", 30),
    }


BASE = Policy("base", 1, ("too_short", "repeated_passages"))
STANDARD = Policy("standard", 1, (*BASE.rules, "symbols", "exclamations", "capitals", "stutter"))


def _characters(text: Column, others: str) -> Column:
    return F.length(F.regexp_replace(text, others, "")).cast("long")


def measure(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and the measurements of every whole text.

    Null counts as empty, and an empty text measures 0 throughout.  Repeated
    rows are measured each; kept columns named like a measurement are replaced.
    """
    kept = [F.col(c) for c in keep if c not in MEASURES]
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    read = docs.select(
        *kept,
        F.array_remove(F.split(body, GAP), "").alias("_words"),
        F.transform(lines, lambda line: F.xxhash64(line)).alias("_lines"),
        _characters(body, GAP).alias("word_chars"),
        _characters(body, r"[^#*$%&|<>]+").alias("n_symbols"),
        _characters(body, r"\P{Lu}+").alias("n_capitals"),
        _characters(body, r"[^!]+").alias("n_exclamations"),
    )
    n = F.size("_words")
    windows = F.when(
        n >= WINDOW,
        F.transform(F.sequence(F.lit(1), n - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("_words", i, WINDOW))),
    ).otherwise(F.array().cast("array<bigint>"))
    stutters = F.filter("_words", lambda word, i: (i > 0) & (word == F.get("_words", i - 1)))
    hashed = read.select(
        *[c for c in read.columns if c not in ("_words", "_lines")],
        n.cast("long").alias("n_words"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size(stutters).cast("long").alias("n_stutters"),
        windows.alias("_windows"),
    )
    # only texts that repeat a window pay for sorting their windows
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ranked = hashed.withColumn(
        "_ranked",
        F.when(repeats, F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))),
    ).drop("_windows")
    twice = F.filter(
        "_ranked",
        lambda w, j: (w["h"] == F.get("_ranked", j + 1)["h"]) | ((j > 0) & (w["h"] == F.get("_ranked", j - 1)["h"])),
    )
    placed = ranked.withColumn("_at", F.array_sort(F.transform(twice, lambda w: w["i"]))).drop("_ranked")
    covered = F.aggregate(
        F.transform("_at", lambda at, j: F.least(F.lit(WINDOW), F.coalesce(F.get("_at", j + 1) - at, F.lit(WINDOW)))),
        F.lit(0).cast("long"),
        lambda total, more: total + more,
    )
    measured = placed.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))
    # a generated row keeps later filters from being moved into these expressions and repeating them
    return measured.select(*kept, F.inline(F.array(F.struct(*MEASURES))))


def ledger(measured: DataFrame) -> DataFrame:
    """``measured`` with ``failures``: bit ``i`` is set if rule ``i`` of ``rules()`` fails."""
    bits = [F.when(fails, F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, fails in enumerate(rules().values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures)


def mask(policy: Policy) -> int:
    """The bits of a policy's rules; an unknown rule is an error."""
    order = list(rules())
    return sum(1 << order.index(rule) for rule in policy.rules)


def passes(policy: Policy) -> Column:
    """Whether a ledger row passes the policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy))) == 0


def ablation(entries: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of the policy: documents that fail it, and that fail no other rule of it.

    ``n_only`` documents would come back if the rule were dropped.  Rows are
    first counted per failure pattern, so the work does not grow with the rules.
    """
    patterns = entries.groupBy(F.col("failures").bitwiseAND(F.lit(mask(policy))).alias("failed")).count()
    order = list(rules())
    bits = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << order.index(r)).cast("long").alias("bit")) for r in policy.rules))
    return (
        patterns.select("failed", "count", F.explode(bits).alias("r"))
        .groupBy(F.lit(policy.name).alias("policy"), F.lit(policy.version).alias("version"), F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only"),
        )
    )
