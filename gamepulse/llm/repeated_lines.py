"""Runs of lines that repeat earlier text.

Each document is a sequence of runs, by default single lines.  In every window
of a few runs the smallest hash is selected, so two documents that share a
window select the same run of it (S. Schleimer et al., "Winnowing", 2003).
Every selected run is joined with the first place where it was selected, and
the match grows both ways over its neighbours.  Runs that no match covers, such
as single repeated lines, are then settled one by one.  Of every run the first
copy stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.session import checkpointed

#: Characters that a run must have to count as repeated: any line that is not blank, so short licence lines go too.
MIN_CHARS = 1

#: Runs in a window; one of them is selected, and a match grows by up to as many in either direction.
WINDOW = 8

#: A run that more than one in this many equals is looked up everywhere; there are fewer such runs.
COMMON = 1_000


def _runs(lengths: Column, hashes: Column, min_chars: int) -> Column:
    """The shortest runs from each line on, and up to each line, that have ``min_chars`` characters.

    Together they let a match grow over short lines on either side.
    """
    zero = F.struct(F.lit(0).alias("chars"), F.lit(0).alias("lines"))

    def size(run: Column) -> Column:
        grown = F.aggregate(
            run,
            zero,
            lambda a, n: F.when(a["chars"] >= min_chars, a).otherwise(
                F.struct((a["chars"] + n).alias("chars"), (a["lines"] + 1).alias("lines"))
            ),
        )
        return F.when(grown["chars"] >= min_chars, grown["lines"])

    def ahead(n: Column, i: Column) -> Column:
        lines = F.when(n >= min_chars, F.lit(1)).otherwise(size(F.slice(lengths, i + 1, min_chars)))
        return F.struct(i.alias("at"), lines.alias("lines"))

    def behind(n: Column, i: Column) -> Column:
        before = F.reverse(F.slice(lengths, F.greatest(i + 2 - min_chars, F.lit(1)), F.least(i + 1, F.lit(min_chars))))
        lines = F.when(n >= min_chars, F.lit(1)).otherwise(size(before))
        return F.struct((i + 1 - lines).alias("at"), lines.alias("lines"))

    if min_chars == 1:
        return F.transform(hashes, lambda h, i: F.struct(i.alias("at"), F.lit(1).alias("lines"), h.alias("content")))
    runs = F.array_sort(F.array_union(F.transform(lengths, ahead), F.transform(lengths, behind)))

    def content(r: Column) -> Column:
        lines = F.slice(hashes, r["at"] + 1, r["lines"])
        return F.struct(F.xxhash64(lines).alias("a"), F.xxhash64(F.lit(1), lines).alias("b"))

    return F.transform(
        F.filter(runs, lambda r: r["lines"].isNotNull()),
        lambda r: F.struct(
            r["at"].alias("at"),
            r["lines"].alias("lines"),
            content(r).alias("content"),
        ),
    )


def _selected(contents: Column) -> Column:
    """The position of the smallest content in every window, each once."""

    def smallest(i: Column) -> Column:
        window = F.slice(contents, i + 1, WINDOW)
        return i + F.array_position(window, F.array_min(window)).cast("int") - 1

    return F.array_distinct(F.transform(F.sequence(F.lit(0), F.greatest(F.size(contents) - WINDOW, F.lit(0))), smallest))


def _agreeing(a: Column, b: Column) -> Column:
    """How many elements two arrays have in common from the start on."""
    differ = F.array_position(F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False))), False)
    return F.when(differ == 0, F.size(a)).otherwise(differ - 1).cast("int")


def _with_facts(runs: DataFrame, facts: DataFrame, total: int) -> DataFrame:
    """``runs`` whose ``content`` has ``facts``, with its ``fact``; ``n`` says how many runs have it.

    The few very common contents are broadcast, and their rows are dealt at
    random instead of meeting in one task.
    """
    common = F.col("n") * COMMON > total
    few = F.broadcast(facts.filter(common).select("content", F.col("fact").alias("everywhere")))  # fewer than COMMON rows
    rest = facts.filter(~common).select(F.col("content").alias("meets"), "fact")
    anywhere = F.struct(F.xxhash64("key", "at").alias("a"), F.lit(0).cast("long").alias("b"))
    meets = F.when(F.col("everywhere").isNull(), F.col("content")).otherwise(anywhere)
    met = runs.join(few, "content", "left").withColumn("meets", meets).join(rest, "meets", "left")
    return met.withColumn("fact", F.coalesce("everywhere", "fact")).drop("everywhere", "meets").filter("fact is not null")


def _later_copies(runs: DataFrame, total: int, *context: str) -> DataFrame:
    """``runs`` (``content, key, at``) that have an earlier copy, with the ``first`` one and its ``context``."""
    several = runs.groupBy("content").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    several = checkpointed(several.withColumn("fact", F.col("n")))
    repeated = _with_facts(runs, several, total).withColumnRenamed("fact", "n")
    first = repeated.groupBy("content").agg(F.min(F.struct("key", "at", *context)).alias("fact"), F.first("n").alias("n"))
    met = _with_facts(repeated.drop("n"), checkpointed(first), total).withColumnRenamed("fact", "first")
    return met.filter(F.struct("key", "at") > F.struct("first.key", "first.at"))


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with later copies of repeated line runs cut out of ``text``.

    A run counts from ``min_chars`` characters on and repeats if the same lines
    stand earlier in the same document or in one with a smaller ``key``.  Of
    every line the first copy stays.  Adds ``n_lines`` and ``n_removed`` (in
    place of input columns of these names); blank lines count as lines but are
    never removed.  Null texts stay null with 0 lines.  Rows without a key are
    neither changed nor compared; rows that repeat a key are one document.
    """
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    full = F.filter(F.transform(lines, lambda x, i: F.struct(x.alias("x"), i.alias("i"))), lambda s: F.trim(s["x"]) != "")
    sequence = docs.filter(F.col(key).isNotNull()).select(F.col(key).alias("key"), full.alias("full")).filter(F.size("full") > 0)
    sequence = sequence.select(
        "key",
        F.transform("full", lambda s: s["i"]).alias("places"),
        F.transform("full", lambda s: F.length(s["x"])).alias("lengths"),
        F.transform("full", lambda s: F.struct(F.xxhash64(s["x"]).alias("a"), F.xxhash64(F.lit(1), s["x"]).alias("b"))).alias("hashes"),
    )
    runs = _runs(F.col("lengths"), F.col("hashes"), min_chars)
    sequence = checkpointed(sequence.select("key", "places", runs.alias("runs")).filter(F.size("runs") > 0))
    total = sequence.agg(F.coalesce(F.sum(F.size("runs")), F.lit(0))).first()[0]

    contents, at = F.col("contents"), F.col("at")
    picked = sequence.select("key", "runs", F.transform("runs", lambda r: r["content"]["a"]).alias("contents"))
    picked = picked.select("key", "runs", "contents", F.explode(_selected(contents)).alias("at")).select(
        "key",
        "at",
        F.get("runs", at)["content"].alias("content"),
        F.reverse(F.slice(contents, F.greatest(at + 1 - WINDOW, F.lit(1)), F.least(at, F.lit(WINDOW)))).alias("before"),
        F.slice(contents, at + 2, WINDOW).alias("after"),
    )
    matches = _later_copies(picked, total, "before", "after")
    grown = F.sequence(at - _agreeing(F.col("before"), F.col("first.before")), at + _agreeing(F.col("after"), F.col("first.after")))
    matched = matches.groupBy("key").agg(F.array_distinct(F.flatten(F.collect_list(grown))).alias("matched"))
    matched = checkpointed(sequence.join(matched, "key", "left").withColumn("matched", F.coalesce("matched", F.array().cast("array<int>"))))

    # the first copy of a run is never matched, so what is left tells which of the other runs repeat
    left = F.array_except(F.sequence(F.lit(0), F.size("runs") - 1), "matched")
    single = matched.select("key", "runs", F.explode(left).alias("at")).select("key", "at", F.get("runs", at)["content"].alias("content"))
    single = _later_copies(single, total).groupBy("key").agg(F.collect_list("at").alias("single"))
    gone = F.concat("matched", F.coalesce("single", F.array().cast("array<int>")))

    def lines_of(i: Column) -> Column:
        run = F.get("runs", i)
        return F.slice("places", run["at"] + 1, run["lines"])

    cuts = matched.join(single, "key", "left").withColumn("gone", gone).filter(F.size("gone") > 0)
    cuts = cuts.select("key", F.flatten(F.transform("gone", lines_of)).alias("lines"))
    cuts = cuts.groupBy("key").agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("_cut"))

    joined = docs.drop("n_lines", "n_removed").join(cuts.withColumnRenamed("key", "_key"), F.col(key) == F.col("_key"), "left")
    stays = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_cut"))
    kept = F.array_join(F.transform(stays, lambda i: F.get(lines, i)), "\n")
    return joined.withColumns(
        {
            "n_lines": F.when(F.col(text).isNull(), 0).otherwise(F.size(lines)).cast("long"),
            "n_removed": F.when(F.col("_cut").isNull(), 0).otherwise(F.size("_cut")).cast("long"),
            text: F.when(F.col("_cut").isNull(), F.col(text)).otherwise(kept),
        }
    ).drop("_cut", "_key")
