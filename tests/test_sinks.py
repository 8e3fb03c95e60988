"""Keyed merge, serving tables, tolerant publishing, text export and file filters."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gamepulse.sinks.jdbc import merge_statement, upsert_batched
from gamepulse.sinks.merge import DuplicateKeyError, merge_by_key
from gamepulse.sinks.serving import KeyedTable, PublishConflictError, commit, superseded_parts
from gamepulse.sinks.text import export_rows_text, read_lines
from gamepulse.sinks.tolerant import Constraint, split_by_constraints
from gamepulse.sources.files import read_finished_files

KV = "k string, v long, w long"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_merge_inserts_updates_listed_columns_and_deletes_nothing(spark):
    target = spark.createDataFrame([("a", 1, 1), ("z", 2, 2)], KV)
    updates = spark.createDataFrame([("a", 5, 5), ("b", 7, 7)], KV)
    once = merge_by_key(target, updates, ["k"], ["v"])
    assert rows(once) == [("a", 5, 1), ("b", 7, 7), ("z", 2, 2)]
    twice = merge_by_key(once, updates, ["k"], ["v"])
    assert rows(twice) == rows(once)


def test_merge_writes_null_and_matches_null_keys(spark):
    target = spark.createDataFrame([(None, 1, 1), ("a", 2, 2)], KV)
    updates = spark.createDataFrame([(None, 9, 9), ("a", None, 3)], KV)
    assert rows(merge_by_key(target, updates, ["k"], ["v"])) == [("a", None, 2), (None, 9, 1)]


SCHEMA = "day_time string, game_id string, source string, n long"


def test_serving_table_upserts_only_published_days(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    first = spark.createDataFrame(
        [("2024-01-14", "g", "a", 1), ("2024-01-15", "g", "a", 1), ("2024-01-15", "g", None, 1)], SCHEMA
    )
    table = KeyedTable(spark, path, ["day_time", "game_id", "source"], first.schema)
    table.publish(first)
    update = spark.createDataFrame([("2024-01-15", "g", None, 5), ("2024-01-15", "g", "b", 2)], SCHEMA)
    table.publish(update)
    table.publish(update)
    assert rows(table.read()) == sorted(
        [("2024-01-14", "g", "a", 1), ("2024-01-15", "g", "a", 1), ("2024-01-15", "g", None, 5),
         ("2024-01-15", "g", "b", 2)],
        key=str,
    )


def test_serving_table_refuses_or_sets_aside_repeated_keys(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    dup = spark.createDataFrame(
        [("2024-01-15", "g", "a", 1), ("2024-01-15", "g", "a", 2), ("2024-01-15", "g", "b", 3)], SCHEMA
    )
    table = KeyedTable(spark, path, ["day_time", "game_id", "source"], dup.schema)
    with pytest.raises(DuplicateKeyError):
        table.publish(dup)
    assert table.read().count() == 0
    aside = table.publish(dup, on_duplicate="set_aside")
    assert rows(table.read()) == [("2024-01-15", "g", "b", 3)]
    assert sorted(r["n"] for r in aside.collect()) == [1, 2]


def test_failed_publish_keeps_previous_partition(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    ok = spark.createDataFrame([("2024-01-15", "g", "a", 1)], SCHEMA)
    table = KeyedTable(spark, path, ["day_time", "game_id", "source"], ok.schema)
    table.publish(ok)
    bad = ok.withColumn("n", F.raise_error(F.lit("stopped")).cast("long"))
    with pytest.raises(Exception):
        table.publish(bad)
    assert rows(table.read()) == [("2024-01-15", "g", "a", 1)]


def test_tolerant_split_names_first_violation(spark):
    df = spark.createDataFrame(
        [("d", "g", "a", 1), ("d", None, None, 2), ("d", "g", "x" * 65, 3), ("d", "g", None, 4), ("d", "g", "a", 9)],
        "day_time string, game_id string, source string, n long",
    )
    constraints = [
        Constraint("day_time", required=True),
        Constraint("game_id", required=True, max_length=64),
        Constraint("source", required=True, max_length=64),
    ]
    valid, rejects = split_by_constraints(df, constraints + [Constraint("n", min_value=0, max_value=3)])
    assert [r["n"] for r in valid.collect()] == [1]
    assert sorted((r["n"], r["reason"]) for r in rejects.collect()) == [
        (2, "game_id:null"), (3, "source:too_long"), (4, "source:null"), (9, "n:out_of_range"),
    ]


def test_text_export_appends_bracketed_lines(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "out")
    df = spark.createDataFrame([("a", None), (" b ", "x,y")], "s string, t string")
    export_rows_text(df, folder)
    export_rows_text(df, folder)
    assert sorted(r["line"] for r in read_lines(spark, folder).collect()) == [
        "[ b ,x,y]", "[ b ,x,y]", "[a,null]", "[a,null]",
    ]


def test_finished_files_skip_lower_case_tmp_names(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landing_tmp")  # directory names are never tested
    os.makedirs(folder)
    names = ["a.log", "b.tmp", "ctmp", "d.TMP", "e.bmp", "g.tmp.log", "p", "mp", "tmp"]
    for name in names:
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(name + "\n")
    df = read_finished_files(spark, folder, spark.createDataFrame([], "value string").schema, fmt="text")
    assert sorted(r["value"] for r in df.collect()) == ["a.log", "d.TMP", "e.bmp", "g.tmp.log", "mp", "p"]


def test_jdbc_merge_statement_and_refusal(spark):
    sql = merge_statement("t", "s", ["k", "v", "w"], ["k"], ["v"])
    assert sql == "INSERT INTO t (k, v, w) SELECT k, v, w FROM s ON DUPLICATE KEY UPDATE v = VALUES(v)"
    std = merge_statement("t", "s", ["k", "v"], ["k"], ["v"], dialect="standard")
    assert "(t.k = s.k OR (t.k IS NULL AND s.k IS NULL))" in std
    dup = spark.createDataFrame([("a", 1, 1), ("a", 2, 2)], KV)
    calls = []
    with pytest.raises(DuplicateKeyError):
        upsert_batched(dup, "jdbc:none", "t", ["k"], calls.append)
    assert calls == []


def keyed(spark, scratch_dir, name="t", **options):
    return KeyedTable(spark, os.path.join(scratch_dir, name), ["day_time", "game_id", "source"], StructType.fromDDL(SCHEMA), **options)


def test_a_merge_rewrites_only_the_parts_it_touches(spark, scratch_dir):
    table = keyed(spark, scratch_dir, buckets=8)
    days = ["2024-01-14", "2024-01-15"]
    table.publish(spark.createDataFrame([(d, "g", f"s{i}", i) for d in days for i in range(60)], SCHEMA))
    before = table.parts()
    assert len(before) == 16
    table.publish(spark.createDataFrame([("2024-01-15", "g", "s7", -1)], SCHEMA))
    after = table.parts()
    changed = [p for p in before if before[p] != after[p]]
    assert len(changed) == 1 and changed[0].startswith("2024-01-15/")
    assert table.read(["2024-01-15"]).agg({"n": "sum"}).first()[0] == sum(range(60)) - 8
    assert table.read(["2024-01-14"]).agg({"n": "sum"}).first()[0] == sum(range(60))
    assert superseded_parts(spark, scratch_dir) == [before[changed[0]]]


def test_readers_see_a_publish_of_several_tables_whole_or_not_at_all(spark, scratch_dir):
    a, b = (keyed(spark, scratch_dir, name) for name in "ab")
    old = spark.createDataFrame([("2024-01-14", "g", "x", 1), ("2024-01-15", "g", "x", 1)], SCHEMA)
    a.publish(old)
    reading = a.read()
    new = old.withColumn("n", F.lit(2).cast("long"))
    staged = [a.stage(new), b.stage(new)]
    assert {r.n for r in a.read().collect()} == {1}
    assert b.read().count() == 0
    commit(spark, scratch_dir, staged)
    assert {r.n for r in a.read().collect()} == {r.n for r in b.read().collect()} == {2}
    assert {r.n for r in reading.collect()} == {1}  # a read that has begun keeps its files


def test_a_publish_that_would_undo_another_is_refused(spark, scratch_dir):
    table = keyed(spark, scratch_dir, buckets=1)
    first = table.stage(spark.createDataFrame([("2024-01-15", "g", "a", 1)], SCHEMA))
    table.publish(spark.createDataFrame([("2024-01-15", "g", "b", 2)], SCHEMA))
    with pytest.raises(PublishConflictError):
        commit(spark, scratch_dir, [first])
    assert rows(table.read()) == [("2024-01-15", "g", "b", 2)]


def test_writers_of_different_tables_do_not_disturb_each_other(spark, scratch_dir):
    def publish(i):
        keyed(spark, scratch_dir, f"t{i}").publish(spark.createDataFrame([("2024-01-15", "g", "a", i)], SCHEMA))

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(publish, range(6)))
    assert [r.n for i in range(6) for r in keyed(spark, scratch_dir, f"t{i}").read().collect()] == list(range(6))
