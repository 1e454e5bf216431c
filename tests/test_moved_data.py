"""Jobs move the long texts of tasks no more often than they have to."""

import re

import pytest
from pyspark.sql import functions as F

from taskweave.operators import habits, search, star
from taskweave.operators.dedup import latest_in_place, latest_per_key
from taskweave.operators.skew import lookup_join


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_small_lookup_leaves_wide_rows_in_place(spark):
    rows = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", None)], "id string, key string")
    names = spark.createDataFrame([("a", "A"), ("c", "C")], "key string, name string")
    expected = {("1", "A"), ("2", None), ("3", None)}
    found = lookup_join(rows, names, ["key"], "id")
    assert "Exchange hashpartitioning" not in plan(found)
    assert {(r.id, r.name) for r in found.collect()} == expected
    assert {(r.id, r.name) for r in lookup_join(rows, names, ["key"], "id", limit=1).collect()} == expected


def test_only_possible_occurrences_are_joined_to_habits(spark):
    stage = spark.createDataFrame(
        [("head", "0", "FREQ=DAILY", "default"), ("done", "2", "default", "head"), ("plain", "2", "default", "default"), ("open", "0", "default", "head")],
        "todo_id string, todo_status string, todo_repeatflag string, todo_repeattaskid string").withColumn(
            "todo_duedate", F.lit("2024-01-01").cast("timestamp_ntz"))
    assert {r.todo_id for r in stage.filter(habits.may_recur()).collect()} == {"head", "done"}
    occurrences = stage.filter("todo_id in ('head', 'done')").select("todo_id", F.lit(True).alias("is_repeat"))
    streaks = occurrences.select("todo_id", *[F.lit(1).alias(c) for c in star.HABIT_FACT_COLUMNS])
    fact = star.task_fact(stage, occurrences, streaks).filter("todo_id is not null")
    assert {(r.todo_id, r.is_repeat, r.attempts) for r in fact.collect()} == {
        ("head", True, 1), ("done", True, 1), ("plain", None, None), ("open", None, None)}


def test_only_rows_of_repeated_keys_are_shuffled(spark):
    rows = spark.createDataFrame([("old", "a", 1), ("new", "a", 2), ("x", "b", None), ("tie", "c", 3), ("tied", "c", 3), (None, "c", 3), ("no key", None, 9)],
                                 "text string, id string, at int")
    newest = [F.col("at").desc_nulls_last()]
    expected = {("new", "a", 2), ("x", "b", None), ("tied", "c", 3)}
    for found in (latest_per_key(rows, "id", newest), latest_in_place(rows, "id", newest), latest_in_place(rows, "id", newest, limit=-1)):
        assert {tuple(r) for r in found.select("text", "id", "at").collect()} == expected
    assert "Exchange" not in plan(latest_in_place(rows, "id", newest)).split("LeftAnti")[0]
    assert not re.search(r"text#\d+ AS ", plan(latest_per_key(rows, "id", newest)))  # no second copy of a text
