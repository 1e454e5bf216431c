"""Habit warnings, progress percentages and audits with values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from taskweave.config import Settings
from taskweave.operators import audits, habits

SETTINGS = Settings(salt_buckets=2, scan_blocks=3)
NEVER = dt.datetime(1900, 1, 1)
KINDS = {"todo_completedtime": "timestamp_ntz", "todo_duedate": "timestamp_ntz", "todo_deleted": "boolean", "is_repeat": "boolean"}


@pytest.fixture(scope="module")
def occurrences(spark):
    """Series named by their letters in order of day: d done, m missed, and an open head of the same name."""
    rows = []
    for series in ("dd", "dm", "dmm", "mdmmm", "ddmd", "m", "mdd"):
        for day, letter in enumerate(series, 1):
            at = dt.datetime(2024, 6, day, 12)
            rows.append({"todo_id": f"{series}-{day}", "todo_title": series, "todo_repeattaskid": series, "todo_status": {"d": "2", "m": "-1"}[letter],
                         "todo_completedtime": at, "todo_duedate": at})
        rows.append({"todo_id": series, "todo_title": series, "todo_repeattaskid": series, "todo_repeatflag": "RRULE:FREQ=DAILY", "todo_status": "0",
                     "todo_completedtime": NEVER, "todo_duedate": dt.datetime(2024, 6, 20), "todo_deleted": series == "m"})
    kinds = {c: KINDS.get(c, "string") for c in habits.OCCURRENCE_COLUMNS}
    filled = [tuple(r.get(c, {"string": "default", "boolean": False}.get(kind)) for c, kind in kinds.items()) for r in rows]
    return spark.createDataFrame(filled, ", ".join(f"{c} {kind}" for c, kind in kinds.items())).cache()


def test_warnings_and_streaks(occurrences):
    heads = habits.habit_streaks(occurrences, SETTINGS).where("todo_id = series_id").collect()
    assert {r["series_id"]: r["warning"] for r in heads} == {
        "dd": " ", "dm": "⚠️", "dmm": "🆘2", "mdmmm": "🆘3", "ddmd": " ", "m": "⚠️", "mdd": " "}
    assert {r["series_id"]: (r["max_streak"], r["attempts"]) for r in heads} == {
        "dd": (2, 2), "dm": (1, 2), "dmm": (1, 2), "mdmmm": (1, 2), "ddmd": (2, 3), "m": (0, 1), "mdd": (2, 2)}
    assert [r["series_id"] for r in heads if not r["habit_active"]] == ["m"]


def test_audits_find_planted_faults(spark):
    day = dt.date(2024, 7, 1)
    fact = spark.createDataFrame(
        [("a", "k1", 1, day, True), ("a", "k2", 2, None, False), ("b", None, 2, None, None), ("c", "lost", None, day, False), (None, "k1", 3, day, None),
         (None, "k1", 3, day, True)], "todo_id string, key string, n int, lookahead_date date, lookahead_flag boolean")
    dimension = spark.createDataFrame([("k1",), ("k2",), ("k2",)], "id string")
    rows = lambda df: sorted((tuple(r) for r in df.collect()), key=str)
    assert rows(audits.audit_unique(fact, ["todo_id"], "t")) == [("t", "", 2), ("t", "a", 2)]
    assert rows(audits.audit_not_null(fact, "todo_id", "t")) == [("t", 2)]
    assert rows(audits.audit_references(fact, dimension, "key", "id", "list")) == [("c", "list")]
    assert rows(audits.audit_rule(fact, "small", F.col("n") > 1)) == rows(fact.where("n > 1").select(F.lit("small"), "todo_id"))
    assert rows(audits.audit_row_counts(fact, dimension, "x")) == [("x", 6, 3, False)]
    assert rows(audits.audit_row_counts(dimension, dimension, "x", "=")) == [("x", 3, 3, True)]
    assert rows(audits.audit_constant(fact, ["n", "lookahead_date"], "key")) == [("n", "k1", 2)]
    assert rows(audits.audit_padded_key(fact, "todo_id", 90)) == [("a", 2)]
    assert rows(audits.audit_padded_key(fact, "todo_id", -3)) == [("a", 2), (None, 2)]
    assert rows(audits.audit_null_outside_window(fact)) == [(day,)]
    assert rows(audits.audit_date_coverage(fact, ["lookahead_date"], 1)) == [("lookahead_date", 1, "ok")]
    assert rows(audits.audit_date_coverage(fact, ["lookahead_date"])) == [("lookahead_date", 1, "error")]
    checks = [audits.Check("repeated", lambda: audits.audit_unique(fact, ["todo_id"], "t")), audits.Check("fine", lambda: fact.where("false"))]
    assert rows(audits.run_checks(checks)) == [("fine", 0, True), ("repeated", 2, False)]
