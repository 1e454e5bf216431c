"""Forecasts, versions, backlogs and series summaries with values worked out by hand."""

from __future__ import annotations

import datetime as dt

from taskweave import schemas
from taskweave.config import Settings
from taskweave.operators import base, habits, reports
from taskweave.operators.forecast import habit_forecast

SETTINGS = Settings(salt_buckets=2, scan_blocks=3)  # today is 2024-07-01, a Monday
HABIT = "todo_id string, todo_title string, todo_status string, todo_deleted boolean, todo_duedate timestamp_ntz, todo_repeatflag string, todo_exdate string"

# Rule, due date, days from 1 July to 29 September 2024.
RULES = {
    "RRULE:FREQ=DAILY;INTERVAL=30": ("2024-07-02", "07-02 08-01 08-31"),
    "RRULE:FREQ=DAILY;INTERVAL=40;X=1": ("2024-06-01", "07-11 08-20 09-29"),
    "RRULE:FREQ=WEEKLY;INTERVAL=4;BYDAY=MO,SU": ("2024-07-03", "07-03 07-07 07-29 08-04 08-26 09-01 09-23 09-29"),
    "RRULE:FREQ=WEEKLY;INTERVAL=5": ("2024-06-27", "08-01 09-05"),
    "RRULE:FREQ=MONTHLY;BYMONTHDAY=31,-1": ("2024-05-31", "07-31 08-31"),
    "RRULE:FREQ=MONTHLY": ("2024-01-31", "07-31 08-31"),
    "RRULE:FREQ=MONTHLY;BYDAY=2TU,-1FR": ("2024-07-09", "07-09 07-26 08-13 08-30 09-10 09-27"),
    "RRULE:FREQ=MONTHLY;BYDAY=MO,TU,WE,TH,FR;BYSETPOS=-1": ("2024-07-10", "07-10 07-31 08-30"),
    "RRULE:FREQ=MONTHLY;BYDAY=MO,TU,WE,TH,FR;BYSETPOS=1": ("2024-07-10", "07-10 08-01 09-02"),
    "RRULE:FREQ=YEARLY;BYMONTH=8;BYDAY=1MO": ("2020-08-03", "08-05"),
    "RRULE:FREQ=YEARLY;INTERVAL=2": ("2022-08-09", "08-09"),
    "RRULE:FREQ=YEARLY;BYDAY=-18SU": ("2023-09-03", "09-01"),
    "RRULE:FREQ=DAILY;COUNT=5": ("2024-06-29", "07-01 07-02 07-03"),
    "RRULE:FREQ=DAILY;UNTIL=20240703": ("2024-07-01", "07-01 07-02 07-03"),
    "RRULE:FREQ=DAILY;UNTIL=20240702T015959Z": ("2024-07-01", "07-01"),  # 08:59:59 local time, due at 9
    "RRULE:FREQ=DAILY;UNTIL=20240702T020000Z": ("2024-07-01", "07-01 07-02"),
    "RRULE:FREQ=HOURLY": ("2024-07-05", "07-05"), "RRULE:FREQ=DAILY;INTERVAL=0": ("2024-07-05", "07-05"), "daily": ("2024-07-05", "07-05"),
    "RRULE:FREQ=WEEKLY;BYDAY=XX": ("2024-07-05", "07-05"), "RRULE:FREQ=DAILY;UNTIL=soon": ("2024-06-05", ""),
    "ERULE:NAME=CUSTOM;BYDATE=20240601,20240710,20240710,20249999,20241224": ("2024-07-05", "07-05 07-10"),
}


def test_forecast_follows_the_rules(spark):
    due = lambda day: dt.datetime.fromisoformat(day) + dt.timedelta(hours=9)
    rows = [(rule, "t", "0", None, due(day), rule, None) for rule, (day, _) in RULES.items()]
    daily = "RRULE:FREQ=DAILY;INTERVAL=45"
    rows += [("done", "t", "2", False, due("2024-07-05"), daily, None), ("deleted", "t", "0", True, due("2024-07-05"), daily, None),
             ("undated", "t", "0", False, None, daily, None), ("no rule", "t", "0", False, due("2024-07-05"), None, None),
             ("later", "t", "0", False, due("2025-07-05"), daily, None),
             ("except", None, "0", False, due("2024-07-05"), daily, "['20240705']")]
    found: dict = {}
    for r in habit_forecast(spark.createDataFrame(rows, HABIT), SETTINGS).collect():
        found.setdefault(r["todo_id"], []).append(f"{r['due_day']:%m-%d}")
    want = {rule: days.split() for rule, (_, days) in RULES.items() if days} | {"except": ["08-19"]}
    assert {k: sorted(v) for k, v in found.items()} == want


def test_versions_follow_the_checked_columns(spark):
    columns = list(schemas.TASK_COLUMNS)
    day = lambda n: dt.datetime(2024, 6, n)

    def task(**values):
        return tuple(values.get(c) for c in columns)

    raw = ", ".join(f"`{c}` string" for c in columns)
    extract = spark.createDataFrame([
        task(id="same", title="a", etag="new"), task(id="renamed", title="B", modifiedtime="2024-06-02T00:00:00.000+0000"),
        task(id="renamed", title="b", modifiedtime="2024-06-01T00:00:00.000+0000"), task(id="emptied", title=None), task(id="new", title="n"),
        task(id="back", title="k"), task(title="no id")], raw)
    history = spark.createDataFrame([
        (*task(id="same", title="a", etag="old"), day(1), None), (*task(id="renamed", title="b"), day(1), None),
        (*task(id="emptied", title=""), day(1), None), (*task(id="gone", title="g"), day(1), None),
        (*task(id="back", title="k"), day(1), day(2)), (*task(id="back", title="k"), day(1), day(2)),
        (*task(title="no id"), day(1), None)], f"{raw}, valid_from timestamp_ntz, valid_to timestamp_ntz")
    taken = base.snapshot(history, extract, "task", day(30), checked=("title",))
    rows = sorted(((r["id"], r["title"], r["etag"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in taken.collect()), key=str)
    assert rows == sorted([
        ("same", "a", "old", 1, None), ("renamed", "b", None, 1, 30), ("renamed", "B", None, 30, None), ("emptied", "", None, 1, 30),
        ("emptied", None, None, 30, None), ("gone", "g", None, 1, 30), ("back", "k", None, 1, 2), ("back", "k", None, 1, 2),
        ("back", "k", None, 30, None), ("new", "n", None, 30, None), (None, "no id", None, 1, 30)], key=str)
    again = base.snapshot(taken, extract, "task", day(30), checked=("title",))
    assert again.exceptAll(taken).isEmpty() and taken.exceptAll(again).isEmpty()


def test_backlog_balances_every_day(spark):
    at = lambda text: dt.datetime.fromisoformat(text)
    never = dt.datetime(1900, 1, 1)
    rows = [("a", "0", at("2024-06-27 10:00"), never), ("a", "2", at("2024-06-27 11:00"), at("2024-06-29 00:00")),
            ("a", "-1", at("2024-06-30 11:00"), at("2024-06-28 00:00")),  # closed before it was created
            ("a", "2", at("2024-06-28 11:00"), at("2024-07-05 00:00")), ("b", "0", at("2024-07-01 23:59"), never),
            ("b", "2", at("2024-06-01 00:00"), never), ("b", "0", never, never), ("c", "0", at("2024-07-02 00:00"), never)]
    stage = spark.createDataFrame(rows, "folder_name string, todo_status string, todo_createdtime timestamp_ntz, todo_completedtime timestamp_ntz")
    found = {(r["folder_name"], f"{r['day']:%m-%d}"): (r["created"], r["closed"], r["open_tasks"]) for r in reports.backlog_history(stage, SETTINGS).collect()}
    assert found == {("a", "06-27"): (2, 0, 2), ("a", "06-28"): (1, 0, 3), ("a", "06-29"): (0, 1, 2), ("a", "06-30"): (1, 1, 2), ("a", "07-01"): (0, 0, 2),
                     **{("b", f"06-{d}"): (0, 0, 0) for d in range(27, 31)}, ("b", "07-01"): (1, 0, 1)}


def test_series_summary(spark):
    day, never = lambda n: dt.datetime(2024, 6, n), dt.datetime(1900, 1, 1)
    schema = ("todo_id string, todo_repeattaskid string, todo_status string, todo_completedtime timestamp_ntz, todo_duedate timestamp_ntz, "
              "todo_title string, todo_projectid string")
    tasks = spark.createDataFrame([
        ("h", "h", "0", never, day(20), "Head", "l1"), ("h1", "h", "2", day(1), day(1), "old", "l2"), ("h2", "h", "-1", day(2), day(2), "old", "l2"),
        ("h3", "h", "2", day(3), day(3), "old", "l2"), ("h4", "h", "2", day(4), day(4), "old", "l2"),
        ("g1", "gone", "2", never, day(1), "first", "l1"), ("g2", "gone", "2", day(5), day(2), "last", "l9"), ("own", "default", "0", never, day(1), "Own", "l1")], schema)
    lists = spark.createDataFrame([("l1", "Home"), ("l2", "Work")], "list_id string, list_name string")
    found = {tuple(r) for r in habits.habit_series_summary(tasks, tasks, lists, SETTINGS).collect()}
    assert found == {("h", "Head", "l1", "Home", day(1), day(4), 2), ("gone", "last", "l9", "default", day(5), day(5), 2),
                     ("own", "Own", "l1", "Home", None, None, 0)}
