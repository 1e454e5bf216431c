"""Change log, list review, month review and tie rules with values worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from taskweave import schemas
from taskweave.config import Settings
from taskweave.operators import base, reports
from taskweave.operators.changelog import task_change_log

SETTINGS = Settings(salt_buckets=2, scan_blocks=3)  # today is 2024-07-01, a Monday
RAW = ", ".join(f"`{c}` string" for c in schemas.TASK_COLUMNS)
NEVER = dt.datetime(1900, 1, 1)


def raw(**values):
    return tuple(values.get(c) for c in schemas.TASK_COLUMNS)


def modified(day: int) -> str:
    return f"2024-06-{day:02d}T00:00:00.000+0000"


def tasks(spark, extract, history=()):
    history = spark.createDataFrame(list(history), f"{RAW}, valid_from timestamp_ntz, valid_to timestamp_ntz")
    return base.base_tasks(spark.createDataFrame(extract, RAW), history, SETTINGS)


def test_change_log_names_each_changed_field(spark):
    start = tasks(spark, [raw(id="a", title="old", status="0", modifiedtime=modified(5), etag="m")],
                  [(*raw(id="gone", title="g", status="0", modifiedtime=modified(20)), dt.datetime(2024, 6, 1), dt.datetime(2024, 6, 9))])
    at = lambda hour: dt.datetime(2024, 6, 30, hour)
    rows = [
        (*raw(id="a", title="older", status="0", modifiedtime=modified(4)), at(1)),  # before the start row
        (*raw(id="a", title="same time", status="0", modifiedtime=modified(5), etag="m"), at(1)),  # not after it
        (*raw(id="a", title="New", status="0", modifiedtime=modified(6)), at(3)),
        (*raw(id="a", title="New", status="0", modifiedtime=modified(6)), at(2)),  # delivered again
        (*raw(id="a", title="Aaa", status="0", modifiedtime=modified(6)), at(4)),  # a tie that loses
        (*raw(id="a", title="New", status="2", modifiedtime=modified(7), completedtime="2024-06-07T01:02:03.450+0000", priority="5"), at(5)),
        (*raw(id="gone", title="back", status="0", deleted="False", modifiedtime=modified(2)), at(6)),
        (*raw(id="new", title="n", status="0", modifiedtime=modified(1)), at(7)),
        (*raw(id="new", title=None, status="0", modifiedtime=modified(2)), at(8)), (*raw(title="no id"), at(9))]
    changes = spark.createDataFrame(rows, f"{RAW}, arrived_at timestamp_ntz")
    found = task_change_log(start, changes, settings=SETTINGS)
    got = {(r["todo_id"], r["todo_modifiedtime"].day, r["column_name"], r["old_value"], r["new_value"], r["arrived_at"].hour) for r in found.collect()}
    assert got == {
        ("a", 6, "todo_title", "old", "New", 2), ("a", 7, "todo_status", "0", "2", 5), ("a", 7, "todo_priority", None, "5", 5),
        ("a", 7, "todo_completedtime", None, "2024-06-07 08:02:03.450", 5), ("gone", 2, "todo_title", "g", "back", 6),
        ("gone", 2, "todo_deleted", "true", "false", 6), ("new", 1, "todo_id", None, "new", 7), ("new", 2, "todo_title", "n", None, 8)}
    again = task_change_log(start, changes.unionByName(changes).orderBy(F.desc("title")), settings=SETTINGS)
    assert sorted(map(str, again.collect())) == sorted(map(str, found.collect()))


def test_ties_go_to_the_greatest_values(spark):
    rows = [raw(id="a", projectid=None, title="z"), raw(id="a", projectid="p", title="b"), raw(id="a", projectid="p", title="c"),
            raw(id="a", projectid="p", title=None)]
    assert [r["todo_title"] for r in tasks(spark, rows).collect()] == ["c"]


def test_list_review_counts_what_needs_attention(spark):
    lists = spark.createDataFrame([
        ("l1", "Home", "f1", False), ("l2", "Empty", None, None), ("l3", "Closed", None, True), ("l4", "Deleted", None, False),
        (SETTINGS.inbox_id, "Inbox", "", False)], "list_id string, list_name string, list_groupid string, list_closed boolean")
    folders = spark.createDataFrame([("f1", "Life")], "folder_id string, folder_name string")
    current = spark.createDataFrame([("l1",), ("l2",), ("l2",), ("l3",), (None,)], "list_id string")
    day = lambda text: text and dt.datetime.fromisoformat(f"2024-{text}")
    rows = [("0", None, None, "06-30 23:59", "05-01", "05-02", None), ("0", None, "['clarifyme']", "07-01", "05-01", "07-02", None),
            ("0", None, "['tickler']", "06-01", "06-30", None, None), ("0", "NOTE", None, "06-01", "06-30", None, None),
            ("2", None, "['clarifyme']", "06-01", None, None, "06-24"), ("-1", "TEXT", None, None, None, None, "06-23"),
            ("2", "TEXT", None, None, None, None, "07-01"), ("2", "TEXT", None, None, None, None, "07-03")]
    todo = spark.createDataFrame([("l1", s, k, t, *map(day, days)) for s, k, t, *days in rows],
                                 "todo_projectid string, todo_status string, todo_kind string, todo_tags string, todo_duedate timestamp_ntz, "
                                 "todo_createdtime timestamp_ntz, todo_modifiedtime timestamp_ntz, todo_completedtime timestamp_ntz")
    found = {tuple(r) for r in reports.list_review(lists, current, folders, todo, SETTINGS).collect()}
    assert found == {("l1", "Home", "Life", 2, 1, 1, 1, dt.date(2024, 7, 1)), ("l2", "Empty", None, 0, 0, 0, 0, None),
                     (SETTINGS.inbox_id, "Inbox", None, 0, 0, 0, 0, None)}
