"""Habit buckets and streaks against a brute-force pass over each series."""

import datetime as dt
import random
from collections import defaultdict

from taskweave.config import Settings
from taskweave.operators import habits
from taskweave.operators.ordered import number_rows, ordered_scan

from pyspark.sql import functions as F

SCHEMA = ("todo_id string, todo_title string, todo_projectid string, todo_repeatflag string, "
          "todo_repeattaskid string, todo_status string, is_repeat boolean, todo_completedtime timestamp_ntz, "
          "todo_duedate timestamp_ntz, todo_deleted boolean")
MISSING = dt.datetime(1900, 1, 1)


def _occurrences(seed=7):
    """One hot series holding most rows, a few small ones, ties in completion
    time and a closed row without a completion time (the 1900 sentinel)."""
    rnd = random.Random(seed)
    rows = []
    base = dt.datetime(2024, 1, 1)
    sizes = {"h0": 300, "h1": 7, "h2": 1, "h3": 25}
    for head, n in sizes.items():
        rows.append((head, f"habit {head}", "l1", "RRULE:FREQ=DAILY", head, "0", True, MISSING,
                     base + dt.timedelta(days=n + 1), False))
        for i in range(n):
            status = rnd.choice(["2", "2", "-1"])
            done_at = base + dt.timedelta(days=i // 2) if i != 3 else MISSING
            rows.append((f"{head}-{i:04d}", f"habit {head}", "l1", "default", head, status, True, done_at,
                         base + dt.timedelta(days=i), False))
    return rows


def _brute(rows):
    series = defaultdict(list)
    for r in rows:
        series[r[4]].append(r)
    out = {}
    for sid, rs in series.items():
        rs.sort(key=lambda r: (r[7], r[8], r[0]))
        done = missed = 0
        bucket = {}
        for r in rs:
            if r[5] == "2":
                bucket[r[0]] = (missed, None)
                done += 1
            elif r[5] == "-1":
                bucket[r[0]] = (None, done)
                missed += 1
            else:
                bucket[r[0]] = (None, None)
        runs = defaultdict(int)
        for r in rs:
            d, m = bucket[r[0]]
            if d is not None:
                runs[("2", d)] += 1
            if m is not None:
                runs[("-1", m)] += 1
        for r in rs:
            d, m = bucket[r[0]]
            ds = runs[("2", d)] if d is not None else 0
            ms = runs[("-1", m)] if m is not None else 0
            out[r[0]] = (d, m, ds, ms)
    return out


def test_buckets_and_streaks_match_brute_force(spark):
    rows = _occurrences()
    occ = spark.createDataFrame(rows, SCHEMA)
    settings = Settings(scan_blocks=5, salt_buckets=3)
    got = {r["todo_id"]: (r["done_bucket"], r["missed_bucket"], r["done_streak"], r["missed_streak"])
           for r in habits.habit_streaks(occ, settings, keep=["done_bucket", "missed_bucket"]).collect()}
    assert got == _brute(rows)


def test_series_statistics_are_constant_and_longest(spark):
    rows = _occurrences()
    occ = spark.createDataFrame(rows, SCHEMA)
    streaks = habits.habit_streaks(occ, Settings(scan_blocks=4)).collect()
    brute = _brute(rows)
    for sid in ("h0", "h1", "h3"):
        mine = [r for r in streaks if r["series_id"] == sid]
        assert len({r["max_streak"] for r in mine}) == 1
        assert mine[0]["max_streak"] == max(brute[r["todo_id"]][2] for r in mine)
        assert mine[0]["attempts"] == len({brute[r["todo_id"]][2] for r in mine})
        head = [r for r in mine if r["todo_id"] == sid][0]
        assert head["habit_active"] is True


def test_ordered_scan_carries_across_blocks(spark):
    rnd = random.Random(3)
    rows = [("g" + str(rnd.randint(0, 2)), i, rnd.randint(0, 1)) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, o int, v int")
    got = {(r["g"], r["o"]): (r["c"], r["m"], r["p"]) for r in ordered_scan(
        df, ["g"], ["o"], counts_before={"c": F.col("v") == 1}, max_before={"m": F.col("o")},
        previous={"p": F.col("v")}, blocks=7).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == g), key=lambda r: r[1])
        count, prev = 0, None
        for i, r in enumerate(seq):
            expected[(g, r[1])] = (count, seq[i - 1][1] if i else None, prev)
            count += r[2]
            prev = r[2]
    assert got == expected


def test_number_rows_is_dense(spark):
    df = spark.createDataFrame([(f"k{i:03d}",) for i in range(97, 0, -1)], "k string")
    got = sorted((r["position"], r["k"]) for r in number_rows(df, ["k"], blocks=6).collect())
    assert got == [(i + 1, f"k{i + 1:03d}") for i in range(97)]


def test_weekly_summary_adds_up(spark):
    rows = _occurrences()
    occ = spark.createDataFrame(rows, SCHEMA)
    weeks = habits.weekly_habit_summary(occ, Settings(scan_blocks=4)).collect()
    for sid in ("h0", "h1", "h3"):
        mine = [r for r in rows if r[4] == sid and r[7] != MISSING]
        assert sum(w["done"] for w in weeks if w["series_id"] == sid) == sum(r[5] == "2" for r in mine)
        assert sum(w["missed"] for w in weeks if w["series_id"] == sid) == sum(r[5] == "-1" for r in mine)
    assert all(w["week_start"].weekday() == 0 for w in weeks)
