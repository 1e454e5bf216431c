"""Recurring tasks ("habits") and their streaks.

A habit is a head task with a repeat rule; each closed occurrence points to
the head through ``todo_repeattaskid``. The occurrences sharing a pointer form
a series (``'default'`` when the pointer is missing). Streaks are gaps and
islands over a series in completion order: a done run is a maximal sequence of
done rows between misses, and calendar gaps do not break it.

Series are skewed, so nothing here windows over a whole series: running counts
come from ``ordered_scan`` (range-split blocks), per-run and per-series
statistics from aggregations with map-side combining, and the lookups back to
the rows from salted joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskweave.config import DEFAULT, Settings
from taskweave.functions.cleaning import MISSING_TS
from taskweave.operators.ordered import ordered_scan
from taskweave.operators.skew import salted_join

DONE, MISSED, OPEN = "2", "-1", "0"
ORDER = ["todo_completedtime", "todo_duedate", "todo_id"]

OCCURRENCE_COLUMNS = [
    "todo_id", "todo_title", "todo_projectid", "todo_repeatflag", "todo_repeattaskid",
    "todo_status", "is_repeat", "todo_completedtime", "todo_duedate", "todo_deleted",
]


def has_rule(c: Column | None = None) -> Column:
    """The row carries a repeat rule (defaults filled: no rule is 'default')."""
    return (F.col("todo_repeatflag") if c is None else c) != "default"


def may_recur() -> Column:
    """The row can be an occurrence: open with a repeat rule, or closed with a pointer."""
    return F.when(F.col("todo_status") == OPEN, has_rule()).otherwise(F.col("todo_repeattaskid") != "default")


def habit_occurrences(tasks: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Open tasks with a repeat rule, and closed tasks whose pointer names a
    task with a rule. ``tasks`` are clean tasks with defaults filled.

    The pointer lookup is a semi join (an EXISTS), salted because many
    occurrences point to the same head.
    """
    heads = tasks.filter(has_rule()).select(F.col("todo_id").alias("todo_repeattaskid"))
    open_rows = tasks.filter((F.col("todo_status") == OPEN) & has_rule())
    closed = tasks.filter((F.col("todo_status") != OPEN) & may_recur())
    pointed = salted_join(closed, heads, ["todo_repeattaskid"], "left_semi", "todo_id", settings.salt_buckets)
    return (open_rows.unionByName(pointed)
                     .withColumn("is_repeat", F.lit(True))
                     .select(*OCCURRENCE_COLUMNS))


def with_series(occurrences: DataFrame) -> DataFrame:
    return occurrences.withColumn("series_id", F.coalesce(F.col("todo_repeattaskid"), F.lit("default")))


def habit_buckets(occurrences: DataFrame, settings: Settings = DEFAULT,
                  keep: list[str] | None = None) -> DataFrame:
    """Done and missed buckets: for a done row, the number of earlier misses
    in its series; for a miss, the number of earlier done rows. Rows with
    other statuses are dropped; open rows get two NULLs."""
    rows = with_series(occurrences).filter(F.col("todo_status").isin(OPEN, DONE, MISSED))
    status = F.col("todo_status")
    scanned = ordered_scan(rows, ["series_id"], ORDER,
                           counts_before={"_done_before": status == DONE, "_missed_before": status == MISSED},
                           blocks=settings.scan_blocks)
    out = scanned.withColumns({
        "done_bucket": F.when(status == DONE, F.col("_missed_before")),
        "missed_bucket": F.when(status == MISSED, F.col("_done_before")),
    })
    extra = keep or []
    return out.select("todo_id", "series_id", "todo_status", "done_bucket", "missed_bucket",
                      *[c for c in extra if c not in ("todo_id", "series_id", "todo_status")])


def _with_runs(bucketed: DataFrame, settings: Settings) -> DataFrame:
    """Attach each closed row's run length and the position where its run starts."""
    status = F.col("todo_status")
    keyed = bucketed.withColumn(
        "_run_bucket", F.when(status == DONE, F.col("done_bucket")).when(status == MISSED, F.col("missed_bucket")))
    runs = (keyed.filter(F.col("_run_bucket").isNotNull())
                 .groupBy("series_id", "todo_status", "_run_bucket")
                 .agg(F.count(F.lit(1)).alias("_run_len"), F.min("_done_before").alias("_run_start")))
    return salted_join(keyed, runs, ["series_id", "todo_status", "_run_bucket"], "left", "todo_id",
                       settings.salt_buckets)


def streak_rows(occurrences: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Buckets plus per-row streaks (run length of the row's own status)."""
    bucketed = habit_buckets(
        occurrences, settings,
        keep=["todo_repeatflag", "todo_repeattaskid", "todo_duedate", "todo_completedtime",
              "todo_deleted", "todo_title", "todo_projectid", "_done_before"])
    runs = _with_runs(bucketed, settings)
    status = F.col("todo_status")
    return runs.withColumns({
        "done_streak": F.when(status == DONE, F.col("_run_len")).otherwise(F.lit(0)).cast("bigint"),
        "missed_streak": F.when(status == MISSED, F.col("_run_len")).otherwise(F.lit(0)).cast("bigint"),
        "running_streak": F.when(status == DONE, F.col("_done_before") - F.col("_run_start") + 1)
                           .when(status == MISSED, F.lit(0)).cast("bigint"),
    })


def series_statistics(streaks: DataFrame) -> DataFrame:
    """One row per series other than 'default' with its streak statistics.

    Every aggregate combines map-side, so a hot series costs one partial row
    per task before the shuffle. The warning reads the second-latest row by
    due time, found with ``row_number() == 2``, which Spark evaluates with a
    partial per-task top-2 before shuffling.
    """
    rows = streaks.filter(F.col("series_id") != "default")
    status = F.col("todo_status")
    stats = rows.groupBy("series_id").agg(
        F.max("done_streak").alias("max_streak"),
        F.count_distinct("done_streak").alias("attempts"),
        F.count_distinct(F.when(status == DONE, F.col("done_bucket"))).alias("done_run_count"),
        F.max("done_bucket").alias("current_done_bucket"),
        F.max("missed_bucket").alias("current_missed_bucket"),
        F.max(F.when(F.col("todo_id") == F.col("series_id"),
                     (status == OPEN) & ~F.col("todo_deleted"))).alias("habit_active"),
    )
    latest = Window.partitionBy("series_id").orderBy(F.col("todo_duedate").desc(), F.col("todo_id").desc())
    second = (rows.withColumn("_rn", F.row_number().over(latest))
                  .filter(F.col("_rn") == 2)
                  .select("series_id", F.col("todo_status").alias("_s2_status"),
                          F.col("missed_bucket").alias("_s2_bucket"),
                          F.col("missed_streak").alias("_s2_run")))
    slipping = ((F.col("_s2_status") == MISSED) & (F.col("_s2_bucket") == F.col("current_missed_bucket")))
    warning = (F.when(slipping & (F.col("_s2_run") == 1), F.lit("⚠️"))
                .when(slipping & (F.col("_s2_run") > 1), F.concat(F.lit("🆘"), F.col("_s2_run").cast("string")))
                .otherwise(F.lit(" ")))
    return (stats.join(second, "series_id", "left")
                 .select("series_id", "max_streak", "attempts", "done_run_count", "current_done_bucket",
                         "current_missed_bucket", warning.alias("warning"), "habit_active"))


STREAK_COLUMNS = [
    "todo_id", "series_id", "done_streak", "missed_streak", "max_streak", "attempts",
    "done_run_count", "current_done_bucket", "current_missed_bucket", "warning", "habit_active",
]


def habit_streaks(occurrences: DataFrame, settings: Settings = DEFAULT, keep: list[str] | None = None) -> DataFrame:
    """Per occurrence: its run lengths and its series' statistics.

    Statistics attach by the row's own id when it has a repeat rule, else by
    its pointer; rows of the 'default' series and unmatched keys get NULLs.
    """
    rows = streak_rows(occurrences, settings)
    stats = series_statistics(rows).withColumnRenamed("series_id", "_stats_key")
    keyed = rows.withColumn("_stats_key", F.when(F.col("todo_repeatflag") != "default", F.col("todo_id"))
                                           .otherwise(F.col("todo_repeattaskid")))
    joined = salted_join(keyed, stats, ["_stats_key"], "left", "todo_id", settings.salt_buckets)
    return joined.select(*STREAK_COLUMNS, *(keep or []))


def running_streak(occurrences: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Position of each completion within its done run: 1, 2, 3…; 0 for a
    miss; NULL for an open row."""
    return streak_rows(occurrences, settings).select("todo_id", "series_id", "running_streak")


def habit_rollup(streaks: DataFrame, tasks: DataFrame, occurrences: DataFrame,
                 settings: Settings = DEFAULT) -> DataFrame:
    """Label occurrences with the title and list of their series head,
    falling back to their own values when the head does not exist."""
    own = occurrences.select("todo_id", "todo_title", "todo_projectid")
    heads = tasks.select(F.col("todo_id").alias("series_id"), F.col("todo_title").alias("_head_title"),
                         F.col("todo_projectid").alias("_head_projectid"))
    rows = streaks.select("todo_id", "series_id").join(own, "todo_id", "left")
    # Only series heads are copied by the salted join, not every task.
    heads = heads.join(streaks.select("series_id").distinct(), "series_id", "left_semi")
    joined = salted_join(rows, heads, ["series_id"], "left", "todo_id", settings.salt_buckets)
    return joined.select(
        "todo_id", "series_id",
        F.coalesce("_head_title", "todo_title").alias("head_title"),
        F.coalesce("_head_projectid", "todo_projectid").alias("head_projectid"),
    )


def completion_gaps(occurrences: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Days since the previous completion (status '2') in the same series.

    The series is ordered by completion time, so the previous completion is
    the latest completion date among earlier done rows: a running maximum.
    """
    rows = with_series(occurrences).filter(F.col("todo_status") == DONE)
    done_date = F.to_date("todo_completedtime")
    scanned = ordered_scan(rows, ["series_id"], ORDER, max_before={"_prev": done_date},
                           blocks=settings.scan_blocks)
    return scanned.select(
        "todo_id", "series_id", F.to_date("todo_completedtime").alias("completed_date"),
        F.datediff(F.to_date("todo_completedtime"), F.col("_prev")).cast("int").alias("gap_days"),
    )


def habit_calendar(occurrences: DataFrame) -> DataFrame:
    """One row per day from each series' first to last completion date, with
    a 0/1 flag for days on which an occurrence was completed.

    A done row without a completion time (the 1900 sentinel) has no day and
    does not stretch the grid back to 1900.
    """
    done = (with_series(occurrences)
            .filter((F.col("todo_status") == DONE) & (F.year("todo_completedtime") != 1900))
            .select("series_id", F.to_date("todo_completedtime").alias("day")))
    days = done.groupBy("series_id", "day").agg(F.lit(1).alias("done"))
    bounds = done.groupBy("series_id").agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    spine = bounds.select("series_id", F.explode(F.sequence("_first", "_last")).alias("day"))
    return (spine.join(days, ["series_id", "day"], "left")
                 .select("series_id", "day", F.coalesce("done", F.lit(0)).cast("int").alias("done")))


def status_transitions(occurrences: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Previous status in due order and a 0/1 change flag (1 for the first row)."""
    rows = with_series(occurrences)
    scanned = ordered_scan(rows, ["series_id"], ["todo_duedate", "todo_id"],
                           previous={"prev_status": F.col("todo_status")},
                           counts_before={"_n_before": F.lit(1)}, blocks=settings.scan_blocks)
    first = F.col("_n_before") == 0
    changed = F.when(first | ~F.col("todo_status").eqNullSafe(F.col("prev_status")), 1).otherwise(0)
    return scanned.select("todo_id", "series_id", "prev_status", changed.cast("int").alias("changed"))


def rolling_completions(occurrences: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Completions among each closed row and its six predecessors, and among
    the series' completions in the seven days ending on its completion date.

    Both are differences of running counts, so no frame ever spans a series:
    the row-based count subtracts the running count seven rows back (an
    equi-join on (series, row index)), and the day-based count uses a daily
    table whose running sum is bounded by the number of days.
    """
    status = F.col("todo_status")
    rows = with_series(occurrences).filter(status.isin(DONE, MISSED))
    scanned = ordered_scan(rows, ["series_id"], ORDER,
                           counts_before={"_idx": F.lit(1), "_done_before": status == DONE},
                           blocks=settings.scan_blocks)
    scanned = scanned.withColumn("_done_incl", F.col("_done_before") + (status == DONE).cast("bigint"))
    back = scanned.select("series_id", (F.col("_idx") + 7).alias("_idx"), F.col("_done_incl").alias("_done_back"))
    by_rows = scanned.join(back, ["series_id", "_idx"], "left").withColumn(
        "done_last_7_rows", F.col("_done_incl") - F.coalesce("_done_back", F.lit(0)))

    day = F.to_date("todo_completedtime")
    daily = (rows.filter(status == DONE).groupBy("series_id", day.alias("_day"))
                 .agg(F.count(F.lit(1)).alias("_n")))
    days_needed = rows.select("series_id", day.alias("_day")).distinct()
    lookup = _seven_day_counts(days_needed, daily)
    joined = salted_join(by_rows.withColumn("_day", day), lookup, ["series_id", "_day"], "left", "todo_id",
                         settings.salt_buckets)
    return joined.select("todo_id", "series_id", F.col("done_last_7_rows").cast("bigint"),
                         F.coalesce("done_last_7_days", F.lit(0)).cast("bigint").alias("done_last_7_days"))


def _seven_day_counts(days: DataFrame, daily: DataFrame) -> DataFrame:
    """For each needed (series, day): completions of the series in [day-6, day]."""
    tagged = (days.select("series_id", "_day", F.lit(None).cast("bigint").alias("_n"))
                  .unionByName(daily.select("series_id", "_day", "_n"))
                  .groupBy("series_id", "_day").agg(F.sum("_n").alias("_n")))
    week = Window.partitionBy("series_id").orderBy(F.unix_date("_day")).rangeBetween(-6, 0)
    return tagged.select("series_id", "_day", F.coalesce(F.sum("_n").over(week), F.lit(0)).alias("done_last_7_days"))


def trailing_misses(occurrences: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Misses since each series' last completion, reported as the maximum per
    occurrence title (NULL unless positive).

    The count is cancelled when, in due order, the last completion follows a
    miss and precedes a done or open row: the miss was made up for. Every
    step is an aggregate per series or a salted lookup, never a window over a
    whole series.
    """
    rows = with_series(occurrences)
    status = F.col("todo_status")
    order_key = F.struct(*[F.col(c) for c in ORDER])
    due_key = F.struct(F.col("todo_duedate"), F.col("todo_id"))
    last_done = (rows.filter(status == DONE).groupBy("series_id")
                     .agg(F.max(order_key).alias("_last"), F.max_by(due_key, order_key).alias("_last_due")))
    keyed = salted_join(rows, last_done, ["series_id"], "left", "todo_id", settings.salt_buckets)
    after = F.col("_last").isNull() | (order_key > F.col("_last"))
    in_tail = ((status == MISSED) & after) | ((status == DONE) & (order_key == F.col("_last")))
    before_due = due_key < F.col("_last_due")
    after_due = due_key > F.col("_last_due")
    per_series = keyed.groupBy("series_id").agg(
        F.count(F.when((status == MISSED) & after, 1)).alias("_misses"),
        F.max_by(status, F.when(before_due, due_key)).alias("_prev_status"),
        F.min_by(status, F.when(after_due, due_key)).alias("_next_status"),
    )
    cancelled = (F.col("_prev_status") == MISSED) & F.col("_next_status").isin(DONE, OPEN)
    per_series = per_series.select("series_id", F.when(cancelled, F.lit(0)).otherwise(F.col("_misses"))
                                   .alias("_trailing"))
    tail = keyed.filter(in_tail).select("todo_id", "series_id", "todo_title")
    valued = salted_join(tail, per_series, ["series_id"], "left", "todo_id", settings.salt_buckets)
    titles = rows.select("todo_title").distinct()
    best = valued.groupBy("todo_title").agg(F.max("_trailing").alias("_best"))
    return (titles.join(best, "todo_title", "left")
                  .select("todo_title", F.when(F.col("_best") > 0, F.col("_best")).cast("bigint")
                          .alias("trailing_misses")))


def weekly_habit_summary(occurrences: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per habit series and completion week (Monday start): completions,
    misses and the highest position reached in a done run that week.

    One pass of the streak rows and one aggregation per (series, week); the
    aggregation combines map-side, so a hot series costs one partial row per
    task and week before the shuffle.
    """
    rows = streak_rows(occurrences, settings).filter(
        F.col("todo_status").isin(DONE, MISSED) & (F.year("todo_completedtime") != 1900))
    week = F.date_trunc("week", F.col("todo_completedtime")).cast("date")
    return (rows.groupBy("series_id", week.alias("week_start"))
                .agg(F.count(F.when(F.col("todo_status") == DONE, 1)).alias("done"),
                     F.count(F.when(F.col("todo_status") == MISSED, 1)).alias("missed"),
                     F.max("running_streak").cast("bigint").alias("longest_run")))


def habit_series_summary(occurrences: DataFrame, tasks: DataFrame, lists: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per habit series: its head's title and list, first and last completion, current streak.

    An occurrence without a series is a series of its own. The head is the task
    that the series is named after, or its last occurrence if that task is gone.
    The streak counts completions after the last miss. Each series is aggregated
    before it is joined, so a long one isn't put into one task.
    """
    series = F.when(F.col("todo_repeattaskid") == "default", F.col("todo_id")).otherwise(F.coalesce("todo_repeattaskid", "todo_id"))
    place = F.struct("todo_completedtime", "todo_duedate", "todo_id")
    done, known = F.col("todo_status") == DONE, F.year("todo_completedtime") != MISSING_TS.year
    titles = tasks.select("todo_id", "todo_title", "todo_projectid")
    rows = (occurrences.select("todo_id", "todo_status", "todo_completedtime", "todo_duedate", series.alias("series_id"))
            .withColumn("place", place))
    summary = rows.groupBy("series_id").agg(
        F.max("place").alias("last"), F.max(F.when(F.col("todo_status") == MISSED, F.col("place"))).alias("last_miss"),
        F.min(F.when(done & known, F.col("todo_completedtime"))).alias("first_completed"),
        F.max(F.when(done & known, F.col("todo_completedtime"))).alias("last_completed"))
    streaks = (salted_join(rows.where(done), summary.select("series_id", "last_miss"), ["series_id"], "inner", "todo_id", settings.salt_buckets)
               .where(F.col("last_miss").isNull() | (F.col("place") > F.col("last_miss")))
               .groupBy("series_id").agg(F.count("*").alias("current_streak")))
    heads = titles.select(F.col("todo_id").alias("series_id"), F.struct("todo_title", "todo_projectid").alias("head"))
    lasts = titles.select(F.col("todo_id").alias("last_id"), F.struct("todo_title", "todo_projectid").alias("newest"))
    named = (summary.withColumn("last_id", F.col("last.todo_id")).join(heads, "series_id", "left").join(lasts, "last_id", "left")
             .withColumn("head", F.coalesce("head", "newest")).withColumn("list_id", F.coalesce("head.todo_projectid", F.lit("default"))))
    listed = salted_join(named, lists.select("list_id", "list_name"), ["list_id"], "left", "series_id", settings.salt_buckets)
    return listed.join(streaks, "series_id", "left").select(
        "series_id", F.coalesce("head.todo_title", F.lit("default")).alias("head_title"), "list_id",
        F.coalesce("list_name", F.lit("default")).alias("list_name"), "first_completed", "last_completed",
        F.coalesce("current_streak", F.lit(0).cast("long")).alias("current_streak"))
