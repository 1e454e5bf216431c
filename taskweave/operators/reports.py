"""Dashboard metrics and reports over the task fact.

Reports read the *task view*: fact rows that are real tasks (placeholders
removed) with their list's active flag and status label. ``classify`` adds
the workflow columns every metric filters on, so one report is one
``filter`` + ``groupBy().agg()`` with conditional counts, planned as a single
partial/final aggregation.

Task ids are unique among fact task rows, so "distinct tasks" is a plain
conditional count, which aggregates map-side instead of expanding the data
once per distinct measure.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskweave.config import DEFAULT, Settings
from taskweave.functions import tags as T
from taskweave.functions.cleaning import MISSING_TS
from taskweave.functions.dates import week_start
from taskweave.operators.ordered import number_rows

OPEN, DONE, MISSED = "0", "2", "-1"


def classify(view: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Add class, task/active/actionable flags, recurring and time flags."""
    tags, kind = F.col("todo_tags"), F.col("todo_kind")
    task = T.is_task(kind, tags)
    active = T.is_active(F.col("folder_name"), F.col("list_name"), settings)
    return view.withColumns({
        "class": T.tag_class(tags),
        "is_task": task,
        "is_active": active,
        "actionable": T.actionable(F.col("list_isactive"), task, active),
        "is_open": F.col("todo_status") == OPEN,
        "is_closed": F.col("todo_status").isin(DONE, MISSED),
        "rec": F.coalesce(F.col("is_repeat"), F.lit(False)),
        "time_sensitive": T.is_time_sensitive(F.col("todo_duedate")),
        "due_date": F.to_date("todo_duedate"),
        "modified_date": F.to_date("todo_modifiedtime"),
        "completed_date": F.to_date("todo_completedtime"),
        "created_date": F.to_date("todo_createdtime"),
    })


# --- metric predicates (each over a classified view) ------------------------

def _c(name: str) -> Column:
    return F.col(name)


def is_next_action() -> Column:
    return _c("class") == "next action"


def is_inbox() -> Column:
    return _c("class") == "inbox"


def metric_conditions(settings: Settings = DEFAULT) -> dict[str, Column]:
    today = F.lit(settings.today)
    yesterday = F.lit(settings.today - dt.timedelta(days=1))
    no_completion = F.year("todo_completedtime") == 1900
    base_lookahead = (_c("actionable") & _c("is_open") & is_next_action() & no_completion
                      & F.coalesce(_c("lookahead_flag"), F.lit(False)))
    inbox = _c("actionable") & _c("is_open") & is_inbox()
    return {
        "lookahead_norepeat": base_lookahead & ~_c("rec"),
        "lookahead_repeat": base_lookahead & _c("rec") & ~_c("time_sensitive"),
        "clarified_today": _c("actionable") & _c("is_open") & is_next_action() & (_c("modified_date") == today),
        "done_today": (_c("actionable") & _c("is_closed") & _c("class").isin("next action", "inbox")
                       & (_c("modified_date") == today)),
        "inbox": inbox,
        "overdue_today": (_c("actionable") & _c("is_open") & _c("class").isin("inbox", "next action")
                          & (_c("due_date") == yesterday) & (_c("due_date") < today)),
        "priority_clarify": inbox & _c("todo_title").contains("clarifytoday"),
        "closed_clarification": _c("is_closed") & _c("is_task") & is_inbox(),
        "closed_deep_work": _c("is_closed") & _c("is_task") & is_next_action(),
    }


def count_if(cond: Column, name: str) -> Column:
    return F.count(F.when(cond, F.col("todo_id"))).alias(name)


def metric_summary(view: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    conds = metric_conditions(settings)
    return classify(view, settings).agg(*[count_if(c, n) for n, c in conds.items()])


# --- per-task classifications ---------------------------------------------

def tag_classes(view: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return classify(view, settings).select("todo_id", "class", "is_task", "is_active", "actionable")


def planning_classes(view: DataFrame) -> DataFrame:
    plan = T.planning_class(F.col("todo_status"), F.col("todo_createdtime"), F.col("todo_duedate"),
                            F.col("todo_completedtime"))
    return view.select("todo_id", plan.alias("plan"))


def overdue_tasks(view: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    due = F.to_date("todo_duedate")
    return view.filter(due < F.lit(settings.today)).select("todo_id", "todo_status", due.alias("due_date"))


def time_sensitive_tasks(view: DataFrame) -> DataFrame:
    return view.select("todo_id", T.is_time_sensitive(F.col("todo_duedate")).alias("time_sensitive"))


def repeat_labels(view: DataFrame) -> DataFrame:
    rep = F.coalesce(F.col("is_repeat"), F.lit(False))
    return view.select("todo_id", rep.alias("is_repeat"), T.repeat_label(rep).alias("repeat_label"),
                       T.repeat_frequency(F.col("todo_repeatflag")).alias("frequency"))


def task_links(tasks: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Deep link per task from its list id (NULL written as 'default') and id."""
    return tasks.select("todo_id", link(F.col("todo_projectid"), F.col("todo_id"), settings).alias("link"))


def link(list_id: Column, task_id: Column, settings: Settings = DEFAULT) -> Column:
    return F.concat(F.lit(settings.link_prefix), F.coalesce(list_id, F.lit("default")), F.lit("/tasks/"), task_id)


def open_loops_count(tasks: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Newlines followed by an ASCII letter or digit in the open-loops note."""
    note = tasks.filter(F.col("todo_id") == settings.open_loops_note_id)
    return note.agg(F.max(F.regexp_count(F.col("todo_content"), F.lit(r"\n[A-Za-z0-9]")))
                    .cast("int").alias("open_loops"))


# --- lists of tasks ---------------------------------------------------------

def recently_modified(view: DataFrame, settings: Settings = DEFAULT, limit: int | None = None) -> DataFrame:
    rows = (view.filter((F.to_date("todo_modifiedtime") == F.lit(settings.today))
                        & F.col("lookahead_flag") & (F.col("todo_id") != settings.open_loops_note_id))
                .select("todo_id", "todo_title", "list_name", "todo_modifiedtime")
                .orderBy(F.col("todo_modifiedtime").desc(), F.col("todo_id")))
    return rows.limit(limit) if limit else rows


def timed_agenda(view: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Today's open, recurring, time-sensitive tasks numbered by due time."""
    rows = classify(view, settings).filter(
        F.col("is_open") & F.col("rec") & F.col("time_sensitive") & (F.col("due_date") == F.lit(settings.today)))
    numbered = number_rows(rows.select("todo_id", "todo_title", "todo_duedate"), ["todo_duedate", "todo_id"])
    return numbered.select("position", "todo_id", "todo_title", "todo_duedate").orderBy("position")


def scheduled_tasks(view: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    due, done = F.col("todo_duedate"), F.col("todo_completedtime")
    rows = view.filter(
        (F.col("todo_kind") == "TEXT") & (F.year(due) != 1900) & (F.year(done) == 1900)
        & F.coalesce(F.col("list_isactive"), F.lit(False))
        & ~F.col("folder_name").isin(*settings.parked_folders)
        & ~F.col("list_name").contains(settings.tickler_list_marker))
    return (rows.select("todo_id", "todo_duedate", "folder_name", "list_name", "todo_title")
                .orderBy("todo_duedate", "folder_name", "list_name", "todo_id"))


# --- daily counts -----------------------------------------------------------

def daily_counts(view: DataFrame, time_col: str, date_name: str, count_name: str) -> DataFrame:
    """Tasks per (folder, list, day of ``time_col``) with the latest time and
    the time zone of the row holding it (ties: greatest task id)."""
    ts = F.col(time_col)
    rows = view.filter(ts.isNotNull() & (F.year(ts) != 1900))
    day = F.to_date(ts)
    grouped = rows.groupBy(
        F.coalesce("folder_name", F.lit("Default")).alias("folder_name"),
        F.coalesce("list_name", F.lit("Inbox")).alias("list_name"),
        day.alias(date_name),
    ).agg(
        F.count(F.lit(1)).alias(count_name),
        F.max(ts).alias("latest"),
        F.max_by(F.col("todo_timezone"), F.struct(ts, F.col("todo_id"))).alias("timezone"),
    )
    d = F.col(date_name)
    return grouped.select(
        "folder_name", "list_name", date_name, count_name, "latest", "timezone",
        F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day"),
        F.concat_ws("-", F.year(d), F.month(d), F.dayofmonth(d)).alias("label"))


def daily_created(view: DataFrame) -> DataFrame:
    return daily_counts(view, "todo_createdtime", "created_date", "tasks_created")


def daily_completed(view: DataFrame) -> DataFrame:
    return daily_counts(view, "todo_completedtime", "completed_date", "tasks_completed")


def daily_modified(view: DataFrame) -> DataFrame:
    return daily_counts(view, "todo_modifiedtime", "modified_date", "tasks_active")


def daily_created_distinct_lists_approx(view: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per creation day: exact task count and an approximate count of
    distinct lists (HyperLogLog++ with relative standard deviation ``rsd``)."""
    ts = F.col("todo_createdtime")
    rows = view.filter(ts.isNotNull() & (F.year(ts) != 1900))
    return rows.groupBy(F.to_date(ts).alias("created_date")).agg(
        F.count(F.lit(1)).alias("tasks_created"),
        F.approx_count_distinct("list_name", rsd).alias("distinct_lists"))


# --- period and segment counts ---------------------------------------------

def relative_periods(settings: Settings = DEFAULT) -> list[tuple[str, dt.date, dt.date]]:
    """Inclusive local date bounds of the dashboard's relative periods."""
    today = settings.today
    monday = today - dt.timedelta(days=today.weekday())
    return [
        ("past_7_days", today - dt.timedelta(days=7), today),
        ("next_7_days", today, today + dt.timedelta(days=7)),
        ("this_week", monday, monday + dt.timedelta(days=6)),
        ("next_0_days", today, today),
    ]


def relative_period_counts(view: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    due = F.to_date("todo_duedate")
    periods = relative_periods(settings)
    counts = view.agg(*[count_if(due.between(F.lit(lo), F.lit(hi)), name) for name, lo, hi in periods])
    stack = ", ".join(f"'{name}', {name}" for name, _, _ in periods)
    return counts.selectExpr(f"stack({len(periods)}, {stack}) as (period, task_count)")


def segment_conditions(settings: Settings = DEFAULT) -> dict[str, Column]:
    folder = F.col("folder_name")
    return {
        "work_folder": folder == settings.work_folder,
        "other_folders": ~F.coalesce(folder == settings.work_folder, F.lit(False)),
        "weekdays": F.dayofweek(F.to_date("todo_duedate")).between(2, 6),
        "timed": T.is_time_sensitive(F.col("todo_duedate")),
        "untimed": ~T.is_time_sensitive(F.col("todo_duedate")),
        "active_habits": F.coalesce(F.col("habit_active"), F.lit(False)),
    }


def segment_report(view: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    conds = segment_conditions(settings)
    counts = view.agg(*[count_if(c, n) for n, c in conds.items()])
    stack = ", ".join(f"'{n}', {n}" for n in conds)
    return counts.selectExpr(f"stack({len(conds)}, {stack}) as (segment, task_count)")


# --- basic measures ---------------------------------------------------------

def basic_measures(view: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return view.agg(
        F.count("todo_tags").alias("tag_rows"),
        F.count("todo_status").alias("status_rows"),
        F.count("todo_id").alias("task_count"),
        F.count("list_name").alias("list_rows"),
        F.count_distinct("list_name").alias("distinct_lists"),
        F.max("todo_modifiedtime").alias("latest_modified"),
        F.max(F.when(F.col("folder_name") == settings.work_folder, F.col("folder_name"))).alias("work_folder"),
    )


# --- streak cells -----------------------------------------------------------

def _mean(col: str) -> Column:
    return F.avg(F.col(col).cast("double"))


def _exact_mean_2dp(col: str) -> Column:
    """Mean rounded half up to two places, computed in decimals."""
    total = F.sum(F.col(col).cast("decimal(38,0)"))
    n = F.count(F.col(col)).cast("decimal(38,0)")
    return F.round(F.try_divide(total, n), 2).cast("decimal(10,2)")


def habit_cell(avg_done: Column, avg_missed: Column, avg_done_2dp: Column) -> Column:
    """Heat-map symbol: a miss, an empty cell, or done with its mean streak."""
    return (F.when(avg_missed > 0, F.lit("❌"))
             .when((avg_done == 0) & (avg_missed == 0), F.lit("⏺️"))
             .when(avg_done > 0, F.concat(F.lit("✅ "), avg_done_2dp.cast("string")))
             .otherwise(F.lit(" ")))


def streak_averages(fact: DataFrame) -> DataFrame:
    rows = fact.filter(F.col("max_streak").isNotNull())
    grouped = rows.groupBy("series_id").agg(
        _mean("max_streak").alias("avg_max"), _mean("attempts").alias("avg_attempts"),
        _mean("done_streak").alias("avg_done"), _mean("missed_streak").alias("avg_missed"),
        _exact_mean_2dp("done_streak").alias("_done_2dp"))
    return grouped.select("series_id", "avg_max", "avg_attempts", "avg_done", "avg_missed",
                          habit_cell(F.col("avg_done"), F.col("avg_missed"), F.col("_done_2dp")).alias("cell"))


def habit_heatmap(view: DataFrame, settings: Settings = DEFAULT, days_back: int = 3) -> DataFrame:
    """Habit cells of active habits by 20-character title and due day."""
    due = F.to_date("todo_duedate")
    lo = settings.today - dt.timedelta(days=days_back)
    rows = view.filter(F.coalesce(F.col("habit_active"), F.lit(False))
                       & due.between(F.lit(lo), F.lit(settings.today)))
    grouped = rows.groupBy(F.substring("todo_title", 1, 20).alias("title"), "attempts", "max_streak", "warning",
                           due.alias("due_date")).agg(
        _mean("done_streak").alias("_avg_done"), _mean("missed_streak").alias("_avg_missed"),
        _exact_mean_2dp("done_streak").alias("_done_2dp"))
    d = F.col("due_date")
    return grouped.select("title", "attempts", "max_streak", "warning", "due_date",
                          F.weekofyear(d).alias("week"), F.date_format(d, "EEEE").alias("weekday"),
                          habit_cell(F.col("_avg_done"), F.col("_avg_missed"), F.col("_done_2dp")).alias("cell"))


# --- dashboard tiles ----------------------------------------------------------

def workflow_funnel(view: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    conds = metric_conditions(settings)
    rows = classify(view, settings).filter(F.col("class").isin("inbox", "next action"))
    grouped = rows.groupBy("class", "todo_status").agg(
        count_if(conds["inbox"], "_inbox"), count_if(conds["clarified_today"], "_clarified"),
        count_if(conds["done_today"], "_done"))
    status, cls = F.col("todo_status"), F.col("class")
    label = (F.when((status == OPEN) & (cls == "inbox"), "to clarify")
              .when((status == OPEN) & (cls == "next action"), "clarified")
              .when(status == DONE, "done").when(status == MISSED, "wont do"))
    value = (F.when((status == OPEN) & (cls == "inbox"), F.col("_inbox"))
              .when((status == OPEN) & (cls == "next action"), F.col("_clarified"))
              .otherwise(F.col("_done")))
    return (grouped.select("class", "todo_status", label.alias("label"), value.alias("value"))
                   .filter(F.col("value") > 0).orderBy("label", "class", "todo_status"))


def inbox_by_list(view: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    conds = metric_conditions(settings)
    rows = classify(view, settings).filter(
        F.coalesce(F.col("list_isactive"), F.lit(False)) & (F.col("folder_name") != settings.work_folder))
    per_list = rows.groupBy("list_name").agg(count_if(conds["inbox"], "inbox")).filter(F.col("inbox") > 0)
    # The number of lists is one scalar: count it once and attach it as a literal.
    lists_to_go = per_list.count()
    return per_list.select("list_name", "inbox", F.lit(lists_to_go).cast("bigint").alias("lists_to_go")).orderBy(
        F.col("inbox").desc(), "list_name")


def attention_summary(view: DataFrame, tasks: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    conds = metric_conditions(settings)
    m = classify(view, settings).agg(count_if(conds["overdue_today"], "overdue_today"),
                                     count_if(conds["priority_clarify"], "priority_clarify"))
    loops = open_loops_count(tasks, settings)
    # Two one-row aggregates combined by a union and a second aggregation.
    row = (m.select("overdue_today", "priority_clarify", F.lit(None).cast("int").alias("open_loops"))
            .unionByName(loops.select(F.lit(None).cast("bigint").alias("overdue_today"),
                                      F.lit(None).cast("bigint").alias("priority_clarify"), "open_loops"))
            .agg(F.max("overdue_today").alias("overdue_today"), F.max("priority_clarify").alias("priority_clarify"),
                 F.max("open_loops").alias("open_loops")))
    summary = F.when(F.col("open_loops").isNotNull(), F.concat_ws(
        "-", F.col("overdue_today").cast("string"), F.col("priority_clarify").cast("string"),
        F.col("open_loops").cast("string")))
    return row.select("overdue_today", "priority_clarify", "open_loops", summary.alias("summary"))


def due_today_breakdown(view: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    rows = view.filter((F.to_date("todo_duedate") == F.lit(settings.today)) & (F.col("list_name") != "default"))
    plan = T.planning_class(F.col("todo_status"), F.col("todo_createdtime"), F.col("todo_duedate"),
                            F.col("todo_completedtime"))
    rep = T.repeat_label(F.col("is_repeat"))
    return rows.groupBy(F.col("status_label"), plan.alias("plan"), rep.alias("repeat_label")).agg(
        F.count("todo_id").alias("task_count"))


def lists_due_today(view: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    rows = view.filter((F.col("todo_status") == OPEN) & (F.to_date("todo_duedate") == F.lit(settings.today)))
    return rows.agg(F.count_distinct("list_name").alias("list_count"))


def lists_due_today_approx(view: DataFrame, settings: Settings = DEFAULT, rsd: float = 0.01) -> DataFrame:
    """As ``lists_due_today`` with a HyperLogLog++ estimate (fixed memory)."""
    rows = view.filter((F.col("todo_status") == OPEN) & (F.to_date("todo_duedate") == F.lit(settings.today)))
    return rows.agg(F.approx_count_distinct("list_name", rsd).alias("list_count"))


def upcoming_workload(view: DataFrame, settings: Settings = DEFAULT, weeks_ahead: int = 8) -> DataFrame:
    """One-off and recurring work due per day, this week and the next
    ``weeks_ahead``; zero-filled from a day spine so the weekly mean counts
    empty days. The spine is fixed-size (7 × (weeks_ahead + 1) days)."""
    conds = metric_conditions(settings)
    today = settings.today
    first = today - dt.timedelta(days=today.weekday())
    last = first + dt.timedelta(days=7 * (weeks_ahead + 1) - 1)
    rows = classify(view, settings).filter(~F.col("todo_tags").contains("habit"))
    per_day = rows.filter(F.col("due_date").between(F.lit(first), F.lit(last))).groupBy(
        F.col("due_date").alias("day")).agg(count_if(conds["lookahead_norepeat"], "norepeat"),
                                            count_if(conds["lookahead_repeat"], "repeat"))
    spine = view.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    days = F.broadcast(spine).join(per_day, "day", "left").select(
        "day", F.weekofyear("day").alias("week"),
        F.coalesce("norepeat", F.lit(0)).cast("bigint").alias("norepeat"),
        F.coalesce("repeat", F.lit(0)).cast("bigint").alias("repeat"))
    days = days.withColumn("total", F.col("norepeat") + F.col("repeat"))
    wk = Window.partitionBy(week_start(F.col("day")))
    return days.select("day", "week", "norepeat", "repeat", "total",
                       F.avg(F.col("total").cast("double")).over(wk).alias("week_mean"),
                       F.count(F.when(F.col("total") > 0, 1)).over(wk).alias("busy_days")).orderBy("day")


def activity_dates(view: DataFrame) -> DataFrame:
    """Completion date, else due date (1900 and NULL skipped), and its year."""
    done, due = F.to_date("todo_completedtime"), F.to_date("todo_duedate")
    act = F.coalesce(F.when(F.year(done) != 1900, done), F.when(F.year(due) != 1900, due))
    return view.select("todo_id", act.alias("activity_date"),
                       F.coalesce(F.year(act), F.lit(0)).cast("int").alias("activity_year_key"),
                       "status_label")


def daily_throughput(view: DataFrame, settings: Settings = DEFAULT, back: int = 3, ahead: int = 1) -> DataFrame:
    act = activity_dates(view)
    lo, hi = settings.today - dt.timedelta(days=back), settings.today + dt.timedelta(days=ahead)
    rows = act.filter(F.col("activity_date").between(F.lit(lo), F.lit(hi)))
    grouped = rows.groupBy("status_label", "activity_date").agg(F.count("todo_id").alias("task_count"))
    return grouped.select("status_label", "activity_date", F.date_format("activity_date", "EEEE").alias("weekday"),
                          "task_count")


def weekly_throughput(view: DataFrame, settings: Settings = DEFAULT, back: int = 2, ahead: int = 1) -> DataFrame:
    act = activity_dates(view).withColumn("week_start", week_start(F.col("activity_date")))
    monday = settings.today - dt.timedelta(days=settings.today.weekday())
    lo, hi = monday - dt.timedelta(weeks=back), monday + dt.timedelta(weeks=ahead)
    rows = act.filter(F.col("week_start").between(F.lit(lo), F.lit(hi)))
    return rows.groupBy("status_label", "week_start").agg(F.count("todo_id").alias("task_count"))


def accomplishments(view: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    conds = metric_conditions(settings)
    yesterday = settings.today - dt.timedelta(days=1)
    rows = classify(view, settings).filter(
        F.col("is_closed") & ~F.col("todo_tags").contains("tickler")
        & F.col("completed_date").between(F.lit(yesterday), F.lit(settings.today)))
    icon = F.when(F.col("todo_status") == DONE, "✅").otherwise("❌")
    grouped = rows.groupBy("folder_name", F.substring("list_name", 1, 15).alias("list"),
                           F.substring("todo_title", 1, 35).alias("title"), "completed_date",
                           icon.alias("icon")).agg(
        count_if(conds["closed_clarification"], "closed_clarification"),
        count_if(conds["closed_deep_work"], "closed_deep_work"),
        F.max("todo_modifiedtime").alias("latest_modified"))
    mood = (F.when(F.col("closed_clarification") > F.col("closed_deep_work"), F.lit("🧃"))
             .when(F.col("closed_clarification") < F.col("closed_deep_work"), F.lit("🥩")))
    label = F.when((F.col("folder_name") == settings.work_folder) & mood.isNotNull(),
                   F.concat(F.lit("💼"), mood)).otherwise(mood)
    return grouped.withColumn("label", label).orderBy(F.col("latest_modified").desc(), "folder_name", "list",
                                                      "title", "completed_date", "icon")


def tag_backlog(stage: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    tags = F.col("todo_tags")
    rows = stage.filter((F.col("todo_status") == OPEN) & (F.col("todo_kind") == "TEXT")
                        & ~F.col("folder_name").isin(*settings.parked_folders))
    counts = rows.agg(
        F.count(F.when(tags.contains("clarifyme"), 1)).alias("clarifyme_count"),
        F.count(F.when(tags == "default", 1)).alias("untagged_count"),
        F.count(F.when(tags.contains("@"), 1)).alias("context_count"),
        F.count(F.when(tags.contains("someday"), 1)).alias("someday_count"),
        F.count(F.when(tags.like("%waiting_for%"), 1)).alias("waiting_count"))
    c = F.col("clarifyme_count").cast("decimal(38,0)")
    n = (F.col("untagged_count") + F.col("context_count")).cast("decimal(38,0)")
    score = F.round(F.lit(100) - F.try_divide(F.lit(100) * c, c + n), 2).cast("decimal(10,2)")
    return counts.select("*", F.when((c + n) > 0, score).alias("score"))


# A whole text that is one list of quoted or bare items.
_ITEM = r"""(?:'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+"|[^\s'",\[\]]++)"""
TAG_LIST = rf"(?s)^\s*\[\s*(?:{_ITEM}(?:\s*,\s*{_ITEM})*+)?\s*\]\s*$"


def task_tags(tasks: DataFrame) -> DataFrame:
    """One row per (task, position, tag) of the list-like tags text.

    The text is read as a JSON array that may use single quotes; a value that
    does not parse, or an empty list, gives no rows. Tags keep case and inner
    spaces.
    """
    whole = F.when(F.col("todo_tags").rlike(TAG_LIST), F.col("todo_tags"))
    parsed = F.from_json(whole, "array<string>", {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})
    return (tasks.select("todo_id", F.posexplode(parsed).alias("position", "tag"))
                 .select("todo_id", F.col("position").cast("int"), "tag"))


def habit_heatmap_grid(view: DataFrame, settings: Settings = DEFAULT, days_back: int = 3) -> DataFrame:
    """The heat map as a grid: one row per habit (title, attempts, longest
    streak, warning) and one cell column per day, oldest first.

    The days are passed to ``pivot`` explicitly, so Spark needs no extra pass
    to find them and the output schema is fixed by the period.
    """
    cells = habit_heatmap(view, settings, days_back)
    days = [settings.today - dt.timedelta(days=n) for n in range(days_back, -1, -1)]
    grid = (cells.groupBy("title", "attempts", "max_streak", "warning")
                 .pivot("due_date", days).agg(F.first("cell")))
    return grid.select("title", "attempts", "max_streak", "warning",
                       *[F.col(str(d)).alias(f"day_{d:%Y%m%d}") for d in days])


def backlog_history(stage: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Tasks created, closed and still open in each folder on every day up to today.

    Counted are staged tasks with a known creation day and, if closed, a known
    completion time. A task that closed before it was created closes on its
    creation day. Events are added up per folder and day first, so the running
    balance only passes over days.
    """
    known = lambda c: F.year(c) != MISSING_TS.year
    created, completed = F.to_date("todo_createdtime"), F.to_date("todo_completedtime")
    closed = F.col("todo_status").isin("2", "-1") & known("todo_completedtime")
    tasks = stage.where(known("todo_createdtime") & (created <= F.lit(settings.today)) & ((F.col("todo_status") == "0") | closed))
    event = lambda day, opens: F.struct(day.alias("day"), F.lit(opens).alias("opens"))
    events = tasks.select("folder_name", F.explode(F.array_compact(F.array(
        event(created, True), F.when(closed, event(F.greatest(created, completed), False))))).alias("e"))
    daily = events.groupBy("folder_name", "e.day").agg(F.count_if("e.opens").alias("created"), F.count_if(~F.col("e.opens")).alias("closed"))
    # One row a folder, so the window that finds the first day of all is small.
    folders = (daily.groupBy("folder_name").agg(F.min("day").alias("first"))
               .withColumn("first", F.min("first").over(Window.partitionBy(F.lit(0)))))
    days = folders.select("folder_name", F.explode(F.sequence("first", F.lit(settings.today))).alias("day"))
    so_far = Window.partitionBy("folder_name").orderBy("day")
    counted = days.join(daily, ["folder_name", "day"], "left").na.fill(0, ["created", "closed"])
    return counted.withColumn("open_tasks", F.sum(F.col("created") - F.col("closed")).over(so_far))


def list_review(lists: DataFrame, current: DataFrame, folders: DataFrame, tasks: DataFrame,
                settings: Settings = DEFAULT) -> DataFrame:
    """Open lists with what needs attention in each, also those without tasks.

    ``current`` holds the ids (``list_id``) of the lists that still exist; the inbox
    always does. Notes and ticklers don't count as tasks. ``closed_last_week`` covers
    the seven days before today, and ``last_activity`` is the latest day up to today on
    which a task was created, changed or completed.
    """
    today, status, due = F.lit(settings.today), F.col("todo_status"), F.to_date("todo_duedate")
    tags, done = F.coalesce("todo_tags", F.lit("default")), F.to_date("todo_completedtime")
    latest = F.greatest(*[F.when(F.to_date(c) <= today, F.to_date(c))
                          for c in ("todo_createdtime", "todo_modifiedtime", "todo_completedtime")])
    counts = {"open_tasks": status == OPEN, "to_clarify": (status == OPEN) & tags.contains("clarifyme"),
              "overdue": (status == OPEN) & (due < today),
              "closed_last_week": status.isin(DONE, MISSED) & done.between(F.date_sub(today, 7), F.date_sub(today, 1))}
    per_list = (tasks.where(T.is_task(F.coalesce("todo_kind", F.lit("default")), tags))
                     .groupBy(F.col("todo_projectid").alias("list_id"))
                     .agg(*[F.count_if(c).alias(name) for name, c in counts.items()], F.max(latest).alias("last_activity")))
    ids = current.select("list_id").where(F.col("list_id") != settings.inbox_id).distinct()
    shown = lists.where(~F.coalesce("list_closed", F.lit(False)))
    shown = shown.join(ids, "list_id", "left_semi").unionByName(shown.where(F.col("list_id") == settings.inbox_id))
    named = shown.join(folders.select(F.col("folder_id").alias("list_groupid"), "folder_name"), "list_groupid", "left")
    return (named.join(per_list, "list_id", "left").na.fill(0, list(counts))
                 .select("list_id", "list_name", "folder_name", *counts, "last_activity"))
