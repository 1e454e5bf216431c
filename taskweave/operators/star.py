"""Star schema: staged tasks, dimensions, the look-ahead padded fact and the
wide table.

Dimension keys are deterministic hashes of the dimension-side natural key, so
a fact row and its dimension agree without a key-generation pass. Each
dimension has one unknown member whose key every miss points to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskweave.config import DEFAULT, Settings
from taskweave.functions.cleaning import MISSING_DATE, MISSING_TS, fill_defaults
from taskweave.functions.dates import date_attributes, date_key
from taskweave.functions.keys import surrogate_key
from taskweave.operators import habits
from taskweave.operators.skew import lookup_join, salted_join

STATUS_LABELS = {"0": "undone", "2": "done", "-1": "wont do"}
STATUS_COMMENT = "regardless of archival"


def status_label(status: Column) -> Column:
    """Label of a status code; NULL for codes outside the three known ones."""
    expr = None
    for code, label in STATUS_LABELS.items():
        expr = (F.when(status == code, label) if expr is None else expr.when(status == code, label))
    return expr


def clean_tasks(base: DataFrame) -> DataFrame:
    """Base tasks with every NULL replaced by its type's sentinel."""
    return fill_defaults(base)


def list_folder_lookup(lists: DataFrame, folders: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per list id with its name and its folder's id and name."""
    f = folders.select(F.col("folder_id").alias("list_groupid"), F.col("folder_id").alias("_folder_id"),
                       F.col("folder_name").alias("_folder_name"))
    return (salted_join(lists.select("list_id", "list_name", "list_groupid", "list_closed"), f, ["list_groupid"],
                        "left", "list_id", settings.salt_buckets)
            .select(F.col("list_id").alias("todo_projectid"), F.col("list_id").alias("_list_id"),
                    F.col("list_name").alias("_list_name"), F.col("list_closed").alias("_list_closed"),
                    "_folder_id", "_folder_name"))


STAGE_KEYS = ["list_name", "folder_name", "list_closed", "list_key", "folder_key", "status_key",
              "due_date_key", "created_date_key", "completed_date_key"]


def stage_tasks(base: DataFrame, lists: DataFrame, folders: DataFrame, settings: Settings = DEFAULT,
                measure: bool = False) -> DataFrame:
    """Clean tasks joined to their list and folder, with dimension keys.

    Keys hash the dimension-side ids, so a task whose list or folder is
    unknown points to the unknown member. The list lookup is salted: the
    inbox alone holds about a tenth of all tasks. With ``measure`` it is measured
    first and the tasks, with all their text, are shuffled only if it is large.
    """
    tasks = clean_tasks(base)
    lookup = list_folder_lookup(lists, folders, settings)
    if measure:
        joined = lookup_join(tasks, lookup, ["todo_projectid"], "todo_id", settings.salt_buckets)
    else:
        joined = salted_join(tasks, lookup, ["todo_projectid"], "left", "todo_id", settings.salt_buckets)
    todo_cols = [c for c in tasks.columns]
    return joined.select(
        *todo_cols,
        F.coalesce("_list_name", F.lit("default")).alias("list_name"),
        F.coalesce("_folder_name", F.lit("default")).alias("folder_name"),
        F.coalesce("_list_closed", F.lit(False)).alias("list_closed"),
        surrogate_key(F.coalesce("_list_id", F.lit("default"))).alias("list_key"),
        surrogate_key(F.coalesce("_folder_id", F.lit("default"))).alias("folder_key"),
        surrogate_key(F.col("todo_status")).alias("status_key"),
        date_key(F.col("todo_duedate")).alias("due_date_key"),
        date_key(F.col("todo_createdtime")).alias("created_date_key"),
        date_key(F.col("todo_completedtime")).alias("completed_date_key"),
    )


def dim_statuses(base: DataFrame) -> DataFrame:
    """Observed statuses plus the unknown member 'default'."""
    observed = base.select(F.coalesce("todo_status", F.lit("default")).alias("todo_status")).distinct()
    unknown = base.sparkSession.range(1).select(F.lit("default").alias("todo_status"))
    statuses = observed.unionByName(unknown).distinct()
    label = status_label(F.col("todo_status"))
    return statuses.select(
        surrogate_key(F.col("todo_status")).alias("status_key"), "todo_status",
        label.alias("status_label"),
        F.when(label.isNotNull(), F.lit(STATUS_COMMENT)).alias("status_comment"),
    )


def dim_lists(lists: DataFrame, base: DataFrame) -> DataFrame:
    """Lists that have tasks, dated by their first task, plus an unknown member."""
    first = (base.groupBy(F.col("todo_projectid").alias("list_id"))
                 .agg(F.min(F.coalesce("todo_createdtime", F.lit(MISSING_TS).cast("timestamp_ntz")))
                      .alias("list_createdtime")))
    known = lists.join(first, "list_id", "inner")
    known = fill_defaults(known.select(
        "list_id", "list_name", "list_groupid", "list_closed",
        (~F.coalesce("list_closed", F.lit(False))).alias("list_isactive"), "list_createdtime"))
    unknown = base.sparkSession.range(1).select(
        F.lit("default").alias("list_id"), F.lit("default").alias("list_name"),
        F.lit("default").alias("list_groupid"), F.lit(False).alias("list_closed"),
        F.lit(False).alias("list_isactive"), F.lit(MISSING_TS).cast("timestamp_ntz").alias("list_createdtime"))
    unknown = unknown.join(known.select("list_id"), "list_id", "left_anti")
    return (known.unionByName(unknown)
                 .select(surrogate_key(F.col("list_id")).alias("list_key"), "list_id", "list_name",
                         "list_groupid", "list_closed", "list_isactive", "list_createdtime"))


def dim_folders(folders: DataFrame) -> DataFrame:
    known = fill_defaults(folders)
    unknown = (folders.sparkSession.range(1)
               .select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in folders.schema.fields]))
    unknown = fill_defaults(unknown).withColumn("folder_id", F.lit("default")).withColumn("folder_name", F.lit("default"))
    unknown = unknown.join(known.select("folder_id"), "folder_id", "left_anti")
    all_rows = known.unionByName(unknown)
    return all_rows.select(surrogate_key(F.col("folder_id")).alias("folder_key"), *folders.columns)


def calendar_bounds(stage: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One-row frame with the first and last dated day of the data (whole years),
    widened to cover the look-ahead window."""
    dates = [F.to_date(c) for c in ("todo_duedate", "todo_createdtime", "todo_completedtime",
                                    "todo_startdate", "todo_modifiedtime")]
    real = [F.when(F.year(d) != 1900, d) for d in dates]
    return stage.agg(F.least(*[F.min(d) for d in real]).alias("_lo"),
                     F.greatest(*[F.max(d) for d in real]).alias("_hi"))


def calendar(stage: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Calendar dimension covering every dated day of the tasks and the window,
    built without collecting anything to the driver."""
    b = calendar_bounds(stage, settings)
    lo = F.trunc(F.least(F.coalesce("_lo", F.lit(settings.lookahead_start)), F.lit(settings.lookahead_start)), "year")
    hi = F.make_date(F.year(F.greatest(F.coalesce("_hi", F.lit(settings.lookahead_end)),
                                       F.lit(settings.lookahead_end))), F.lit(12), F.lit(31))
    d = F.col("_d")
    spine = b.select(F.explode(F.sequence(lo, hi)).alias("_d"))
    attrs = date_attributes(d)
    known = spine.select(date_key(d).alias("date_key"), *[v.alias(k) for k, v in attrs.items()])
    unknown_attrs = date_attributes(F.lit(MISSING_DATE))
    unknown = stage.sparkSession.range(1).select(
        surrogate_key(F.lit(None).cast("date")).alias("date_key"),
        *[(F.lit(0) if k.endswith("_key") else v).alias(k) for k, v in unknown_attrs.items()])
    return known.unionByName(unknown.select(*known.columns))


def lookahead_spine(spark, settings: Settings = DEFAULT) -> DataFrame:
    """The look-ahead days: yesterday through today + ``lookahead_days``."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(settings.lookahead_start), F.lit(settings.lookahead_end))).alias("lookahead_date"))


def flag_lookahead(tasks: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Flag tasks due in the look-ahead window and give their day."""
    due = F.to_date("todo_duedate")
    in_window = due.between(F.lit(settings.lookahead_start), F.lit(settings.lookahead_end))
    return tasks.withColumns({"lookahead_date": F.when(in_window, due), "lookahead_flag": in_window})


def pad_lookahead(stage: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Flag tasks due in the look-ahead window and add one placeholder row for
    every window day on which nothing is due.

    The spine has ``lookahead_days + 2`` rows whatever the data size, so it is
    broadcast; the tasks are never shuffled by due date (which would put every
    undated task on the 1900 key).
    """
    tasks = flag_lookahead(stage, settings)
    due_days = tasks.filter(F.col("lookahead_flag")).groupBy("lookahead_date").agg(F.lit(1).alias("_x"))
    spine = lookahead_spine(stage.sparkSession, settings)
    empty = F.broadcast(spine).join(due_days.select("lookahead_date"), "lookahead_date", "left_anti")
    fill = {c: F.lit(None).cast(t) for c, t in tasks.dtypes if c not in ("lookahead_date", "lookahead_flag")}
    placeholders = empty.select(*[fill[c].alias(c) if c in fill else F.col(c) for c in tasks.columns
                                  if c != "lookahead_flag"], F.lit(True).alias("lookahead_flag"))
    return tasks.unionByName(placeholders.select(*tasks.columns))


HABIT_FACT_COLUMNS = ["series_id", "done_streak", "missed_streak", "max_streak", "attempts", "warning",
                      "habit_active", "done_run_count", "current_done_bucket", "current_missed_bucket"]


def task_fact(stage: DataFrame, occurrences: DataFrame, streaks: DataFrame,
              settings: Settings = DEFAULT) -> DataFrame:
    """Stage rows with the recurring flag and habit statistics (NULL for other
    tasks), padded with look-ahead placeholders. Every join is keyed by the
    unique task id, so none of them is skewed. Tasks that cannot be an occurrence
    take no part in the join, so their text isn't shuffled."""
    habit = (occurrences.select("todo_id", "is_repeat")
             .join(streaks.select("todo_id", *HABIT_FACT_COLUMNS), "todo_id", "left"))
    recurring = F.coalesce(habits.may_recur(), F.lit(False))
    with_habits = stage.filter(recurring).join(habit, "todo_id", "left")
    others = stage.filter(~recurring)
    return pad_lookahead(with_habits.unionByName(others, allowMissingColumns=True), settings)


FACT_COLUMNS = ["todo_id", "lookahead_date", "lookahead_flag", "todo_status", "todo_duedate", "list_name",
                "folder_name", "done_streak", "missed_streak", "max_streak", "attempts", "warning",
                "habit_active"]


def wide_table(fact: DataFrame, lists: DataFrame, folders: DataFrame, statuses: DataFrame,
               settings: Settings = DEFAULT) -> DataFrame:
    """Fact joined to list, folder and status dimensions, with calendar
    attributes for the start, due, completed and created dates (prefixed).

    Dimension lookups are left joins that move the fact only for a large dimension (placeholders survive with NULL
    attributes); calendar attributes are computed, not joined.
    """
    l_dim = lists.drop("list_name").withColumnRenamed("list_key", "_lk")
    f_dim = folders.drop("folder_name").withColumnRenamed("folder_key", "_fk")
    s_dim = statuses.drop("todo_status").withColumnRenamed("status_key", "_sk")
    spread = F.coalesce(F.col("todo_id"), F.col("lookahead_date").cast("string"))
    rows = fact.drop("list_closed").withColumns({"_lk": F.col("list_key"), "_fk": F.col("folder_key"), "_sk": F.col("status_key"),
                             "_spread": spread})
    for dim, key in ((l_dim, "_lk"), (f_dim, "_fk"), (s_dim, "_sk")):
        rows = lookup_join(rows, dim, [key], "_spread", settings.salt_buckets)
    roles = {"start": "todo_startdate", "due": "todo_duedate", "completed": "todo_completedtime",
             "created": "todo_createdtime"}
    cal = []
    for prefix, col in roles.items():
        d = F.to_date(col)
        known = F.year(d) != 1900
        for name, expr in date_attributes(d).items():
            cal.append(F.when(known, expr).alias(f"{prefix}_{name}"))
    return rows.drop("_lk", "_fk", "_sk", "_spread").select("*", *cal)
