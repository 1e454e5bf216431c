"""What arriving changes did to each task, field by field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskweave import schemas
from taskweave.config import DEFAULT, Settings
from taskweave.functions.cleaning import null_token, parse_time
from taskweave.operators.base import RECOVERED
from taskweave.operators.ordered import ordered_scan
from taskweave.operators.refresh import typed_changes

#: Task columns whose changes are logged unless others are named.
LOGGED = ("todo_title", "todo_content", "todo_projectid", "todo_tags", "todo_priority", "todo_status", "todo_duedate",
          "todo_completedtime", "todo_deleted")


def _one_row_each(changes: DataFrame) -> DataFrame:
    """One raw row per task, modification time and etag, with its earliest arrival.

    Of rows that differ otherwise, the one with the greatest values stays, compared
    column by column. The aggregation combines repeats before the shuffle.
    """
    raw = F.struct(*schemas.TASK_COLUMNS)
    version = [F.col("id"), parse_time(null_token(F.col("modifiedtime"))).alias("_m"), null_token(F.col("etag")).alias("_e")]
    return (changes.groupBy(*version).agg(F.max(raw).alias("_row"), F.min("arrived_at").alias("arrived_at"))
                   .select("_row.*", "arrived_at"))


def _text(df: DataFrame, name: str) -> Column:
    """A column as text; times always with three decimals."""
    text = F.col(name).cast("string")
    if not df.schema[name].dataType.typeName().startswith("timestamp"):
        return text
    return F.concat(F.left(text, F.lit(19)), F.lit("."), F.rpad(F.substring(text, 21, 3), 3, "0"))


def task_change_log(tasks: DataFrame, changes: DataFrame, columns: tuple[str, ...] = LOGGED,
                    settings: Settings = DEFAULT) -> DataFrame:
    """One row per version in ``changes`` and column that it changed, with old and new value.

    A task starts from its row in ``tasks``, and its versions follow by modification
    time, then etag, missing ones first. Versions that are no newer than that row are
    left out, unless the row was recovered from history. The first version of a task
    that ``tasks`` lacks gives one row for its id. NULL equals NULL; case and spaces
    count. Rows that arrive again, in any order, change nothing.
    """
    arrived = typed_changes(_one_row_each(changes), settings)
    version = ["todo_id", "todo_modifiedtime", "todo_etag"]
    values = lambda df: F.struct(*[_text(df, c).alias(c) for c in columns]).alias("_values")
    versions = arrived.select(*version, "arrived_at", values(arrived), F.lit(True).alias("_change"))
    start = (tasks.join(arrived.select("todo_id").distinct(), "todo_id", "left_semi")
                  .select(*version, F.lit(None).cast("timestamp_ntz").alias("arrived_at"), values(tasks),
                          F.lit(False).alias("_change"), RECOVERED))
    order = F.struct("todo_modifiedtime", "todo_etag")
    # At most one start row a task: the newest version that changes have to beat.
    beaten = start.where(~F.col(RECOVERED)).select("todo_id", order.alias("_start"))
    newer = (versions.join(beaten, "todo_id", "left")
                     .where(F.col("_start").isNull() | (order > F.col("_start"))).drop("_start"))
    steps = ordered_scan(start.drop(RECOVERED).unionByName(newer), ["todo_id"], ["_change", "todo_modifiedtime", "todo_etag"],
                         previous={"_before": F.col("_values")}, blocks=settings.scan_blocks).where("_change")
    entry = lambda name, old, new: F.struct(F.lit(name).alias("column_name"), old.alias("old_value"), new.alias("new_value"))
    differing = F.filter(F.array(*[entry(c, F.col(f"_before.{c}"), F.col(f"_values.{c}")) for c in columns]),
                         lambda e: ~e["old_value"].eqNullSafe(e["new_value"]))
    created = F.array(entry("todo_id", F.lit(None).cast("string"), F.col("todo_id")))
    return (steps.select(*version, "arrived_at", F.explode(F.when(F.col("_before").isNull(), created).otherwise(differing)).alias("_e"))
                 .select(*version, "_e.column_name", "_e.old_value", "_e.new_value", "arrived_at"))
