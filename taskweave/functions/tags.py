"""Workflow classification of tasks as column expressions.

Tags arrive as list-like text such as ``['clarified', '@home']``. The
workflow class matches substrings of that text in a fixed order (so the
first matching rule wins); ``_`` in ``waiting_for`` matches any single
character, as in SQL LIKE.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from taskweave.config import DEFAULT, Settings


def clean_tags(tags: Column) -> Column:
    """Tags text without brackets and single quotes, trimmed of spaces."""
    return F.trim(F.translate(tags, "[]'", ""))


def tag_class(tags: Column) -> Column:
    """Workflow class: inbox v1, inbox, next action, someday, waiting for,
    tickler, or else the cleaned tags text."""
    return (F.when(tags.like("%clarifyme%"), "inbox v1")
             .when(tags == "default", "inbox")
             .when(tags.like("%clarified%") | tags.like("%@%"), "next action")
             .when(tags.like("%someday%"), "someday")
             .when(tags.like("%waiting_for%"), "waiting for")
             .when(tags.like("%tickler%"), "tickler")
             .otherwise(clean_tags(tags)))


def is_task(kind: Column, tags: Column) -> Column:
    """Not a note and not a tickler; an unknown result counts as false."""
    return F.coalesce(~((kind == "NOTE") | tags.like("%tickler%")), F.lit(False))


def is_active(folder_name: Column, list_name: Column, settings: Settings = DEFAULT) -> Column:
    """Outside the parked folders and parked lists."""
    return F.coalesce(~folder_name.isin(*settings.parked_folders) & ~list_name.isin(*settings.parked_lists),
                      F.lit(False))


def actionable(list_isactive: Column, task: Column, active: Column) -> Column:
    return F.coalesce(list_isactive, F.lit(False)) & task & active


def planning_class(status: Column, created: Column, due: Column, completed: Column) -> Column:
    """'planned' when an open task was not created on its due day or a closed
    task not on its completion day; otherwise 'unplanned'.

    A third class, 'default', is reserved for statuses that carry a label
    other than undone, done and wont do; the status labels define none, so
    it never occurs.
    """
    c, d, k = F.to_date(created), F.to_date(due), F.to_date(completed)
    return (F.when(((status == "0") & (c != d)) | (status.isin("2", "-1") & (c != k)), "planned")
             .otherwise("unplanned"))


def is_time_sensitive(due: Column) -> Column:
    """False only when the due time is at hh:mm 00:00 (seconds ignored)."""
    return F.when((F.hour(due) == 0) & (F.minute(due) == 0), F.lit(False)).otherwise(F.lit(True))


def repeat_frequency(rule: Column) -> Column:
    """First of DAILY, WEEKLY, MONTHLY, CUSTOM found in the rule, lower-cased."""
    return (F.when(rule.contains("DAILY"), "daily")
             .when(rule.contains("WEEKLY"), "weekly")
             .when(rule.contains("MONTHLY"), "monthly")
             .when(rule.contains("CUSTOM"), "custom")
             .otherwise("default"))


def repeat_label(is_repeat: Column) -> Column:
    return F.when(F.coalesce(is_repeat, F.lit(False)), "repeat").otherwise("")
