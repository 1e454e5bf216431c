"""The warehouse of one data set, as lazily built DataFrames.

``Warehouse`` composes the layers (raw extracts → base → stage → habits →
dimensions → fact → reporting views) as one logical plan per request. With
``materialize`` the base tasks are written as a table once and read back by the
layers above, which read them several times; without it nothing is written and
Catalyst prunes the columns that a report does not use.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskweave.config import DEFAULT, Settings
from taskweave.operators import base, habits, search, star
from taskweave.operators.skew import salted_join
from taskweave.sources.extracts import Inputs
from taskweave.sources.tables import stored_copy


class Warehouse:
    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULT, fmt: str = "parquet",
                 materialize: bool = True):
        self.spark = spark
        self.settings = settings
        self.inputs = Inputs(spark, folder, fmt)
        self.materialize = materialize
        self._overrides: dict[str, DataFrame] = {}

    def override(self, name: str, df: DataFrame) -> "Warehouse":
        """Use ``df`` for layer ``name`` (e.g. a stored or refreshed base table)."""
        self._overrides[name] = df
        self.__dict__.pop(name, None)
        return self

    # The layer that several others read, each more than once.
    STORED = ("base_tasks",)

    def _get(self, name, build):
        """An override, else the built layer, stored as a table when it is
        one of ``STORED`` and ``materialize`` is set."""
        if name in self._overrides:
            return self._overrides[name]
        df = build()
        return stored_copy(df, name) if self.materialize and name in self.STORED else df

    # --- base -------------------------------------------------------------
    @cached_property
    def base_tasks(self) -> DataFrame:
        return self._get("base_tasks", lambda: self.built_tasks(measure=self.materialize))

    def built_tasks(self, measure: bool = True) -> DataFrame:
        """Base tasks built from the extracts. With ``measure``, for tables that are
        written, a small job runs first so that few task texts are shuffled."""
        if "base_tasks" in self._overrides:
            return self._overrides["base_tasks"]
        return base.base_tasks(self.inputs.extract("task"), self.inputs.history("task"), self.settings, measure)

    @cached_property
    def base_lists(self) -> DataFrame:
        return self._get("base_lists", lambda: base.base_lists(
            self.inputs.extract("list"), self.inputs.history("list"), self.settings))

    @cached_property
    def base_folders(self) -> DataFrame:
        return self._get("base_folders", lambda: base.base_folders(
            self.inputs.extract("folder"), self.inputs.history("folder"), self.settings))

    # --- stage and dimensions ---------------------------------------------
    @cached_property
    def clean_tasks(self) -> DataFrame:
        return star.clean_tasks(self.base_tasks)

    @cached_property
    def stage(self) -> DataFrame:
        return self._get("stage", lambda: star.stage_tasks(
            self.base_tasks, self.base_lists, self.base_folders, self.settings,
            measure=self.materialize or "base_tasks" in self._overrides))

    @cached_property
    def dim_statuses(self) -> DataFrame:
        return star.dim_statuses(self.base_tasks)

    @cached_property
    def dim_lists(self) -> DataFrame:
        return star.dim_lists(self.base_lists, self.base_tasks)

    @cached_property
    def dim_folders(self) -> DataFrame:
        return star.dim_folders(self.base_folders)

    @cached_property
    def dim_dates(self) -> DataFrame:
        return star.calendar(self.stage, self.settings)

    # --- habits -------------------------------------------------------------
    @cached_property
    def occurrences(self) -> DataFrame:
        return habits.habit_occurrences(self.clean_tasks, self.settings)

    @cached_property
    def buckets(self) -> DataFrame:
        return habits.habit_buckets(self.occurrences, self.settings)

    @cached_property
    def streaks(self) -> DataFrame:
        return self._get("streaks", lambda: habits.habit_streaks(
            self.occurrences, self.settings, keep=["todo_status", "done_bucket", "missed_bucket"]))

    # --- fact and views -----------------------------------------------------
    @cached_property
    def fact(self) -> DataFrame:
        return self._get("fact", lambda: star.task_fact(self.stage, self.occurrences, self.streaks, self.settings))

    @cached_property
    def padded(self) -> DataFrame:
        """Fact rows without habit statistics: staged tasks and look-ahead placeholders."""
        return star.pad_lookahead(self.stage, self.settings)

    @cached_property
    def ordered_postings(self) -> DataFrame:
        """Search postings range-partitioned and sorted by lexeme and task, so a
        lookup of a few lexemes reads only the row groups whose statistics cover
        them, and a common lexeme spreads over many partitions."""
        built = search.search_postings(self.stage, self.settings)
        return (built.repartitionByRange("lexeme", "todo_id")
                     .sortWithinPartitions("lexeme", "todo_id", "weight"))

    @cached_property
    def postings(self) -> DataFrame:
        """Search postings as a stored table."""
        if "postings" in self._overrides:
            return self._overrides["postings"]
        return stored_copy(self.ordered_postings, "search_postings")

    def _described(self, rows: DataFrame) -> DataFrame:
        """Task rows with the list and status attributes reports filter on:
        ``list_isactive`` and ``status_label``."""
        lists = self.dim_lists.select(F.col("list_key"), "list_isactive", "list_closed")
        viewed = salted_join(rows, lists, ["list_key"], "left", "todo_id", self.settings.salt_buckets)
        return viewed.withColumn("status_label", star.status_label(F.col("todo_status")))

    @cached_property
    def plain_view(self) -> DataFrame:
        """Staged tasks for reports, without any habit column."""
        return self._described(star.flag_lookahead(self.stage, self.settings))

    @cached_property
    def repeat_view(self) -> DataFrame:
        """Staged tasks for reports, with the recurring flag."""
        return self.plain_view.join(self.occurrences.select("todo_id", "is_repeat"), "todo_id", "left")

    @cached_property
    def tasks_view(self) -> DataFrame:
        """Fact task rows (no placeholders) for reports, with habit statistics."""
        return self._described(self.fact.filter(F.col("todo_id").isNotNull()))

    @cached_property
    def wide(self) -> DataFrame:
        return star.wide_table(self.fact, self.dim_lists, self.dim_folders, self.dim_statuses, self.settings)
