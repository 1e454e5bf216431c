"""The whole build as one entry point.

Runs, in dependency order, the snapshots, base tables, staging, habits,
dimensions, fact (placeholders regenerated, never accumulated), search
postings, wide table, progress and dashboard reports, and finally every
declared test. Each layer is published as a table version under one build
folder; later layers read the published files, so a lost executor re-reads
a layer instead of recomputing its lineage. The result lists every table
with its row count and location, followed by the test results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taskweave.config import DEFAULT, Settings
from taskweave.operators import base as base_ops
from taskweave.operators import progress, reports, star
from taskweave.plans.warehouse import Warehouse
from taskweave.sources.tables import VersionedTable, run_dir

REPORT_SCHEMA = "step string, table_name string, rows bigint, location string"


def build_warehouse(spark: SparkSession, folder: str, settings: Settings = DEFAULT,
                    tests=None) -> DataFrame:
    root = run_dir(spark, "warehouse_build")
    w = Warehouse(spark, folder, settings, materialize=False)
    done: list[tuple[str, str, int, str]] = []

    def publish(step: str, name: str, df: DataFrame) -> DataFrame:
        table = VersionedTable(spark, f"{root}/{name}")
        table.write(df)
        stored = table.read()
        done.append((step, name, stored.count(), table.root))
        return stored

    for entity in ("task", "list", "folder"):
        publish("snapshot", f"{entity}_history", base_ops.snapshot(
            w.inputs.history(entity), w.inputs.extract(entity), entity, settings.run_ts))
    w.override("base_tasks", publish("base", "base_tasks", w.built_tasks()))
    w.override("base_lists", publish("base", "base_lists", w.base_lists))
    w.override("base_folders", publish("base", "base_folders", w.base_folders))
    w.override("stage", publish("stage", "stage_tasks", w.stage))
    w.override("streaks", publish("habits", "habit_streaks", w.streaks))
    for name, dim in (("dim_statuses", w.dim_statuses), ("dim_lists", w.dim_lists),
                      ("dim_folders", w.dim_folders), ("dim_dates", w.dim_dates)):
        publish("dimensions", name, dim)
    w.override("fact", publish("fact", "fact_todos", w.fact.select(*star.FACT_COLUMNS, *[
        c for c in w.fact.columns if c not in star.FACT_COLUMNS])))
    w.override("postings", publish("search", "search_postings", w.ordered_postings))
    publish("wide", "wide_task_table", w.wide)
    pool = progress.progress_pool(w.stage, settings)
    list_pct = publish("progress", "list_progress", progress.list_progress(pool))
    publish("progress", "folder_progress", progress.folder_progress(pool))
    matches = progress.goal_matches(progress.goal_catalog(w.stage, settings), w.inputs.goal_mapping())
    publish("progress", "goal_progress", progress.goal_progress(progress.goal_progress_detail(matches, list_pct)))
    publish("reports", "metric_summary", reports.metric_summary(w.tasks_view, settings))
    publish("reports", "upcoming_workload", reports.upcoming_workload(w.tasks_view, settings))
    publish("reports", "accomplishments", reports.accomplishments(w.tasks_view, settings))
    summary = spark.createDataFrame(done, REPORT_SCHEMA)
    if tests is None:
        return summary
    results = publish("tests", "warehouse_tests", tests(w))
    return spark.createDataFrame(done, REPORT_SCHEMA).unionByName(
        results.selectExpr("'test' as step", "test_name as table_name", "failures as rows",
                           "cast(null as string) as location"))
