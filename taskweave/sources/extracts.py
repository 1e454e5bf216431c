"""Readers for the raw extracts, their histories and the other inputs.

Every reader declares its schema instead of inferring it, so a scan touches
only the columns a plan needs (Parquet column pruning) and a drifting file
cannot silently change types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from taskweave import schemas

EXTRACT_TABLES = {"task": "task_extract", "list": "list_extract", "folder": "folder_extract"}
HISTORY_TABLES = {"task": "task_history", "list": "list_history", "folder": "folder_history"}


def read_table(spark: SparkSession, location: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """Scan one table at ``location`` in Parquet, JSON or CSV with a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "parquet":
        return reader.parquet(location)
    if fmt == "json":
        return reader.json(location)
    if fmt == "csv":
        return reader.option("header", True).option("escape", '"').option("multiLine", True).csv(location)
    raise ValueError(f"unsupported format {fmt}")


def read_extract(spark: SparkSession, location: str, entity: str, fmt: str = "parquet") -> DataFrame:
    """Raw extract of tasks, lists or folders: every column a nullable string."""
    return read_table(spark, location, schemas.raw_schema(entity), fmt)


def read_history(spark: SparkSession, location: str, entity: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, location, schemas.history_schema(entity), fmt)


def read_changes(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, location, schemas.changes_schema(), fmt)


def read_goal_mapping(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Hand-kept list-to-goal map; CSV files use a header and doubled quotes."""
    return read_table(spark, location, schemas.GOAL_MAPPING_SCHEMA, fmt)


def read_search_requests(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, location, schemas.SEARCH_REQUEST_SCHEMA, fmt)


@dataclass(frozen=True)
class Inputs:
    """The input tables of one data set, each stored as ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str
    fmt: str = "parquet"

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.{self.fmt}"

    def extract(self, entity: str) -> DataFrame:
        return read_extract(self.spark, self.path(EXTRACT_TABLES[entity]), entity, self.fmt)

    def history(self, entity: str) -> DataFrame:
        return read_history(self.spark, self.path(HISTORY_TABLES[entity]), entity, self.fmt)

    def task_changes(self) -> DataFrame:
        return read_changes(self.spark, self.path("task_changes"), self.fmt)

    def goal_mapping(self) -> DataFrame:
        return read_goal_mapping(self.spark, self.path("goal_mapping"), self.fmt)

    def search_requests(self) -> DataFrame:
        return read_search_requests(self.spark, self.path("search_requests"), self.fmt)
