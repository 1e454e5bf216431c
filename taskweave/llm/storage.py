"""Cutting lineage by writing a table to the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from taskweave.sources.tables import run_dir


def store(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table under the shared folder and read it back.

    A later stage that loses an executor reads the files again instead of
    repeating the work before them.
    """
    path = run_dir(df.sparkSession, f"llm/{name}")
    df.write.option("compression", "zstd").parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(_schema(df, partition_by)).parquet(path)


def _schema(df: DataFrame, partition_by: list[str] | None):
    """The written columns, those that became folder names last."""
    last = partition_by or []
    return df.select(*[c for c in df.columns if c not in last], *last).schema


def widened(df: DataFrame, more: str) -> StructType:
    """The schema of ``df`` followed by the columns ``more``."""
    return StructType([*df.schema.fields, *StructType.fromDDL(more).fields])
