"""Data-quality audits: each scans a table and returns its violations.

Every audit is one aggregation or join over the whole table, so it scales
with the data like the build it checks. ``run_checks`` evaluates a list of
named audits and reports one row per test with its failure count.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskweave import schemas
from taskweave.functions.cleaning import cast_fails, is_null_token

OPEN, DONE, MISSED = "0", "2", "-1"

# Reference SQL (DuckDB, raw tables as views) for the NULL-id counts of the extracts.
NULL_ID_COUNTS_SQL = """
select 'task_extract' as table_name, count(*) filter (where id is null or id in ('', '[]', 'nan', 'None')) as null_ids
from task_extract
union all
select 'list_extract', count(*) filter (where id is null or id in ('', '[]', 'nan', 'None')) from list_extract
union all
select 'folder_extract', count(*) filter (where id is null or id in ('', '[]', 'nan', 'None')) from folder_extract
"""


def audit_unique(df: DataFrame, cols: list[str], table_name: str) -> DataFrame:
    """Keys (one or more columns) that occur more than once."""
    key_text = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
              .filter(F.col("occurrences") > 1)
              .select(F.lit(table_name).alias("table_name"), key_text.alias("key_value"), "occurrences"))


def audit_not_null(df: DataFrame, col: str, table_name: str) -> DataFrame:
    """One row: the number of rows whose ``col`` is NULL or a missing-value token."""
    return df.agg(F.count(F.when(is_null_token(F.col(col)), 1)).alias("null_ids")).select(
        F.lit(table_name).alias("table_name"), "null_ids")


def audit_references(fact: DataFrame, dim: DataFrame, fk: str, pk: str, reference: str,
                     id_col: str = "todo_id") -> DataFrame:
    """Fact rows whose non-NULL foreign key is absent from the dimension."""
    keys = dim.select(F.col(pk).alias(fk)).distinct()
    return (fact.filter(F.col(fk).isNotNull()).join(keys, fk, "left_anti")
                .select(id_col, F.lit(reference).alias("reference")))


def audit_rule(df: DataFrame, rule: str, broken: Column, id_col: str = "todo_id") -> DataFrame:
    """Rows for which ``broken`` is true; a NULL test result passes."""
    return df.filter(F.coalesce(broken, F.lit(False))).select(F.lit(rule).alias("rule"), id_col)


def audit_row_counts(left: DataFrame, right: DataFrame, check_name: str, relation: str = "<=") -> DataFrame:
    """Compare two row counts in one global aggregation; ``relation`` is '<=' or '='."""
    both = (left.select(F.lit(1).alias("_l"), F.lit(0).alias("_r"))
                .unionByName(right.select(F.lit(0).alias("_l"), F.lit(1).alias("_r")))
                .agg(F.coalesce(F.sum("_l"), F.lit(0)).cast("bigint").alias("left_rows"),
                     F.coalesce(F.sum("_r"), F.lit(0)).cast("bigint").alias("right_rows")))
    passed = (F.col("left_rows") <= F.col("right_rows")) if relation == "<=" else (
        F.col("left_rows") == F.col("right_rows"))
    return both.select(F.lit(check_name).alias("check_name"), "left_rows", "right_rows", passed.alias("passed"))


def audit_constant(df: DataFrame, cols: list[str], by: str) -> DataFrame:
    """Groups in which a column holds more than one distinct non-NULL value."""
    aggs = [F.count_distinct(F.col(c)).alias(c) for c in cols]
    per_group = df.groupBy(by).agg(*aggs)
    stacked = per_group.select(by, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("distinct_values")) for c in cols])).alias("_v"))
    return (stacked.select(F.col("_v.column_name").alias("column_name"), F.col(by).alias(by),
                           F.col("_v.distinct_values").cast("bigint").alias("distinct_values"))
                   .filter(F.col("distinct_values") > 1))


def audit_padded_key(df: DataFrame, col: str, days: int) -> DataFrame:
    """Repeated non-NULL values, plus NULLs once they reach ``days + 5``.

    A padded fact legitimately holds up to ``days + 2`` NULL ids (one per
    empty look-ahead day), so NULLs fail only beyond that allowance.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.filter((F.col(col).isNotNull() & (F.col("occurrences") > 1))
                         | (F.col(col).isNull() & (F.col("occurrences") >= days + 5)))


def audit_null_outside_window(fact: DataFrame) -> DataFrame:
    """Placeholder-like rows (NULL task id) that are not flagged as look-ahead days."""
    return fact.filter(F.col("todo_id").isNull() & ~F.coalesce(F.col("lookahead_flag"), F.lit(False))).select(
        "lookahead_date")


def audit_date_coverage(df: DataFrame, cols: list[str], minimum: int = 3) -> DataFrame:
    """Distinct real (non-1900) values per date column; fewer than ``minimum`` is an error."""
    aggs = [F.count_distinct(F.when(F.year(F.col(c)) != 1900, F.col(c))).alias(c) for c in cols]
    per_col = df.agg(*aggs)
    stacked = per_col.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("distinct_values"))
        for c in cols])).alias("_v")).select("_v.*")
    return stacked.withColumn("status", F.when(F.col("distinct_values") < minimum, "error").otherwise("ok"))


def cast_failures(raw: DataFrame, entity: str, table_name: str) -> DataFrame:
    """Raw values that are present but do not parse as their declared type.

    One row per (raw row, failing column); the typed columns are checked in
    one pass by exploding an array of (column, value, failed) structs.
    """
    typed = [c for c in schemas.ENTITIES[entity]["columns"] if schemas.column_type(entity, c) != "string"]
    checks = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"),
                 cast_fails(F.col(c), schemas.column_type(entity, c)).alias("failed"))
        for c in typed])
    return (raw.select(F.col("id"), F.explode(checks).alias("_c"))
               .filter(F.col("_c.failed"))
               .select(F.lit(table_name).alias("table_name"), "id", F.col("_c.column_name").alias("column_name"),
                       F.col("_c.raw_value").alias("raw_value")))


@dataclass(frozen=True)
class Check:
    """A named audit. ``run`` returns its report; ``failures`` turns the
    report into a failure count (by default, its number of rows)."""

    name: str
    run: Callable[[], DataFrame]
    failures: Callable[[], Column] = lambda: F.count(F.lit(1))


def run_checks(checks: list[Check]) -> DataFrame:
    """One row per test: its name, failure count and whether it passed."""
    rows = [t.run().agg(F.coalesce(t.failures(), F.lit(0)).cast("bigint").alias("failures"))
             .select(F.lit(t.name).alias("test_name"), "failures") for t in checks]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.withColumn("passed", F.col("failures") == 0)
