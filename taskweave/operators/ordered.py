"""Running values within ordered groups, without putting a group in one task.

A window ``partitionBy(series).orderBy(...)`` sends every row of a series to
one task. Habit series are skewed (a single shared series can hold a third of
all rows), so the scans here split each series into blocks instead:

1. ``repartitionByRange`` on (group, order) samples the data and cuts it into
   contiguous ranges of similar size; a hot group spans many ranges. The range
   number (``spark_partition_id``) is the block. The blocked rows are
   checkpointed to the shared checkpoint folder: range bounds come from a
   sample, so every later step must read one fixed assignment rather than
   re-sample (and a lost executor re-reads the files instead of re-sampling).
2. Inside each (group, block) an ordinary window computes the running value.
3. A small table with one row per (group, block) summarises each block and
   carries the running value of all earlier blocks (a window over at most
   ``blocks`` rows per group), which is joined back on (group, block).

Every step is a native Spark operator; the largest unit of work is one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskweave.sources.tables import shared_dir

BLOCK = "_blk"


def block_count(spark, requested: int = 0) -> int:
    if requested and requested > 0:
        return requested
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ordered_scan(df: DataFrame, group: list[str], order: list[str],
                 counts_before: dict[str, Column] | None = None,
                 max_before: dict[str, Column] | None = None,
                 previous: dict[str, Column] | None = None,
                 blocks: int = 0) -> DataFrame:
    """Add running values over rows that precede each row within its group.

    ``order`` names columns sorted ascending; together with ``group`` they must
    identify a row. For each ``name -> expr``:

    * ``counts_before``: sum of ``expr`` (cast to bigint) over earlier rows, 0 first;
    * ``max_before``: maximum of ``expr`` over earlier rows, NULL first;
    * ``previous``: ``expr`` of the immediately preceding row, NULL first.
    """
    counts_before = counts_before or {}
    max_before = max_before or {}
    previous = previous or {}
    n = block_count(df.sparkSession, blocks)
    keys = [*group, BLOCK]

    shared_dir(df.sparkSession)
    ranged = (df.repartitionByRange(n, *[F.col(c) for c in group], *[F.col(c) for c in order])
                .withColumn(BLOCK, F.spark_partition_id())
                .checkpoint(eager=True))
    inside = Window.partitionBy(*keys).orderBy(*[F.col(c) for c in order])
    before = inside.rowsBetween(Window.unboundedPreceding, -1)

    local_cols = {}
    for name, expr in counts_before.items():
        local_cols[f"_lc_{name}"] = F.coalesce(F.sum(expr.cast("bigint")).over(before), F.lit(0).cast("bigint"))
        local_cols[f"_bv_{name}"] = expr.cast("bigint")
    for name, expr in max_before.items():
        local_cols[f"_lm_{name}"] = F.max(expr).over(before)
        local_cols[f"_bv_{name}"] = expr
    if previous:
        local_cols["_lp"] = F.lag(F.struct(*[e.alias(k) for k, e in previous.items()])).over(inside)
        local_cols["_pv"] = F.struct(*[e.alias(k) for k, e in previous.items()])
    local = ranged.withColumns(local_cols)

    summary_aggs = []
    for name in counts_before:
        summary_aggs.append(F.sum(f"_bv_{name}").alias(f"_bs_{name}"))
    for name in max_before:
        summary_aggs.append(F.max(f"_bv_{name}").alias(f"_bm_{name}"))
    if previous:
        summary_aggs.append(F.max_by("_pv", F.struct(*[F.col(c) for c in order])).alias("_bl"))
    summary = local.groupBy(*keys).agg(*summary_aggs)

    earlier = Window.partitionBy(*group).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [F.col(c) for c in keys]
    for name in counts_before:
        carry_cols.append(F.coalesce(F.sum(f"_bs_{name}").over(earlier), F.lit(0).cast("bigint")).alias(f"_cc_{name}"))
    for name in max_before:
        carry_cols.append(F.max(f"_bm_{name}").over(earlier).alias(f"_cm_{name}"))
    if previous:
        carry_cols.append(F.lag("_bl").over(Window.partitionBy(*group).orderBy(BLOCK)).alias("_cp"))
    carry = summary.select(*carry_cols)

    joined = local.join(carry, keys, "inner")
    out = {}
    for name in counts_before:
        out[name] = F.col(f"_lc_{name}") + F.col(f"_cc_{name}")
    for name in max_before:
        out[name] = F.greatest(F.col(f"_lm_{name}"), F.col(f"_cm_{name}"))
    for name in previous:
        out[name] = F.when(F.col("_lp").isNull(), F.col(f"_cp.{name}")).otherwise(F.col(f"_lp.{name}"))
    result = joined.withColumns(out)
    return result.select(*df.columns, *out.keys())


def number_rows(df: DataFrame, order: list[str], name: str = "position", blocks: int = 0) -> DataFrame:
    """Number rows 1, 2, 3… in ``order`` without a single-partition window.

    ``order`` must identify a row. The numbering is a running count over a
    range-partitioned copy, so its cost is spread over all tasks.
    """
    one = df.withColumn("_all", F.lit(0))
    scanned = ordered_scan(one, ["_all"], order, counts_before={"_before": F.lit(1)}, blocks=blocks)
    return scanned.withColumn(name, (F.col("_before") + 1).cast("int")).drop("_all", "_before")
