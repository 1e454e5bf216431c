"""Joins whose probe side may hold one very hot key.

Looking up per-series or per-run results for every occurrence joins a large
table to a small one on a key that can be hot (one series may hold a third of
all rows). A salted join spreads each key of the large side over ``buckets``
tasks by a hash of a unique column, and replicates each row of the small side
``buckets`` times, so no task receives a whole hot key. The small side is
never broadcast on trust: its size grows with the data. Adaptive execution
may still turn the join into a broadcast when it measures the side as small.

By then the large side has been shuffled. ``lookup_join`` measures the small side
first, so rows that carry long texts stay where they are while it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
#: Text size up to which a measured lookup table is sent to every executor.
BROADCAST_BYTES = 64 * 1024 * 1024


def salted_join(large: DataFrame, small: DataFrame, on: list[str], how: str,
                spread_by: str, buckets: int = 16) -> DataFrame:
    """Join ``large`` to ``small`` on ``on`` with the large side's keys salted.

    ``spread_by`` names a column of ``large`` that varies within a key (a row
    id); its hash picks the salt, so the plan is deterministic and a retried
    task sends every row to the same place. ``how`` is one of left, inner,
    left_semi or left_anti (the small side is looked up, never preserved).
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"salted_join cannot preserve the small side: {how}")
    salted_large = large.withColumn(SALT, F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets)).cast("int"))
    salted_small = small.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_large.join(salted_small, [*on, SALT], how).drop(SALT)


def is_small(rows: DataFrame, limit: int = BROADCAST_BYTES) -> bool:
    """Whether ``rows`` can be sent to every executor; measured by one job."""
    text = F.concat_ws(",", *[F.col(c).cast("string") for c in rows.columns])
    return (rows.agg(F.sum(F.octet_length(text))).first()[0] or 0) <= limit


def lookup_join(large: DataFrame, small: DataFrame, on: list[str], spread_by: str, buckets: int = 16,
                limit: int = BROADCAST_BYTES) -> DataFrame:
    """Left join of wide rows to a lookup table, without a shuffle of ``large`` while ``small`` is small.

    The size of ``small`` is measured by one job; beyond ``limit`` bytes the join is salted.
    """
    if is_small(small, limit):
        return large.join(F.broadcast(small), on, "left")
    return salted_join(large, small, on, "left", spread_by, buckets)
