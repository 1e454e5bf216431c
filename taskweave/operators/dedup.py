"""Keep one row per key: the newest version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskweave.operators.skew import BROADCAST_BYTES, is_small
from taskweave.sources.tables import stored_copy


def latest_per_key(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """Newest row per non-NULL ``key`` by ``order`` (each a sort Column).

    Of rows that still tie, the one with the greatest values wins, compared as text
    column by column with NULL lowest, so every run picks the same one. Spark plans
    ``row_number() == 1`` with a partial group limit before the shuffle, so
    only the top row per key and task crosses the network.
    """
    # A cast would put a second copy of a text into every shuffled row.
    ties = [(F.col(c) if t == "string" else F.col(c).cast("string")).desc_nulls_last() for c, t in df.dtypes if c != key]
    w = Window.partitionBy(key).orderBy(*order, *ties)
    return (df.filter(F.col(key).isNotNull())
              .withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1)
              .drop("_rn"))


def latest_in_place(df: DataFrame, key: str, order: list[Column], limit: int = BROADCAST_BYTES) -> DataFrame:
    """The rows of ``latest_per_key``, for wide rows few of which repeat a key.

    The repeated keys are found first, from the key column alone. Only their rows are
    shuffled, unless the keys take more than ``limit`` bytes.
    """
    repeated = stored_copy(df.filter(F.col(key).isNotNull()).groupBy(key).count().filter("count > 1").select(key), "repeated_keys")
    if not is_small(repeated, limit):
        return latest_per_key(df, key, order)
    single = df.filter(F.col(key).isNotNull()).join(F.broadcast(repeated), key, "left_anti")
    several = latest_per_key(df.join(F.broadcast(repeated), key, "left_semi"), key, order)
    return single.select(*df.columns).unionByName(several)
