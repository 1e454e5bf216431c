"""Helpers for searches over a table of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usable(table: DataFrame, column: str, allow_zero: bool) -> DataFrame:
    """``vec_id`` and ``vector`` (array<double>) of the vectors that can take part.

    An id that repeats counts once, with its smallest vector. Left out are rows without an id, vectors that are null or empty or hold null
    or non-finite components, zero vectors unless allowed, and vectors of another
    length than most.
    """
    vector = F.col(column).cast("array<double>")
    rows = (table.select("vec_id", vector.alias("vector"))
            .where(F.col("vec_id").isNotNull() & (F.size("vector") > 0)
                   & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))))
    if not allow_zero:
        rows = rows.where(F.exists("vector", lambda x: x != 0))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return (rows.where(F.size("vector") == (common["n"] if common else 0))
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))


def without_spare_copies(rows: DataFrame, k: int) -> DataFrame:
    """The ``k`` + 1 smallest ids of each distinct vector.

    Equal vectors score alike and ties go to the smaller id, so no further copy
    can be among the ``k`` nearest of any query.
    """
    order = Window.partitionBy("vector").orderBy("vec_id")
    return rows.withColumn("copy", F.row_number().over(order)).where(F.col("copy") <= k + 1).drop("copy")


def matrix(column: pa.ChunkedArray | pa.Array, dtype=np.float64) -> np.ndarray:
    """A list column with lists of one length as a matrix."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(whole), -1)


def lists(values: np.ndarray) -> pa.Array:
    """A matrix as a list column."""
    return pa.FixedSizeListArray.from_arrays(pa.array(values.reshape(-1)), values.shape[1]).cast(
        pa.list_(pa.from_numpy_dtype(values.dtype)))


def largest(scores: np.ndarray, ids: np.ndarray, k: int) -> list[np.ndarray]:
    """Columns of the ``k`` largest scores of each row, ties to the smaller id, best first."""
    if scores.shape[1] > k:
        edge = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]
        picked = [np.flatnonzero(row >= e) for row, e in zip(scores, edge, strict=True)]
    else:
        picked = [np.arange(scores.shape[1])] * len(scores)
    return [p[np.lexsort((ids[p], -row[p]))[:k]] for p, row in zip(picked, scores, strict=True)]


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query by ``score``, ties to the smaller ``vec_id``, with their rank."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
