"""Exact largest inner products by a three-phase uniform threshold.

A vector's components are split into column parts, and each part knows only its
share of a score. The first phase gathers the best shares of every part and scores
the vectors that have them, which gives a score that the k-th best vector reaches at
least. A vector that good has a share of at least the average in some part, so the
second phase collects only the shares above that cutoff. The third computes the full score of the vectors
that can still be among the best.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskweave.llm.storage import store
from taskweave.llm.vectors import largest, matrix, ranked, usable, without_spare_copies

#: Column parts of a vector.
PARTS = 2
#: Vectors and queries of one block. Every block of vectors meets every block of queries.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 1024
#: Queries scored at once within a block.
STEP = 64


def quantized(table: DataFrame, column: str, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector`` with each component x turned into floor(scale * x)."""
    return usable(table, column, allow_zero=True).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale)))


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products: floating-point products where no sum can be rounded."""
    largest_sum = float(np.abs(queries).max()) * float(np.abs(vectors).max()) * queries.shape[1]
    if largest_sum < 2 ** 53:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    return queries @ vectors.T


def search(table: DataFrame, is_query, column: str = "embedding", k: int = 5) -> DataFrame:
    """The ``k`` largest integer inner products of each query with all other vectors.

    ``is_query`` is a condition on ``vec_id``. Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``; ties go to the smaller ``vec_id``, and a table of
    fewer vectors gives all it has. Vectors that are null, hold null or
    non-finite components or have another length than most take no part. A score
    must fit a long. Other columns are ignored.
    """
    rows = store(quantized(table, column), "topk_vectors")
    queries = store(rows.where(is_query), "topk_queries")
    vectors = store(without_spare_copies(rows, k), "topk_distinct")
    n_vectors, n_queries = vectors.count(), queries.count()
    blocks, groups = max(1, math.ceil(n_vectors / BLOCK_VECTORS)), max(1, math.ceil(n_queries / BLOCK_QUERIES))

    parted = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    parted = (_parts(parted).withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
    asked = _parts(queries.withColumnRenamed("vec_id", "query_id"))
    asked = asked.withColumn("group", F.pmod(F.xxhash64("query_id"), F.lit(groups)).cast("int"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))

    first = _shares(parted, asked.withColumn("cutoff", F.lit(None).cast("long")).withColumn("block", every), k)
    first = store(first, "topk_first")
    # The k-th best score of the named vectors is one that the k-th best of all reaches at least.
    floor = _kth(_products(first.select("query_id", "vec_id").distinct(), vectors, queries), k)
    cutoffs = store(_cutoffs(first.groupBy("query_id", "part").agg(F.min("low").alias("low")), floor), "topk_cutoffs")
    second = _shares(parted, asked.join(cutoffs, ["query_id", "part"]).withColumn("block", every), k)

    # A part that did not send a vector's share holds less than its cutoff.
    most = cutoffs.groupBy("query_id").agg(F.sum(F.col("cutoff") - 1).alias("below"), F.first("floor").alias("floor"))
    open_pairs = (second.groupBy("query_id", "vec_id").agg(F.sum("above").alias("above")).join(most, "query_id")
                  .where(F.col("floor").isNull() | (F.col("above") + F.col("below") >= F.col("floor"))))
    return ranked(_products(open_pairs.select("query_id", "vec_id"), vectors, queries), k)


def _products(pairs: DataFrame, vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """The full ``score`` of each pair of a query and a vector."""
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    score = F.aggregate(F.zip_with("query", "vector", lambda a, b: a * b), F.lit(0).cast("long"), lambda a, x: a + x)
    return (pairs.join(vectors.select("vec_id", "vector"), "vec_id").join(asked, "query_id")
            .select("query_id", "vec_id", score.alias("score")))


def _parts(rows: DataFrame) -> DataFrame:
    """One row for each column part of a vector."""
    size = F.greatest(F.ceil(F.size("vector") / PARTS), F.lit(1)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)),
                      lambda p: F.struct(p.alias("part"), F.slice("vector", p * size + 1, size).alias("piece")))
    return (rows.select(*[c for c in rows.columns if c != "vector"], F.explode(cut).alias("cut"))
            .select("*", "cut.part", "cut.piece").drop("cut").where(F.size("piece") > 0))


def _shares(parted: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """Shares of the scores of each block: those from the cutoff on or, without one, the ``k`` + 1
    largest. ``above`` is what a share has more than the largest one left out below the
    cutoff, ``low`` the query's smallest share in the block."""
    def score(key, vectors, queries):
        part = key[0].as_py()
        found = {"query_id": [], "vec_id": [], "above": [], "low": []}
        if len(vectors) and len(queries):
            ids, pieces = vectors["vec_id"].to_numpy(), matrix(vectors["piece"], np.int64)
            names, wanted = queries["query_id"].to_numpy(), matrix(queries["piece"], np.int64)
            given = queries["cutoff"].null_count == 0
            cutoffs = pc.fill_null(queries["cutoff"], 1).to_numpy()
            for i in range(0, len(names), STEP):
                shares = _scores(wanted[i:i + STEP], pieces)
                if given:
                    picked = [np.flatnonzero(r >= c) for r, c in zip(shares, cutoffs[i:i + STEP], strict=True)]
                else:
                    picked = largest(shares, ids, k + 1)
                for name, row, at, cutoff in zip(names[i:i + STEP], shares, picked, cutoffs[i:i + STEP], strict=True):
                    at = at[ids[at] != name]
                    found["query_id"].append(np.full(len(at), name))
                    found["vec_id"].append(ids[at])
                    found["above"].append(row[at] - (cutoff - 1))
                    found["low"].append(np.full(len(at), row.min()))
        columns = {c: np.concatenate(v) if v else np.empty(0, np.int64) for c, v in found.items()}
        return pa.table(columns | {"part": np.full(len(columns["above"]), part, np.int32)})

    keys = ["part", "block", "group"]
    return parted.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        score, "query_id long, vec_id long, above long, low long, part int")


def _cutoffs(lows: DataFrame, floor: DataFrame) -> DataFrame:
    """For each query and part the least share that must be collected (``cutoff``).

    A score of ``floor`` lies so far above the sum of the smallest shares that one
    part at least must add the average of that distance. Without a floor, every
    share is collected.
    """
    total = lows.groupBy("query_id").agg(F.sum("low").alias("lows"), F.count("*").alias("parts"))
    average = F.expr("(floor - lows + parts - 1) div parts")  # rounded up
    return (lows.join(total, "query_id").join(floor, "query_id", "left")
            .select("query_id", "part", (F.col("low") + F.greatest(F.coalesce(average, F.lit(0)), F.lit(0))).alias("cutoff"), "floor"))


def _kth(rows: DataFrame, k: int) -> DataFrame:
    """Each query's ``k``-th largest score as ``floor``; none with fewer rows."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
            .where(F.col("place") == k).select("query_id", F.col("score").alias("floor")))
