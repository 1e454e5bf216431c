"""Approximate nearest neighbours by an adaptive scan of dimensions.

Vectors are scaled to length one, turned by a random rotation and filed in lists
around centres. A query looks into the lists whose centres are nearest, first
into the very nearest few: the neighbours found there are the limit that vectors
of the other lists must beat. In each list its distances are summed over blocks of dimensions: after a rotation the part
seen so far estimates the whole distance, and a hypothesis test abandons a
vector once it is unlikely to come closer than the neighbours already found.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskweave.llm.storage import store
from taskweave.llm.vectors import lists, matrix, ranked, usable, without_spare_copies

#: Vectors that the centres are fitted on.
SAMPLE = 20_000
#: Most lists, the share of them that a query looks into, and the share that it looks into first.
MOST_LISTS, PROBED, FIRST = 256, 0.75, 0.1
#: Dimensions added between two tests, and how sure a test must be (in standard errors).
DIMENSIONS, CONFIDENCE = 16, 1.25
#: Vectors and queries of one block of a list.
BLOCK_VECTORS, BLOCK_QUERIES = 4096, 1024


class Index:
    """Rotation and centres, fitted on a sample of vectors."""

    def __init__(self, sample: np.ndarray, lists: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.rotation = np.linalg.qr(rng.standard_normal((sample.shape[1],) * 2))[0].astype(np.float32)
        points = self.turn(sample)
        centres = points[rng.choice(len(points), min(lists, len(points)), replace=False)]
        for _ in range(12):
            nearest = np.argmax(points @ centres.T, axis=1)
            sums = np.zeros_like(centres)
            np.add.at(sums, nearest, points)
            size = np.linalg.norm(sums, axis=1, keepdims=True)
            centres = np.where(size > 0, sums / np.maximum(size, 1e-30), centres).astype(np.float32)
        self.centres = centres

    def turn(self, vectors: np.ndarray) -> np.ndarray:
        """Unit vectors in the rotated space."""
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32) @ self.rotation

    def probes(self, turned: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` lists nearest to each vector, nearest first."""
        return np.argsort(-(turned @ self.centres.T), axis=1, kind="stable")[:, :count].astype(np.int32)


def scan(queries: np.ndarray, names: np.ndarray, limits: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
         k: int) -> list[tuple]:
    """The nearest of ``vectors`` for each query, other than itself, as ``(places, scores, read)``.

    ``limits`` holds the squared distance that each query's neighbours must beat,
    infinite where none is known yet. Up to 2 ``k`` places come back, nearest first;
    ``read`` counts the components that were compared.
    """
    width, found = vectors.shape[1], []
    blocks = [slice(a, min(a + DIMENSIONS, width)) for a in range(0, width, DIMENSIONS)]
    head = min(len(vectors), 8 * k)
    first = (vectors[:, blocks[0]] ** 2).sum(axis=1)
    for query, name, limit in zip(queries, names, limits, strict=True):
        read = 0
        if np.isinf(limit):
            distance = 2 - 2 * (vectors[:head] @ query)[ids[:head] != name]
            limit = np.partition(distance, k - 1)[k - 1] if len(distance) >= k else np.inf
            read = head * width
        alive = np.flatnonzero(ids != name)
        part = first[alive] + (query[blocks[0]] ** 2).sum() - 2 * (vectors[alive, blocks[0]] @ query[blocks[0]])
        read += len(alive) * blocks[0].stop
        for block in blocks[1:]:
            seen = block.start
            stays = part * (width / seen) <= limit * (1 + CONFIDENCE / math.sqrt(seen)) ** 2
            alive, part = alive[stays], part[stays]
            part = part + ((vectors[alive, block] - query[block]) ** 2).sum(axis=1)
            read += len(alive) * (block.stop - block.start)
        best = np.lexsort((ids[alive], part))[:2 * k]
        found.append((alive[best], 1 - part[best] / 2, read))
    return found


def search(table: DataFrame, is_query, column: str = "embedding", k: int = 5) -> DataFrame:
    """The ``k`` vectors of largest cosine found for each query.

    ``is_query`` is a condition on ``vec_id``. Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``, the cosine of the original vectors in double
    precision; ties go to the smaller ``vec_id``. Vectors that are null or zero,
    hold null or non-finite components or have another length than most take no
    part. Other columns are ignored; an empty table gives no rows. The index is
    fitted on at most ``SAMPLE`` vectors and holds all of them.
    """
    spark = table.sparkSession
    rows = store(usable(table, column, allow_zero=False), "nearest_vectors")
    vectors = store(without_spare_copies(rows, k), "nearest_distinct")
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").toArrow()
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    total = vectors.count()
    index = Index(matrix(sample["vector"]), min(MOST_LISTS, max(1, round(math.sqrt(total) / 2))))
    probed = max(min(8, len(index.centres)), math.ceil(PROBED * len(index.centres)))
    near = math.ceil(FIRST * len(index.centres))

    def filed(name: str, count: int):
        def file(batches):
            for batch in batches:
                if batch.num_rows:
                    turned = index.turn(matrix(batch.column("vector")))
                    yield pa.record_batch({name: batch.column("vec_id"), "turned": lists(turned),
                                           "lists": lists(index.probes(turned, count))})
        return file

    indexed = store(vectors.mapInArrow(filed("vec_id", 1), "vec_id long, turned array<float>, lists array<int>")
                    .select("vec_id", "turned", F.col("lists")[0].alias("list")), "nearest_lists")
    asked = store(rows.where(is_query).mapInArrow(filed("query_id", probed),
                                                  "query_id long, turned array<float>, lists array<int>"), "nearest_asked")
    groups = max(1, math.ceil(asked.count() / BLOCK_QUERIES))
    # At most MOST_LISTS rows: long lists are split into blocks.
    counts = {r["list"]: r["count"] for r in indexed.groupBy("list").count().collect()}
    blocks = F.array(*[F.lit(math.ceil(counts.get(i, 0) / BLOCK_VECTORS)) for i in range(len(index.centres))])
    blocked = (indexed.withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks[F.col("list")]).cast("int"))
               .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
    def look(vectors, queries):
        found = {"query_id": [], "vec_id": [], "near": []}
        if len(vectors) and len(queries):
            ids, names = vectors["vec_id"].to_numpy(), queries["query_id"].to_numpy()
            hits = scan(matrix(queries["turned"], np.float32), names, queries["limit"].to_numpy(),
                        matrix(vectors["turned"], np.float32), ids, k)
            for name, (places, scores, _) in zip(names, hits, strict=True):
                found["query_id"].append(np.full(len(places), name))
                found["vec_id"].append(ids[places])
                found["near"].append(scores.astype(np.float64))
        empty = {"query_id": np.int64, "vec_id": np.int64, "near": np.float64}
        return pa.table({c: np.concatenate(v) if v else np.empty(0, empty[c]) for c, v in found.items()})

    def visit(queries: DataFrame, probes) -> DataFrame:
        """Neighbours of ``queries`` (with their ``limit``) in the lists of the array ``probes``."""
        keys = ["list", "block", "group"]
        spread = (queries.withColumn("group", F.pmod(F.xxhash64("query_id"), F.lit(groups)).cast("int"))
                  .select("query_id", "turned", "limit", "group", F.explode(probes).alias("list"))
                  .where(blocks[F.col("list")] > 0)
                  .withColumn("block", F.explode(F.sequence(F.lit(0), blocks[F.col("list")] - 1))))
        return (blocked.groupBy(*keys).cogroup(spread.groupBy(*keys))
                .applyInArrow(look, "query_id long, vec_id long, near double").withColumnRenamed("near", "score"))

    unlimited = F.lit(float("inf"))
    found = store(visit(asked.withColumn("limit", unlimited), F.slice("lists", 1, near)), "nearest_first")
    limits = ranked(found, k).where(F.col("rank") == k).select("query_id", (2 - 2 * F.col("score")).alias("limit"))
    limited = asked.join(limits, "query_id", "left").withColumn("limit", F.coalesce("limit", unlimited))
    found = found.unionByName(visit(limited, F.slice("lists", near + 1, probed)))
    # Rounding may swap close neighbours, so twice as many are scored exactly.
    close = ranked(found, 2 * k + 2).select("query_id", "vec_id")
    pairs = (close.join(vectors, "vec_id")
             .join(rows.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")), "query_id"))
    return ranked(pairs.select("query_id", "vec_id", _cosine("query", "vector").alias("score")), k)


def _cosine(a: str, b: str):
    """Cosine of two non-zero vectors, scaled first so that no square overflows or vanishes."""
    def unit(column):
        size = F.array_max(F.transform(column, F.abs))
        return F.transform(column, lambda x: x / size)

    def dot(x, y):
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)

    x, y = unit(a), unit(b)
    return dot(x, y) / F.sqrt(dot(x, x) * dot(y, y))
