"""Whitening of vectors: directions of variance, scaled to variance one.

Spark adds up the centred scatter of the distinct vectors, a matrix as large as
one vector is long. Its pivoted Cholesky factor is then rotated, two columns at a
time, until all columns stand at right angles (one-sided Jacobi). The squared
length of a column is then an eigenvalue of the covariance and its direction the
component. Working on the factor keeps small eigenvalues accurate, which a
decomposition of the scatter itself would lose.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskweave.llm.storage import store, widened
from taskweave.llm.vectors import lists, matrix

#: Sweeps over all pairs of columns; about ten suffice.
SWEEPS = 60


class Whitening(NamedTuple):
    """What ``fit`` has learnt. Components are columns, in falling order of variance."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the total variance."""
        return self.variances / self.total_variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened coordinates of whole-number vectors, one row each."""
        return centred(vectors, self.n, self.sums) @ (self.components / np.sqrt(self.variances))


def centred(vectors: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``vectors`` - ``sums`` / ``n``; whole parts are taken off first, where nothing is rounded."""
    whole, rest = zip(*(divmod(s, n) for s in sums), strict=True)
    return (vectors - np.array(whole, np.int64)).astype(np.float64) - np.array(rest) / n


def usable(table: DataFrame, column: str) -> DataFrame:
    """The rows whose vector takes part.

    Left out are vectors that are null or empty, hold null or non-finite
    components, or have another length than most.
    """
    rows = table.where((F.size(column) > 0) & F.forall(
        column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    common = rows.groupBy(F.size(column).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size(column) == (common["n"] if common else 0))


def fit(rows: DataFrame, column: str, components: int = 16) -> Whitening | None:
    """Learn from the distinct vectors of ``column`` (array<long>, all of one length).

    Copies count once, so a vector that fills a third of the table doesn't pull
    the components. Directions without variance are no components: fewer than
    asked for may come back, and none for a single distinct vector. None without
    any rows.
    """
    fitted = store(rows.select(F.col(column).alias("vector")).distinct(), "whitening_fit")
    sums = {r["pos"]: (r["n"], r["total"]) for r in fitted.select(F.posexplode("vector")).groupBy("pos").agg(
        F.count("*").alias("n"), F.sum("col").alias("total")).collect()}
    if not sums:
        return None
    n, totals = sums[0][0], [sums[i][1] for i in range(len(sums))]
    covariance = _scatter(fitted, lambda x: centred(x, n, totals)) / n
    directions, variances = eigen(covariance)
    found = Whitening(n, totals, directions[:, :components], variances[:components], float(np.trace(covariance)), 0.0)
    if not len(found.variances):
        return found
    whitened = _scatter(fitted, found.apply) / n
    return found._replace(identity_error=float(np.abs(whitened - np.eye(len(whitened))).max()))


def whiten(rows: DataFrame, column: str, model: Whitening) -> DataFrame:
    """Add ``whitened`` (array<double>), the coordinates of each row's vector.

    Other columns stay as they are; a column of that name is replaced.
    """
    carried = rows.drop("whitened")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = lists(model.apply(matrix(batch.column(column), np.int64)))
                yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*batch.schema.names, "whitened"])

    return carried.mapInArrow(apply, widened(carried, "whitened array<double>"))


def _scatter(fitted: DataFrame, change) -> np.ndarray:
    """Sum of the outer products of all changed vectors with themselves: one matrix a task, added up by Spark."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                rows = change(matrix(batch.column("vector"), np.int64))
                total = rows.T @ rows + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), lists(total)],
                                             names=["row", "products"])

    parts = fitted.mapInArrow(add, "row int, products array<double>")
    cells = (parts.select("row", F.posexplode("products")).where("pos <= row")
             .groupBy("row", "pos").agg(F.sum("col").alias("value")).toPandas())
    out = np.zeros((cells["row"].max() + 1,) * 2)
    out[cells["row"], cells["pos"]] = out[cells["pos"], cells["row"]] = cells["value"]
    return out


def eigen(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit eigenvectors (columns) and eigenvalues above zero, largest first."""
    turned = orthogonal(cholesky(covariance))
    variances = (turned ** 2).sum(axis=0)
    order = np.argsort(-variances, kind="stable")
    order = order[variances[order] > 0]
    return turned[:, order] / np.sqrt(variances[order]), variances[order]


def cholesky(square: np.ndarray) -> np.ndarray:
    """A factor F with F @ F.T = ``square``: triangular once its rows are put in the order of the pivots.

    The largest remaining diagonal entry is taken each time; the factor ends
    where only rounding errors remain, so its width is the numerical rank.
    """
    rest = np.diag(square).copy()
    least = len(rest) * np.finfo(float).eps * rest.max(initial=0)
    factor, free = np.zeros_like(square), np.ones(len(rest), bool)
    for k in range(len(rest)):
        pivot = int(np.argmax(np.where(free, rest, -np.inf)))
        if rest[pivot] <= least:
            return factor[:, :k]
        column = (square[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(rest[pivot])
        factor[free, k] = column[free]
        factor[pivot, k] = np.sqrt(rest[pivot])
        free[pivot] = False
        rest -= factor[:, k] ** 2
    return factor


def orthogonal(factor: np.ndarray) -> np.ndarray:
    """``factor`` with its columns rotated in pairs until all stand at right angles.

    Each round turns half as many pairs as there are columns at once; the pairs
    of a sweep are drawn like the matches of a tournament.
    """
    out = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2)))
    width, least = out.shape[1], len(out) * np.finfo(float).eps
    order = np.arange(width)
    for _ in range(SWEEPS):
        turned = False
        for _ in range(width - 1):
            left, right = order[:width // 2], order[width // 2:][::-1]
            a, b = out[:, left], out[:, right]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            skewed = np.abs(ab) > least * np.sqrt(aa * bb)
            if skewed.any():
                turned = True
                slope = (bb - aa) / (2 * np.where(skewed, ab, 1))
                tangent = np.where(skewed, np.copysign(1, slope) / (np.abs(slope) + np.hypot(1, slope)), 0)
                cosine = 1 / np.hypot(1, tangent)
                sine = cosine * tangent
                out[:, left], out[:, right] = cosine * a - sine * b, sine * a + cosine * b
            order = np.append(order[0], np.roll(order[1:], 1))
        if not turned:
            break
    return out
