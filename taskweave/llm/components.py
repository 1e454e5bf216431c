"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskweave.llm.storage import store


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every linked node but the roots.

    ``links`` has columns ``a`` and ``b`` of one orderable type. Each round points
    the larger neighbours of a node at its smallest one, then the smaller ones, so
    chains shorten to stars in a number of rounds that grows with the logarithm of
    their length. No node's neighbours are ever gathered in one row.
    """
    edges = store(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .distinct(), "components")
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        wide = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        wide = store(wide.where("u != v").distinct(), "components")
        least = wide.groupBy("u").agg(F.min("v").alias("m"))
        near = wide.join(least, "u")
        near = near.select("u", F.col("m").alias("v")).unionByName(
            near.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")))
        edges = store(near.distinct(), "components")
        before, state = state, _state(edges)
        if before == state:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _state(edges: DataFrame) -> tuple:
    """Number of edges and a checksum of them."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return row[0], row[1]
