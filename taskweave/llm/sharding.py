"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of a ring; a row goes to the shard whose point
follows the row's own position. A shard that has reached its load takes no more:
its overflow continues clockwise to the next shard with room. Loads differ by
one row at most, and a change of the shard count moves few rows beyond those
that the new shard takes.
"""

from __future__ import annotations

import bisect
import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskweave.llm.storage import store

#: Points of one shard on the ring.
POINTS = 256
#: Cells of the ring. Rows are counted by cell, so this bounds what the driver holds.
CELLS = 16_384


def ring(shards: int, points: int = POINTS, cells: int = CELLS) -> list[tuple[int, int]]:
    """The (cell, shard) points of the ring in clockwise order."""
    def cell(shard: int, point: int) -> int:
        digest = hashlib.blake2b(f"{shard}/{point}".encode(), digest_size=8).digest()
        return int.from_bytes(digest, "little") % cells
    return sorted((cell(s, p), s) for s in range(shards) for p in range(points))


def place(counts: dict[int, int], shards: int, points: int = POINTS, cells: int = CELLS) -> list[tuple]:
    """Runs of rows for every shard: ``(cell, first, count, shard, slot)``.

    ``counts`` holds the rows of each cell. A run covers the rows of a cell from
    number ``first`` on, and its first row takes place ``slot`` of the shard.
    """
    nodes = ring(shards, points, cells)
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled, runs, waiting = [0] * shards, [], []

    def give(shard: int, cell: int, first: int, count: int) -> int:
        taken = min(count, room[shard])
        if taken:
            runs.append((cell, first, taken, shard, filled[shard]))
            filled[shard] += taken
            room[shard] -= taken
        return taken

    for cell, count in sorted(counts.items()):
        node = bisect.bisect_left(nodes, (cell, -1)) % len(nodes)
        taken = give(nodes[node][1], cell, 0, count)
        if taken < count:
            waiting.append((node, cell, taken, count - taken))
    # Each shard has now kept what it can of its own rows; the overflow moves on.
    for node, cell, first, count in waiting:
        while count:
            node = (node + 1) % len(nodes)
            taken = give(nodes[node][1], cell, first, count)
            first, count = first + taken, count - taken
    return runs


def assign(docs: DataFrame, shards: int = 16, points: int = POINTS, cells: int = CELLS) -> DataFrame:
    """The shard and the place in it of every row of ``docs`` (doc_id, text).

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text, none for null, plus 1),
    ``text_crc32``, ``shard`` and ``slot`` (gapless from 0 in each shard). The
    position on the ring comes from the id and the text's checksum, so rows that
    share an id spread out too. Rows that repeat as a whole are placed one by
    one. Other columns are left out; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    position = F.xxhash64("doc_id", "text_crc32")
    rows = store(rows.withColumn("cell", F.pmod(position, F.lit(cells)).cast("int")), "sharding")
    counts = {r["cell"]: r["count"] for r in rows.groupBy("cell").count().collect()}  # at most ``cells`` rows
    runs = docs.sparkSession.createDataFrame(place(counts, shards, points, cells),
                                             "cell int, first long, count long, shard int, first_slot long")
    order = Window.partitionBy("cell").orderBy(F.xxhash64("doc_id", "text_crc32"), "doc_id", "text_crc32")
    ranked = rows.withColumn("number", F.row_number().over(order) - F.lit(1))
    # At most a run for each cell and each point of the ring.
    return (ranked.join(F.broadcast(runs), "cell")
            .where((F.col("number") >= F.col("first")) & (F.col("number") < F.col("first") + F.col("count")))
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("first_slot") + F.col("number") - F.col("first")).alias("slot")))
