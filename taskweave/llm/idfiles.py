"""Files of token ids in blocks of patched frame-of-reference code.

Ids are coded in blocks of 128: the block's minimum is subtracted and the rest
is packed at the bit width that nine in ten of its values fit in. The high bits
of the others go to an exception list. A segment holds the coded ids of some
consecutive documents with an index of where each block starts, so any block is
read without the ones before it. Segments are rows of a Parquet table, which
every store that Spark reaches can hold and which a retried task replaces whole.

Layout of a segment, little-endian: the bytes ``PFR1``, the number of ids (u32),
of blocks (u32) and of exceptions (u32); for each block its minimum (u32), start
in the packed bytes (u32), first exception (u32) and width (u8); for each
exception its high bits (u32) and place in the block (u8); then the packed bytes.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taskweave.llm.tokens import encoder, with_end
from taskweave.llm.units import slices, starts

BLOCK = 128
#: Share of a block's values that its width must hold.
FITTING = 0.9
#: Bytes of text whose ids make one segment.
SEGMENT_BYTES = 4_000_000
MAGIC = b"PFR1"
HEADER = struct.Struct("<4s3I")

SEGMENTS = "part int, segment int, n_ids long, doc_ids array<long>, lengths array<long>, payload binary"
_ARROW = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("n_ids", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("payload", pa.binary())])


def pack_ids(ids: np.ndarray) -> bytes:
    """Code unsigned 32-bit ``ids`` as one segment."""
    count = -(-len(ids) // BLOCK)
    if not count:
        return HEADER.pack(MAGIC, 0, 0, 0)
    blocks = np.full(count * BLOCK, ids[-1], np.uint32)
    blocks[:len(ids)] = ids
    blocks = blocks.reshape(count, BLOCK)
    low = blocks.min(axis=1)
    rest = blocks - low[:, None]
    bits = np.frexp(rest.astype(np.float64))[1].astype(np.uint8)  # bit length of each value
    width = np.partition(bits, int(FITTING * BLOCK), axis=1)[:, int(FITTING * BLOCK)]
    row, place = np.nonzero(bits > width[:, None])
    high = (rest[row, place].astype(np.uint64) >> width[row].astype(np.uint64)).astype(np.uint32)
    begins = starts(width.astype(np.int64) * (BLOCK // 8))
    packed = np.empty(begins[-1], np.uint8)
    for w in np.unique(width[width > 0]).tolist():
        rows = np.flatnonzero(width == w)
        spread = np.unpackbits(rest[rows].view(np.uint8).reshape(-1, 4), axis=1, count=w, bitorder="little")
        coded = np.packbits(spread.reshape(len(rows), -1), axis=1, bitorder="little")
        packed[begins[rows][:, None] + np.arange(coded.shape[1])] = coded
    return b"".join([HEADER.pack(MAGIC, len(ids), count, len(row)), low.tobytes(),
                     begins[:-1].astype(np.uint32).tobytes(), np.searchsorted(row, np.arange(count)).astype(np.uint32).tobytes(),
                     width.tobytes(), high.tobytes(), place.astype(np.uint8).tobytes(), packed.tobytes()])


def unpack_ids(payload: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of blocks ``first`` to ``last`` (not included; by default all) of a segment."""
    magic, n_ids, count, exceptions = HEADER.unpack_from(payload)
    if magic != MAGIC:
        raise ValueError("not a segment of token ids")
    last = count if last is None else min(last, count)
    if first >= last:
        return np.empty(0, np.uint32)
    at = HEADER.size
    fields = []
    for kind, size in ((np.uint32, count), (np.uint32, count), (np.uint32, count), (np.uint8, count),
                       (np.uint32, exceptions), (np.uint8, exceptions)):
        fields.append(np.frombuffer(payload, kind, size, at))
        at += fields[-1].nbytes
    low, begins, patches, width, high, place = fields
    packed = np.frombuffer(payload, np.uint8, offset=at)
    rest = np.zeros((last - first, BLOCK), np.uint32)
    for w in np.unique(width[first:last]).tolist():
        if w:
            rows = np.flatnonzero(width[first:last] == w)
            coded = packed[begins[first:last][rows].astype(np.int64)[:, None] + np.arange(w * BLOCK // 8)]
            spread = np.zeros((len(rows) * BLOCK, 32), np.uint8)
            spread[:, :w] = np.unpackbits(coded, axis=1, bitorder="little").reshape(-1, w)
            rest[rows] = np.packbits(spread, axis=1, bitorder="little").view(np.uint32).reshape(-1, BLOCK)
    bounds = np.append(patches, exceptions)
    begin, end = int(bounds[first]), int(bounds[last])
    row = np.repeat(np.arange(last - first), np.diff(bounds[first:last + 1].astype(np.int64)))
    rest[row, place[begin:end]] |= high[begin:end] << width[first:last][row].astype(np.uint32)
    ids = (rest + low[first:last, None]).reshape(-1)
    return ids[:n_ids - first * BLOCK]


def write_ids(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of all ``docs`` (doc_id, text) to ``folder`` in ascending ``doc_id`` order.

    ``end_id`` follows each document; a null or empty text is that id alone. A
    null ``doc_id`` comes first. Rows that repeat a ``doc_id`` follow each other
    in the order of their texts' hashes. Other columns are left out.
    """
    def encode(batches):
        part, segment = TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            ids = with_end(encoder(tokenizer).encode(batch.column("text")), end_id)
            row = 0
            for piece in slices([batch.select(["doc_id", "text"])], limit=SEGMENT_BYTES):
                end = row + piece.num_rows
                begin, stop = ids.offsets[row], ids.offsets[end]
                yield pa.record_batch([pa.array([x], f.type) for x, f in zip(
                    (part, segment, int(stop - begin), piece.column("doc_id").to_pylist(), ids.lengths[row:end].tolist(),
                     pack_ids(ids.values[begin:stop])), _ARROW, strict=True)], schema=_ARROW)
                row, segment = end, segment + 1

    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(encode, SEGMENTS).write.option("compression", "none").parquet(folder)


def read_ids(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Read the documents of ``folder`` back.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``,
    ``ids_crc32`` and, unless ``with_ids`` is false, ``token_ids``. The ids are
    little-endian unsigned 32-bit numbers, and the checksum is that of their bytes.
    """
    segments = spark.read.schema(SEGMENTS).parquet(folder)
    sizes = segments.select("part", "segment", "n_ids")
    earlier = (Window.unboundedPreceding, -1)
    # One small row per part of the files.
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias("part_start"))
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment").rowsBetween(*earlier))
    begins = (sizes.withColumn("before", F.coalesce(within, F.lit(0))).join(parts, "part")
              .select("part", "segment", (F.col("part_start") + F.col("before")).alias("segment_start")))

    def decode(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                part, segment, doc_ids, lengths, payload = (batch.column(c)[i] for c in names)
                ids, offsets = unpack_ids(payload.as_py()), starts(lengths.values.to_numpy())
                data = [ids[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                n = len(data)
                columns = {"part": pa.array([part.as_py()] * n, pa.int32()),
                           "segment": pa.array([segment.as_py()] * n, pa.int32()), "doc_id": doc_ids.values,
                           "start": pa.array(offsets[:-1]), "n_tokens": lengths.values,
                           "ids_crc32": pa.array([zlib.crc32(d) for d in data], pa.int64())}
                yield pa.record_batch(columns | ({"token_ids": pa.array(data, pa.binary())} if with_ids else {}))

    names = ["part", "segment", "doc_ids", "lengths", "payload"]
    schema = "part int, segment int, doc_id long, start long, n_tokens long, ids_crc32 long"
    found = segments.select(*names).mapInArrow(decode, schema + ", token_ids binary" * with_ids)
    return (found.join(begins, ["part", "segment"])
            .withColumn("start", F.col("segment_start") + F.col("start")).drop("part", "segment", "segment_start"))
