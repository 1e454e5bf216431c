"""Packing documents into training sequences of a fixed number of tokens.

Bounded-space packing: each task keeps a fixed number of open windows. A piece
goes to the window it fills best; when it fits in none, the fullest window is
topped up with the head of the piece and leaves. Windows still open at the end
of a task are merged with those of other tasks, a bounded number at a time,
until one group is left. Only the last window of that group is padded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskweave.llm.storage import store
from taskweave.llm.tokens import encoder, with_end
from taskweave.llm.units import slices

#: Open windows of one task.
OPEN_WINDOWS = 64
#: Tasks whose open windows are merged by one task.
MERGED_TASKS = 64
#: Rows of one output batch.
BATCH_ROWS = 2000

SCHEMA = ("doc_id long, start long, length long, doc_tokens long, token_ids binary, "
          "sequence_id long, offset long, task int, is_open boolean")
_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("doc_tokens", pa.int64()), ("token_ids", pa.binary()), ("sequence_id", pa.int64()),
                    ("offset", pa.int64()), ("task", pa.int32()), ("is_open", pa.bool_())])


class Packer:
    """Places pieces ``(doc_id, start, ids, doc_tokens)`` into windows of ``size`` ids."""

    def __init__(self, size: int, open_windows: int, first_id: int, task: int):
        self.size, self.limit, self.next_id, self.task = size, open_windows, first_id, task
        self.free: list[int] = []
        self.windows: list[list[tuple]] = []
        self.rows: list[tuple] = []

    def add(self, doc_id, start: int, ids: np.ndarray, doc_tokens: int) -> None:
        while len(ids) >= self.size:
            self._emit([(doc_id, start, ids[:self.size], doc_tokens)], False)
            start, ids = start + self.size, ids[self.size:]
        while len(ids):
            fits = [(free, i) for i, free in enumerate(self.free) if free >= len(ids)]
            if fits:
                at = min(fits)[1]
            elif len(self.free) < self.limit:
                self.free.append(self.size)
                self.windows.append([])
                at = len(self.free) - 1
            else:
                at = min(range(len(self.free)), key=self.free.__getitem__)
            take = min(len(ids), self.free[at])
            self.windows[at].append((doc_id, start, ids[:take], doc_tokens))
            self.free[at] -= take
            start, ids = start + take, ids[take:]
            if not self.free[at]:
                self.free.pop(at)
                self._emit(self.windows.pop(at), False)

    def close(self, last: bool) -> None:
        """Give out the open windows: as they are if ``last``, else marked for merging."""
        for window in self.windows:
            self._emit(window, not last)
        self.free, self.windows = [], []

    def _emit(self, window: list[tuple], is_open: bool) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in window:
            self.rows.append((doc_id, start, len(ids), doc_tokens, ids.tobytes(), self.next_id, offset,
                              self.task, is_open))
            offset += len(ids)
        self.next_id += 1

    def batches(self, least: int = 1) -> Iterator[pa.RecordBatch]:
        """The rows given out so far, once there are ``least``."""
        if len(self.rows) >= least:
            for i in range(0, len(self.rows), BATCH_ROWS):
                columns = zip(*self.rows[i:i + BATCH_ROWS], strict=True)
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _ARROW, strict=True)],
                                      schema=_ARROW)
            self.rows = []


def _first_id(level: int, task: int) -> int:
    """Sequence ids of different levels and tasks never meet."""
    return (level << 56) | (task << 32)


def pack(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048,
         open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """Pack all ``docs`` (doc_id, text) into sequences of ``size`` token ids.

    Returns one row per piece: ``doc_id``, ``start`` (ids of the document before
    the piece), ``length``, ``doc_tokens`` (ids of the whole document),
    ``token_ids`` (little-endian unsigned 32-bit), ``sequence_id`` and ``offset``
    in that sequence. ``end_id`` follows each document, so a null or empty text
    is one id long. Documents that repeat a ``doc_id`` are packed one by one.
    Other columns are left out. An empty table gives no rows.
    """
    def first(batches):
        task = TaskContext.get().partitionId()
        packer = Packer(size, open_windows, _first_id(0, task), task)
        for batch in slices(batches):
            ids = with_end(encoder(tokenizer).encode(batch.column("text")), end_id)
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                packer.add(doc_id, 0, ids.row(i), int(ids.offsets[i + 1] - ids.offsets[i]))
                yield from packer.batches(BATCH_ROWS)
        packer.close(last=False)
        yield from packer.batches()

    packed = store(docs.select("doc_id", "text").mapInArrow(first, SCHEMA), "packing", ["is_open"])
    full, level = [packed.where("not is_open")], 0
    while True:
        level += 1
        tasks = packed.where("is_open").agg(F.max("task")).first()[0]
        if tasks is None:
            break
        last = tasks < MERGED_TASKS
        packed = store(_merged(packed.where("is_open"), size, open_windows, level, last), "packing", ["is_open"])
        full.append(packed.where("not is_open"))
    result = full[0]
    for more in full[1:]:
        result = result.unionByName(more)
    return result.drop("task", "is_open")


def _merged(left: DataFrame, size: int, open_windows: int, level: int, last: bool) -> DataFrame:
    """Pack the open windows of every ``MERGED_TASKS`` tasks together."""
    def merge(key, table):
        group = key[0].as_py()
        packer = Packer(size, open_windows, _first_id(level, group), group)
        rows = table.select(["doc_id", "start", "length", "token_ids", "doc_tokens"]).to_pylist()
        rows.sort(key=lambda r: (-r["length"], r["doc_id"] is None, r["doc_id"] or 0, r["start"], r["token_ids"]))
        for r in rows:
            packer.add(r["doc_id"], r["start"], np.frombuffer(r["token_ids"], np.uint32), r["doc_tokens"])
        if last:
            packer = _topped_up(packer)
        packer.close(last)
        return pa.Table.from_batches(packer.batches(), _ARROW)

    grouped = left.withColumn("task", F.floor(F.col("task") / MERGED_TASKS).cast("int"))
    return grouped.groupBy("task").applyInArrow(merge, SCHEMA)


def _topped_up(packer: Packer) -> Packer:
    """Refill the last open windows one after the other, so that only one stays short."""
    windows, packer.windows, packer.free, packer.limit = packer.windows, [], [], 1
    for window in windows:
        for piece in window:
            packer.add(*piece)
    return packer
