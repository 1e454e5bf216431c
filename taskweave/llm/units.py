"""Texts as runs of recurring units, so that work per word is done once per distinct word.

A batch of texts is cut at spaces in Arrow and its units are dictionary-coded.
A function of one unit (its token ids, its word hashes, ...) then runs once for
each distinct unit, and a ragged gather spreads the results over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer single text is a slice of its own.
SLICE_BYTES = 24_000_000


class Ragged(NamedTuple):
    """Rows of different lengths: row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, i: int) -> np.ndarray:
        return self.values[self.offsets[i]:self.offsets[i + 1]]

    def take(self, rows: np.ndarray) -> Ragged:
        """The given rows, in that order and as often as they are named."""
        lengths = self.lengths[rows]
        offsets = starts(lengths)
        at = np.arange(offsets[-1]) + np.repeat(self.offsets[:-1][rows] - offsets[:-1], lengths)
        return Ragged(self.values[at], offsets)

    def merge(self, outer: np.ndarray) -> Ragged:
        """Rows joined into longer ones: ``outer`` holds the new boundaries as row numbers."""
        return Ragged(self.values, self.offsets[outer])


def starts(lengths: np.ndarray) -> np.ndarray:
    """Offsets of rows with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flat_ragged(rows: list[list[int]], dtype) -> Ragged:
    """Many short lists of numbers as one ragged array."""
    lengths = np.fromiter(map(len, rows), np.int64, len(rows))
    return Ragged(np.fromiter((v for r in rows for v in r), dtype, int(lengths.sum())), starts(lengths))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` holds about ``limit`` bytes at most."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        begin = 0
        while begin < batch.num_rows:
            before = size[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(size, before + limit, "right")))
            yield batch.slice(begin, end - begin)
            begin = end


def cut(texts: pa.Array, at: str = " ") -> tuple[Ragged, list[str]]:
    """Texts (null: empty) cut at every ``at``: unit numbers of each text, distinct units."""
    parts = pc.split_pattern(pc.fill_null(texts, ""), pattern=at)
    coded = parts.flatten().dictionary_encode()
    offsets = parts.offsets.to_numpy().astype(np.int64)
    return Ragged(coded.indices.to_numpy(), offsets - offsets[0]), coded.dictionary.to_pylist()


def distinct(items: list[str]) -> tuple[np.ndarray, list[str]]:
    """The number of each item's value, and the distinct values."""
    coded = pa.array(items, pa.string()).dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary.to_pylist()
