"""SentencePiece encoding and decoding with work shared between common prefixes.

A SentencePiece model never joins text across the mark that replaces a space, so
a text is the sequence of its marked words. The distinct words of a batch are
sorted, which lays them out as a trie in depth-first order: each word keeps the
forward states of the letters it shares with the word before it and computes
only the rest. The state of a prefix is the last piece of its best segmentation.
For byte-pair models, whose best segmentation is the one their merges produce,
that piece is the only one whose neighbour on the left could stand next to it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from taskweave.llm.storage import widened
from taskweave.llm.units import Ragged, cut, flat_ragged, slices

MARK = "▁"
_RUN = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
#: Neighbouring pieces whose fit is remembered.
REMEMBERED = 1 << 18
#: Bytes of text encoded at once.
BATCH_BYTES = 8_000_000


class PieceEncoder:
    """Encodes marked words of a byte-pair SentencePiece model with byte fallback."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        self.pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.bytes = {i: int(p[3:5], 16) for i, p in enumerate(self.pieces) if model.is_byte(i)}
        self.byte_ids = {value: i for i, value in self.bytes.items()}
        special = {i for i in range(len(self.pieces)) if model.is_control(i) or model.is_unknown(i)}
        self.numbers = {p: i for i, p in enumerate(self.pieces) if i not in special and i not in self.bytes}
        self.scores = {p: model.get_score(i) for p, i in self.numbers.items()}
        self.spelled = [bytes([self.bytes[i]]) if i in self.bytes else b"" if i in special
                        else p.replace(MARK, " ").encode() for i, p in enumerate(self.pieces)]
        #: The longest piece that ends with these letters, three of them or a whole shorter piece.
        self.reach: dict[str, int] = {}
        for piece in self.numbers:
            self.reach[piece[-3:]] = max(len(piece), self.reach.get(piece[-3:], 0))
        self.known: dict[int, bool] = {}

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best-scored neighbours first, the leftmost of equals."""
        parts = list(text)
        while True:
            best = max(((self.scores[parts[i] + parts[i + 1]], -i) for i in range(len(parts) - 1)
                        if parts[i] + parts[i + 1] in self.scores), default=None)
            if best is None:
                return parts
            at = -best[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def fits(self, left: str, right: str) -> bool:
        """Whether ``left`` and ``right`` stay apart when merged on their own.

        A letter that is no piece never merges, so it counts as no neighbour.
        """
        key = self.numbers.get(left, -1) * len(self.pieces) + self.numbers[right]
        found = self.known.get(key)
        if found is None:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            found = self.known[key] = self.merged(left + right) == ([left, right] if left else [right])
        return found

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of each word, in the order given."""
        out: list[list[int]] = [[] for _ in words]
        last: list[str] = [""]  # last piece of the best segmentation of each prefix
        before = ""
        for number in sorted(range(len(words)), key=words.__getitem__):
            word, shared = words[number], 0
            while shared < min(len(word), len(before)) and word[shared] == before[shared]:
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                last.append(self._last_piece(word, end, last))
            before, end, found = word, len(word), []
            while end:
                found.append(last[end])
                end -= len(last[end])
            for piece in reversed(found):
                if piece in self.numbers:
                    out[number].append(self.numbers[piece])
                else:
                    out[number] += [self.byte_ids[b] for b in piece.encode("utf-8", "replace")]
        return out

    def _last_piece(self, word: str, end: int, last: list[str]) -> str:
        for begin in range(max(0, end - self.reach.get(word[max(0, end - 3):end], 2)), end - 1):
            piece = word[begin:end]
            if piece in self.numbers and self.fits(last[begin], piece):
                return piece
        return word[end - 1]

    def encode(self, texts: pa.Array) -> Ragged:
        """Ids of each text; null and empty texts have none."""
        texts = pc.fill_null(texts, "")
        units, names = cut(texts)
        odd = np.fromiter((not n or MARK in n for n in names), bool, len(names))
        rows = np.logical_or.reduceat(odd[units.values], units.offsets[:-1]) if len(texts) else odd
        words = [MARK + n for n in names]
        # Runs of spaces belong to the word after them, so these texts are cut anew.
        runs = [_RUN.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts.filter(pa.array(rows)).to_pylist()]
        more = sorted({w for run in runs for w in run} - set(words)) if runs else []
        words += more
        place = {w: i for i, w in enumerate(words)} if runs else {}
        again = flat_ragged([[place[w] for w in run] for run in runs], np.int64)
        both = Ragged(np.concatenate([units.values, again.values]),
                      np.concatenate([units.offsets, units.offsets[-1] + again.offsets[1:]]))
        order = np.arange(len(texts))
        order[rows] = len(texts) + np.arange(len(runs))
        chosen = both.take(order) if runs else units
        return flat_ragged(self.encode_words(words), np.uint32).take(chosen.values).merge(chosen.offsets)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids."""
        text = b"".join(map(self.spelled.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=1)
def encoder(path: str) -> PieceEncoder:
    """The encoder of a file, loaded once in each worker process."""
    return PieceEncoder(path)


def encode(docs: DataFrame, model: str) -> DataFrame:
    """The piece ids of every row of ``docs`` (text, and any columns to carry along).

    Adds ``piece_ids`` (little-endian unsigned 32-bit; empty for null and empty
    texts) and ``n_pieces``. Columns of these names are replaced.
    """
    carried = docs.drop("piece_ids", "n_pieces")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=BATCH_BYTES):
            ids = encoder(model).encode(batch.column("text"))
            data = pa.array([ids.row(i).tobytes() for i in range(batch.num_rows)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, data, pa.array(ids.lengths)],
                                             names=[*batch.schema.names, "piece_ids", "n_pieces"])

    return carried.mapInArrow(apply, widened(carried, "piece_ids binary, n_pieces long"))


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """The text of every row of ``encoded`` (piece_ids, and any columns to carry along).

    Adds ``decoded``, empty without ids. Spaces return for marks, so a text that
    held the mark itself comes back with spaces. A column of that name is replaced.
    """
    carried = encoded.drop("decoded")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "piece_ids"):
            texts = [encoder(model).decode(np.frombuffer(row or b"", np.uint32)) for row in batch.column("piece_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*batch.schema.names, "decoded"])

    return carried.mapInArrow(apply, widened(carried, "decoded string"))
