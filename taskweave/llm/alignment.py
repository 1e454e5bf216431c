"""Token alignment between two tokenizers through the bytes that their tokens cover.

Each tokenizer gives a sparse matrix of its tokens and the bytes they cover. The
product of the first matrix with the transpose of the second links the tokens that
share bytes. Offsets where tokens of both end cut a text into groups, the smallest
stretches that both spell completely; the same product over tokens and groups links
all tokens that share one. Matrices are kept as compressed sparse rows and
multiplied row by row.

Neither tokenizer joins text across a space, so each distinct word of a block of
documents is aligned once and the result is spread over the texts.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from taskweave.llm.storage import store, widened
from taskweave.llm.units import Ragged, cut, slices, starts

#: Bytes of text in a block, whose documents share one list of linked id pairs.
BLOCK_BYTES = 8_000_000
#: Words of texts to which the result of a block is spread at once.
SPREAD = 1 << 16
#: Words aligned at once, and those encoded as one text.
WORDS, JOINED = 10_000, 200
#: Entries of a product worked out at once.
ENTRIES = 1 << 18


def product(left: Ragged, right: Ragged) -> tuple[Ragged, np.ndarray]:
    """The product of two 0/1 matrices given as the columns of each row.

    Row i of the result merges the rows of ``right`` that row i of ``left``
    names (Gustavson's order). Returns its columns, and with each entry how often
    it was met.
    """
    width = int(right.values.max(initial=0)) + 1
    size = starts(right.lengths[left.values])[left.offsets]  # entries before each row, copies included
    columns, counts, lengths, begin = [], [], [], 0
    while begin < len(left.lengths):
        end = max(begin + 1, int(np.searchsorted(size, size[begin] + ENTRIES, "right")) - 1)
        part = Ragged(left.values[left.offsets[begin]:left.offsets[end]], left.offsets[begin:end + 1] - left.offsets[begin])
        met = right.take(part.values).merge(part.offsets)
        cells, times = np.unique(np.repeat(np.arange(end - begin), met.lengths) * width + met.values, return_counts=True)
        columns.append(cells % width)
        counts.append(times)
        lengths.append(np.bincount(cells // width, minlength=end - begin))
        begin = end
    joined = [np.concatenate(x) if x else np.empty(0, np.int64) for x in (columns, counts, lengths)]
    return Ragged(joined[0], starts(joined[2])), joined[1]


class Alignment(NamedTuple):
    """Two token sequences over the same bytes, given by the lengths of their tokens."""

    first: np.ndarray
    second: np.ndarray

    def overlaps(self) -> tuple[Ragged, np.ndarray]:
        """For each first token the second tokens that share bytes with it, and how many bytes."""
        covered = Ragged(np.arange(self.first.sum()), starts(self.first))
        covering = Ragged(np.repeat(np.arange(len(self.second)), self.second), np.arange(self.second.sum() + 1))
        return product(covered, covering)

    def ends(self) -> np.ndarray:
        """Byte offsets where a group ends."""
        return np.intersect1d(np.cumsum(self.first), np.cumsum(self.second), assume_unique=True)

    def members(self) -> tuple[Ragged, Ragged]:
        """Groups by first token, and second tokens by group."""
        ends = self.ends()
        first, second = (np.searchsorted(ends, np.cumsum(x)) for x in self)
        return (Ragged(first, np.arange(len(first) + 1)),
                Ragged(np.arange(len(second)), np.searchsorted(second, np.arange(len(ends) + 1))))

    def shared_groups(self) -> Ragged:
        """For each first token the second tokens in its group."""
        return product(*self.members())[0]


class Words(NamedTuple):
    """Aligned words: groups and links of each, none where a tokenizer doesn't spell the word."""

    spelled: np.ndarray
    groups: pa.Array  # as text: ``1,2|3;4|5`` has tokens 1 and 2 beside 3, then 4 beside 5
    counts: np.ndarray  # columns: first tokens, second tokens, groups, links, links within groups
    pairs: Ragged  # the linked ids as one number, first id * 2 ** 32 + second id

    @staticmethod
    def together(parts: list[Words]) -> Words:
        """Several runs of words as one."""
        spelled, groups, counts, pairs = zip(*parts, strict=True)
        return Words(np.concatenate(spelled), pa.concat_arrays(groups), np.concatenate(counts),
                     Ragged(np.concatenate([p.values for p in pairs]), starts(np.concatenate([p.lengths for p in pairs]))))


class Aligner:
    """Encodes words with a byte-level tokenizer and a SentencePiece model and aligns their tokens."""

    def __init__(self, first: str, second: str):
        self.first = Tokenizer.from_file(first)
        self.first.encode_special_tokens = True
        with open(first, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        letters = _byte_letters()
        self.first_bytes = [b""] * (self.first.get_vocab_size() + 1)
        for token, number in vocabulary.items():
            if all(c in letters for c in token):
                self.first_bytes[number] = bytes(letters[c] for c in token)
        self.second = SentencePieceProcessor(model_file=second)
        self.second_bytes = []
        for i in range(self.second.get_piece_size()):
            piece = self.second.id_to_piece(i)
            self.second_bytes.append(bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode())
        self.sizes = [np.array(list(map(len, x))) for x in (self.first_bytes, self.second_bytes)]

    def align(self, words: list[str]) -> Words:
        """Each word with a space before it."""
        coded = self._encode([words[i:i + JOINED] for i in range(0, len(words), JOINED)])
        a, b = (Ragged(np.concatenate([r[k].values for r in coded]), starts(np.concatenate([r[k].lengths for r in coded])))
                for k in (0, 1))
        both = Alignment(self.sizes[0][a.values], self.sizes[1][b.values])
        links, _ = both.overlaps()
        of_first, of_group = both.members()
        pairs = (np.repeat(a.values, links.lengths) << 32) + b.values[links.values]
        group = np.append(of_first.values, len(of_group.lengths))[a.offsets]  # groups before each word
        within = starts(of_group.lengths[of_first.values])[a.offsets]
        counts = np.stack([a.lengths, b.lengths, np.diff(group), np.diff(links.offsets[a.offsets]), np.diff(within)], axis=1)
        edges = np.searchsorted(of_first.values, np.arange(len(of_group.lengths) + 1))
        spelled = pc.binary_join_element_wise(joined(pa.array(a.values).cast(pa.string()), edges, ","),
                                              joined(pa.array(b.values).cast(pa.string()), of_group.offsets, ","), "|")
        return Words(a.lengths > 0, joined(spelled, group, ";"), counts, Ragged(pairs, links.offsets[a.offsets]))

    def _encode(self, runs: list[list[str]]) -> list[tuple[Ragged, Ragged]]:
        """Both tokenizers' ids of each word, each run of words encoded as one text and cut where its words end.

        If a token crosses such a place or the bytes differ, the words of the run
        are encoded alone; one that still differs has no ids.
        """
        texts = [" ".join(words) for words in runs]
        first = [e.ids for e in self.first.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]
        out = []
        for words, text, *ids in zip(runs, texts, first, self.second.encode(texts, num_threads=1), strict=True):
            ends = np.cumsum([len(w.encode()) + 1 for w in words])
            found = [_cut(x, (" " + text).encode(), ends, *names)
                     for x, names in zip(ids, ((self.first_bytes, self.sizes[0]), (self.second_bytes, self.sizes[1])), strict=True)]
            if None not in found:
                out.append(tuple(found))
            elif len(words) > 1:
                out += self._encode([[w] for w in words])
            else:
                out.append((Ragged(np.empty(0, np.int64), np.zeros(2, np.int64)),) * 2)
        return out


def _cut(ids: list[int], text: bytes, ends: np.ndarray, names: list[bytes], sizes: np.ndarray) -> Ragged | None:
    """The ids between the ``ends`` of words; None if they don't spell ``text`` or cross an end."""
    if b"".join(map(names.__getitem__, ids)) != text:
        return None
    values = np.array(ids, np.int64)
    reached = np.cumsum(sizes[values])
    places = np.searchsorted(reached, ends)
    return Ragged(values, np.append(0, places + 1)) if np.array_equal(reached[places], ends) else None


def joined(parts: pa.Array, offsets: np.ndarray, by: str) -> pa.Array:
    """Strings put together into those between two offsets each."""
    return pc.binary_join(pa.ListArray.from_arrays(offsets.astype(np.int32), parts), by)


def _byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones for
    themselves, the others in order from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def aligner(first: str, second: str) -> Aligner:
    """The aligner of two files, loaded once in each worker process."""
    return Aligner(first, second)


def words_of(texts: pa.Array) -> tuple[Ragged, list[str]]:
    """Word numbers of each text, and the distinct words.

    White space after a space belongs to the token before or after it, so a text
    with such a place counts as one word.
    """
    units, names = cut(texts)
    loose = np.fromiter((not n or n[0].isspace() for n in names), bool, len(names))[units.values]
    whole = np.add.reduceat(loose, units.offsets[:-1], dtype=np.int64) > 0 if len(texts) else loose
    if not whole.any():
        return units, names
    more = texts.filter(pa.array(whole)).to_pylist()
    both = Ragged(np.append(units.values, len(names) + np.arange(len(more))),
                  np.append(units.offsets, units.offsets[-1] + 1 + np.arange(len(more))))
    order = np.arange(len(texts))
    order[whole] = len(texts) + np.arange(len(more))
    return both.take(order), names + [t or "" for t in more]


def align(docs: DataFrame, first: str, second: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every row of ``docs`` (doc_id, text).

    ``first`` is the file of a byte-level tokenizer, which gets a space before the
    text; ``second`` is a SentencePiece model, which adds one itself. Returns
    ``doc_id``, the numbers of tokens (``n_a``, ``n_b``), groups, links (pairs of
    tokens that share bytes) and ``n_group_links`` (pairs within a group);
    ``groups_sha256`` of the groups as text; ``n_best``, the links whose pair of ids
    is linked in as many documents as any pair of its first id, and ``count_sum``,
    those numbers of documents added up over all links. A text that is null or
    empty, or that a tokenizer doesn't spell exactly, has no tokens: all numbers are
    0 and the digest is empty. Other columns are ignored.
    """
    read = store(_aligned(docs.select("doc_id", "text"), first, second), "alignment")
    pairs = read.where("pairs is not null").select(
        "block", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "pair")).select("block", "place", "pair.*")
    counts = pairs.groupBy("pairs").agg(F.sum("documents").alias("count")).withColumn(
        "best", F.col("count") == F.max("count").over(Window.partitionBy(F.shiftright("pairs", 32))))
    known = pairs.join(counts, "pairs").select(F.col("block").alias("of_block"), "place", "count", "best")
    out = widened(docs.select("doc_id"), "n_a long, n_b long, n_groups long, n_links long, n_group_links long, "
                                         "groups_sha256 string, n_best long, count_sum long")
    texts = read.where("pairs is null").drop("pairs", "documents")
    return texts.groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(_weigh, out)


NUMBERS = ["n_a", "n_b", "n_groups", "n_links", "n_group_links"]
#: Columns of the stored documents and blocks.
COLUMNS = dict.fromkeys(["block", *NUMBERS], "long") | {
    "groups_sha256": "string", "links": "array<int>", "times": "array<int>", "pairs": "array<long>", "documents": "array<long>"}


def _aligned(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Each document's numbers and links. The links point into the ``pairs`` of a row that
    follows each block, with the number of its documents that hold each."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for block, batch in enumerate((s for s in slices(batches, limit=BLOCK_BYTES) if s.num_rows), block):
            yield from _align_block(batch, block, aligner(first, second))

    return docs.mapInArrow(apply, widened(docs.select("doc_id"), ", ".join(f"{n} {kind}" for n, kind in COLUMNS.items())))


def _align_block(batch: pa.RecordBatch, block: int, tokenizers: Aligner) -> Iterator[pa.RecordBatch]:
    units, names = words_of(batch.column("text"))
    words = Words.together([tokenizers.align(names[i:i + WORDS]) for i in range(0, len(names), WORDS)])
    pairs, codes = np.unique(words.pairs.values, return_inverse=True)
    coded, documents = Ragged(codes, words.pairs.offsets), np.zeros(len(pairs), np.int64)
    begin = 0
    while begin < batch.num_rows:
        end = max(begin + 1, int(np.searchsorted(units.offsets, units.offsets[begin] + SPREAD, "right")) - 1)
        texts, own = batch.slice(begin, end - begin), units.take(np.arange(begin, end))
        usable = np.minimum.reduceat(words.spelled[own.values], own.offsets[:-1])
        usable &= pc.fill_null(pc.binary_length(texts.column("text")), 0).to_numpy(zero_copy_only=False) > 0
        totals = np.add.reduceat(words.counts[own.values], own.offsets[:-1]) * usable[:, None]
        groups = joined(words.groups.take(pa.array(own.values)), own.offsets, ";")
        digests = [hashlib.sha256(g.as_buffer()).hexdigest() if ok else "" for g, ok in zip(groups, usable, strict=True)]
        met = coded.take(own.values).merge(own.offsets)
        text = np.repeat(np.arange(len(usable)), met.lengths)
        cells, times = np.unique((text * len(pairs) + met.values)[usable[text]], return_counts=True)
        links = cells % max(1, len(pairs))
        edges = np.searchsorted(cells, np.arange(len(usable) + 1) * len(pairs)).astype(np.int32)
        documents += np.bincount(links, minlength=len(pairs))
        yield _batch(texts.column("doc_id"), block=np.full(len(usable), block), **dict(zip(NUMBERS, totals.T, strict=True)),
                     groups_sha256=digests, links=pa.ListArray.from_arrays(edges, links.astype(np.int32)),
                     times=pa.ListArray.from_arrays(edges, times.astype(np.int32)))
        begin = end
    yield _batch(pa.nulls(1, batch.column("doc_id").type), block=[block], pairs=[pairs], documents=[documents])


def _batch(doc_id: pa.Array, **columns) -> pa.RecordBatch:
    """Rows with these columns, the others null."""
    kinds = {"long": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64())}
    arrays = [pa.array(columns[n], kinds[kind]) if n in columns else pa.nulls(len(doc_id), kinds[kind])
              for n, kind in COLUMNS.items()]
    return pa.RecordBatch.from_arrays([doc_id, *arrays], names=["doc_id", *COLUMNS])


def _weigh(texts: pa.Table, known: pa.Table) -> pa.Table:
    """The documents of a block with what the whole corpus says about their links."""
    place = known["place"].to_numpy()
    count, best = np.zeros(len(place), np.int64), np.zeros(len(place), bool)
    count[place], best[place] = known["count"].to_numpy(), known["best"].to_numpy()
    links, times = (texts[c].combine_chunks() for c in ("links", "times"))
    at, often = links.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
    edges = starts(pc.list_value_length(links).to_numpy())
    sums = [np.diff(starts(often * of[at])[edges]) for of in (best, count)]
    return texts.drop_columns(["block", "links", "times"]).append_column("n_best", pa.array(sums[0])).append_column(
        "count_sum", pa.array(sums[1]))
