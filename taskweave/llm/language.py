"""Languages of a text as a mixture, inferred from letter trigrams.

Each language has a distribution over letter trigrams. A text is cut into spans
of neighbouring trigrams, and expectation-maximisation estimates which share of
the spans each language wrote. Sets of one, two, ... of the likeliest languages
compete by their likelihood less a penalty for every further language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskweave.llm.storage import widened
from taskweave.llm.units import slices, starts

#: Hash buckets of trigrams, and how often each counts before any text is seen.
BUCKETS, SMOOTHING = 1 << 16, 0.5
#: Trigrams of one span.
SPAN = 24
#: A letter is in three trigrams, so a trigram is a third of the evidence.
EVIDENCE = 1 / 3
#: Rounds of expectation-maximisation.
ROUNDS = 12
#: Bytes of text handled at once; trigrams take some ten times as much memory.
SLICE_BYTES = 6_000_000
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


class Trigrams(NamedTuple):
    """Trigram buckets of some texts; row i's are ``buckets[offsets[i]:offsets[i + 1]]``."""

    buckets: np.ndarray
    offsets: np.ndarray


def trigrams(texts: pa.Array) -> Trigrams:
    """One trigram around each letter. Case is ignored; a run of other characters is one gap."""
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    points = np.frombuffer("".join(t + "\n" for t in texts.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum(pc.utf8_length(texts).to_numpy() + 1)
    letter = _letters()[points]
    kept = np.flatnonzero(letter | np.append(True, letter[:-1]))
    codes = np.concatenate([[0], np.where(letter[kept], points[kept], 0), [0]]).astype(np.uint32)
    middle = np.flatnonzero(letter[kept])
    mixed = (codes[middle] * np.uint32(0x9E3779B1) + codes[middle + 1] * np.uint32(0x85EBCA77)
             + codes[middle + 2] * np.uint32(0xC2B2AE3D))
    buckets = ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(16)
    return Trigrams(buckets, np.searchsorted(kept[middle], np.append(0, ends)))


class Model(NamedTuple):
    """Log probabilities of the trigram buckets (rows) in each language (columns)."""

    languages: list[str]
    logs: np.ndarray


def train(labelled: DataFrame) -> Model:
    """Count the trigrams of every row of ``labelled`` (text, lang) by language.

    Rows without a text or a language are left out.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches, limit=SLICE_BYTES):
            found = trigrams(batch.column("text"))
            langs = batch.column("lang").dictionary_encode()
            of_row = np.repeat(langs.indices.to_numpy(zero_copy_only=False), np.diff(found.offsets))
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                total += np.bincount(found.buckets[of_row == i], minlength=BUCKETS)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.record_batch({"lang": pa.array([lang] * len(seen), pa.string()),
                                   "bucket": pa.array(seen, pa.int32()), "n": pa.array(total[seen])})

    known = labelled.where("text is not null and lang is not null").select("text", "lang")
    counts = (known.mapInArrow(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())  # at most BUCKETS rows a language
    languages = sorted(set(counts["lang"].to_pylist()))
    table = np.full((BUCKETS, len(languages)), SMOOTHING)
    place = {name: i for i, name in enumerate(languages)}
    columns = np.array([place[x] for x in counts["lang"].to_pylist()], int)
    table[counts["bucket"].to_numpy(), columns] += counts["n"].to_numpy()
    return Model(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def _mixture(likely: np.ndarray, rows: np.ndarray, begins: np.ndarray, sizes: np.ndarray,
             allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the ``allowed`` languages in each text, and the log-likelihood beyond ``likely``'s scale."""
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        joint = shares[rows] * likely
        total = np.maximum(joint.sum(axis=1), 1e-300)
        shares = np.add.reduceat(joint / total[:, None], begins) / sizes[:, None]
    total = np.maximum((shares[rows] * likely).sum(axis=1), 1e-300)
    return shares, np.add.reduceat(np.log(total), begins)


def infer(found: Trigrams, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text with letters: its row, the shares of its chosen languages, and those with all allowed."""
    lengths = np.diff(found.offsets)
    full = np.flatnonzero(lengths)
    count = len(model.languages)
    if not len(full) or not count:
        return full[:0], np.empty((0, count)), np.empty((0, count))
    sizes = -(-lengths[full] // SPAN)
    begins = starts(sizes)
    rows = np.repeat(np.arange(len(full)), sizes)
    edges = found.offsets[full][rows] + (np.arange(begins[-1]) - begins[rows]) * SPAN
    logs = np.stack([np.add.reduceat(model.logs[:, i][found.buckets], edges) for i in range(count)], axis=1)
    logs = logs.astype(np.float64) * EVIDENCE
    likely = np.exp(logs - logs.max(axis=1, keepdims=True))
    begins = begins[:-1]
    everything, _ = _mixture(likely, rows, begins, sizes, np.ones((len(full), count)))
    order = np.argsort(np.argsort(-everything, axis=1, kind="stable"), axis=1, kind="stable")
    best, chosen = np.full(len(full), -np.inf), everything
    for size in range(1, count + 1):
        shares, fit = _mixture(likely, rows, begins, sizes, (order < size).astype(float))
        fit -= (size - 1) * (np.log(sizes + 1) + 1)
        better = fit > best
        best, chosen = np.where(better, fit, best), np.where(better[:, None], shares, chosen)
    return full, chosen, everything


def detect(docs: DataFrame, model: Model) -> DataFrame:
    """The languages of every row of ``docs`` (doc_id, text, and any columns to carry along).

    Adds ``lang_pred`` (the language of the largest share; ``und`` if the text is
    null or has no letter), ``lang_score`` (its share when all languages compete,
    0 for ``und``) and ``lang_shares`` (language to share, those chosen). Columns
    of these names are replaced.
    """
    added = ["lang_pred", "lang_score", "lang_shares"]
    carried = docs.drop(*added)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE_BYTES):
            rows, chosen, everything = infer(trigrams(batch.column("text")), model)
            names, scores = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            shares = [[] for _ in range(batch.num_rows)]
            if len(rows):
                top = chosen.argmax(axis=1)
                names[rows] = np.array(model.languages, object)[top]
                scores[rows] = np.clip(everything[np.arange(len(rows)), top], 0, 1)
                for row, languages in zip(rows, chosen, strict=True):
                    shares[row] = [(model.languages[i], languages[i]) for i in np.flatnonzero(languages > 1e-3)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores),
                 pa.array(shares, pa.map_(pa.string(), pa.float64()))], names=[*batch.schema.names, *added])

    return carried.mapInArrow(apply, widened(carried, "lang_pred string, lang_score double, lang_shares map<string,double>"))

