"""Toxic spans and scores by a linear-chain conditional random field.

The field tags each word as toxic or not from the word's prefixes, its ending
and its neighbours' tags. It learns from labelled words. Labels come with whole
documents, so words are labelled first: a word is toxic if it, or a prefix of
it, occurs in toxic documents far more often than chance allows. Forward and
backward sums give each word's probability; the largest one of a document,
calibrated on the documents' labels, is its score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskweave.llm.storage import store, widened
from taskweave.llm.units import Ragged, cut, distinct, slices, starts

#: Labelled documents of either class that the field is fitted on, and the longest of them in
#: characters. Longer ones are not learnt from; every document is scored whole.
SAMPLE, LONGEST = 1500, 20_000
#: Buckets of hashed word features.
BUCKETS = 1 << 18
#: Evidence (likelihood-ratio statistic) from which a feature marks toxic words.
EVIDENCE = 16.0
#: Words of one chain; a longer text is several chains, one after the other.
CHAIN = 1024
ROUNDS, RATE, DECAY = 40, 0.5, 1e-6
#: Log odds of a word that shares no feature with any word learnt.
PRIOR = -8.0
SLICE_BYTES = 12_000_000

_WORD = re.compile(r"[^\W\d_]+")


class Words(NamedTuple):
    """Distinct words of some texts; for each text their numbers, and where each begins and ends."""

    names: list[str]
    text: Ragged
    begins: np.ndarray
    ends: np.ndarray


def words_of(texts: pa.Array) -> Words:
    """The words (runs of letters, lower-cased) of each text; null counts as empty."""
    units, names = cut(texts)
    found, spans, counts = [], [], np.ones(len(names), np.int64)
    for i, name in enumerate(names):
        if name.isalpha():
            found.append(name.lower())
            spans.append((0, len(name)))
        else:
            hits = [(m.group().lower(), m.span()) for m in _WORD.finditer(name)]
            counts[i] = len(hits)
            found += [h[0] for h in hits]
            spans += [h[1] for h in hits]
    codes, spelled = distinct(found)
    in_unit = np.array(spans, np.int64).reshape(-1, 2)
    of_unit = starts(counts)
    places = Ragged(np.arange(len(codes)), of_unit).take(units.values)
    # Where each unit begins in its text: units before it, and the space after each of them.
    widths = np.fromiter(map(len, names), np.int64, len(names))[units.values] + 1
    before = starts(widths)
    unit_begins = before[:-1] - np.repeat(before[units.offsets[:-1]], units.lengths)
    shift = np.repeat(unit_begins, places.lengths)
    return Words(spelled, Ragged(codes[places.values], places.offsets[units.offsets]),
                 in_unit[places.values, 0] + shift, in_unit[places.values, 1] + shift)


def features(names: list[str]) -> np.ndarray:
    """Buckets of each word's features: itself, its prefixes of three to six letters, its ending."""
    columns = [["=" + n for n in names], ["$" + n[-3:] for n in names]]
    columns += [[n[:k] if len(n) >= k else "=" + n for n in names] for k in (3, 4, 5, 6)]
    hashed = [pd.util.hash_array(np.array(c, object), categorize=False) for c in columns] if names else []
    return (np.stack(hashed, axis=1) % np.uint64(BUCKETS)).astype(np.int64) if names else np.empty((0, 6), np.int64)


class Chains:
    """The order in which all chains of a batch advance together, one word a step."""

    def __init__(self, text: Ragged):
        lengths = text.lengths
        pieces = -(-lengths // CHAIN)
        rows = np.repeat(np.arange(len(lengths)), pieces)
        number = np.arange(len(rows)) - np.repeat(starts(pieces)[:-1], pieces)
        begin = text.offsets[:-1][rows] + number * CHAIN
        size = np.minimum(lengths[rows] - number * CHAIN, CHAIN)
        order = np.argsort(-size, kind="stable")
        self.begin, self.size = begin[order], size[order]
        self.active = len(size) - np.searchsorted(np.sort(size), np.arange(1, (size.max() if len(size) else 0) + 1))


def marginals(scores: np.ndarray, chains: Chains, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probability of being toxic, and the expected number of each move between tags.

    ``scores`` are the words' log odds by themselves, ``moves`` the 2 x 2 scores of
    a tag following another.
    """
    odds, step = np.exp(np.clip(scores, -30, 30)), np.exp(moves)
    ahead, behind = np.empty(len(scores)), np.ones(len(scores))  # forward share; backward odds
    share = None
    for t, active in enumerate(chains.active):
        at = chains.begin[:active] + t
        if t:
            share = share[:active]
            toxic = (share * step[1, 1] + (1 - share) * step[0, 1]) * odds[at]
            clean = share * step[1, 0] + (1 - share) * step[0, 0]
        else:
            toxic, clean = odds[at], 1.0
        share = toxic / (toxic + clean)
        ahead[at] = share
    for t in range(len(chains.active) - 2, -1, -1):
        at = chains.begin[:chains.active[t + 1]] + t
        later = odds[at + 1] * behind[at + 1]
        behind[at] = (step[1, 1] * later + step[1, 0]) / (step[0, 1] * later + step[0, 0])
    toxic = ahead * behind
    toxic /= toxic + 1 - ahead
    follows = np.ones(len(scores), bool)
    follows[chains.begin] = False
    now = np.flatnonzero(follows)
    later = odds[now] * behind[now]
    pairs = np.stack([(1 - ahead[now - 1]) * step[0, 0], (1 - ahead[now - 1]) * step[0, 1] * later,
                      ahead[now - 1] * step[1, 0], ahead[now - 1] * step[1, 1] * later])
    return toxic, (pairs / pairs.sum(axis=0)).sum(axis=1).reshape(2, 2)


class Model(NamedTuple):
    """Weights of word features, scores of moves between tags, and the calibration of a document's score."""

    weights: np.ndarray
    moves: np.ndarray
    slope: float
    offset: float

    def word_scores(self, names: list[str]) -> np.ndarray:
        return self.weights[features(names)].sum(axis=1) + PRIOR

    def tag(self, words: Words) -> np.ndarray:
        """Each word's probability of being toxic."""
        return marginals(self.word_scores(words.names)[words.text.values], Chains(words.text), self.moves)[0]

    def score(self, toxic: np.ndarray, text: Ragged) -> np.ndarray:
        """Each text's score from its words' probabilities."""
        return 1 / (1 + np.exp(-np.clip(self.slope * _peak(toxic, text) + self.offset, -30, 30)))


def _peak(toxic: np.ndarray, text: Ragged) -> np.ndarray:
    """Log odds of each text's most toxic word; a text without words counts as clean."""
    peak, full = np.full(len(text.lengths), 1e-6), np.flatnonzero(text.lengths)
    if len(full):
        peak[full] = np.clip(np.maximum.reduceat(toxic, text.offsets[:-1][full]), 1e-6, 1 - 1e-6)
    return np.log(peak / (1 - peak))


def _word_labels(words: Words, feature: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which distinct words count as toxic, judged by the labels of the documents they occur in.

    The feature with the strongest evidence is marked and explains the toxic
    documents that hold it. Only the others speak for the next one, so the common
    words of a toxic document's copies are not blamed for what another word explains.
    """
    feature = np.delete(feature, 1, axis=1)  # an ending alone marks nothing
    rows = np.repeat(np.arange(len(toxic)), words.text.lengths)
    seen = np.unique(rows * len(words.names) + words.text.values)
    row, word = seen // max(1, len(words.names)), seen % max(1, len(words.names))
    pairs = np.unique((row[:, None] * BUCKETS + feature[word]).reshape(-1))
    row, bucket = pairs // BUCKETS, pairs % BUCKETS
    clean = np.bincount(bucket[toxic[row] == 0], minlength=BUCKETS)
    row, bucket = row[toxic[row] == 1], bucket[toxic[row] == 1]
    marked, share = np.zeros(BUCKETS, bool), toxic.mean()
    while len(row):
        bad = np.bincount(bucket, minlength=BUCKETS)
        rate = bad / np.maximum(bad + clean, 1)
        evidence = 2 * (_information(bad, rate, share) + _information(clean, 1 - rate, 1 - share))
        evidence[rate <= share] = 0
        best = int(np.argmax(evidence))
        if evidence[best] < EVIDENCE:
            break
        marked[best] = True
        left = ~np.isin(row, row[bucket == best])
        row, bucket = row[left], bucket[left]
    return marked[feature].any(axis=1)


def _information(n: np.ndarray, rate: np.ndarray, expected: float) -> np.ndarray:
    return np.where(n > 0, n * np.log(np.maximum(rate, 1e-12) / expected), 0)


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit the field on ``docs`` (doc_id, text) by ``labels`` (doc_id, toxic).

    ``SAMPLE`` documents of each class at most, picked by a hash of their id, are
    learnt from. Rows without an id, text or label are left out; an id that repeats
    counts once, as toxic if any of its labels says so. With one class only, every
    document scores as that class.
    """
    marks = labels.where("toxic is not null").groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    short = docs.where(f"text is not null and length(text) <= {LONGEST}").select("doc_id", "text")
    known = store(short.select("doc_id").distinct().join(marks, "doc_id"), "toxicity_labels")
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return Model(np.zeros(BUCKETS), np.zeros((2, 2)), 0.0, 8.0 if 1 in counts else -8.0)
    picked = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
              for label in (0, 1)]
    # At most SAMPLE ids of each class.
    texts = short.join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
    sample = texts.groupBy("doc_id").agg(F.min("text").alias("text"), F.first("toxic").alias("toxic")).orderBy("doc_id").toArrow()
    toxic = sample["toxic"].to_numpy()
    words = words_of(pa.concat_arrays(sample["text"].chunks))
    feature = features(words.names)
    weights, moves = _fit(words, feature, _word_labels(words, feature, toxic))
    model = Model(weights, moves, 1.0, 0.0)
    peaks = _peak(model.tag(words), words.text)
    importance = np.where(toxic == 1, counts[1] / (toxic == 1).sum(), counts[0] / (toxic == 0).sum())
    slope, offset = _calibrated(peaks, toxic, importance / importance.mean())
    return model._replace(slope=slope, offset=offset)


def _fit(words: Words, feature: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the likelihood of the words' labels by gradient steps of adaptive size."""
    text, chains = words.text, Chains(words.text)
    tags, weights, moves = labels[text.values].astype(float), np.zeros(BUCKETS), np.zeros((2, 2))
    follows = np.ones(len(tags), bool)
    follows[chains.begin] = False
    later = np.flatnonzero(follows)
    seen = np.bincount((2 * tags[later - 1] + tags[later]).astype(int), minlength=4).reshape(2, 2)
    paces = [np.full(BUCKETS, 1e-8), np.full((2, 2), 1e-8)]
    for _ in range(ROUNDS):
        likely, moved = marginals((weights[feature].sum(axis=1) + PRIOR)[text.values], chains, moves)
        gap = np.bincount(text.values, tags - likely, minlength=len(words.names))
        slopes = [np.bincount(feature.reshape(-1), np.repeat(gap, feature.shape[1]), minlength=BUCKETS) - DECAY * weights,
                  seen - moved]
        paces = [p + s ** 2 for p, s in zip(paces, slopes, strict=True)]
        change = [RATE * s / np.sqrt(p) for p, s in zip(paces, slopes, strict=True)]
        weights, moves = weights + change[0], moves + change[1]
    return weights, moves


def _calibrated(peaks: np.ndarray, toxic: np.ndarray, importance: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve from peaks to labels, by Newton steps with a weak prior."""
    x, beta = np.stack([peaks, np.ones(len(peaks))], axis=1), np.array([0.5, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (importance * (toxic - p)) - 0.1 * (beta - [0.5, 0.0])
        curve = (x * (importance * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(curve, slope), -1, 1)
    return max(float(beta[0]), 0.0), float(beta[1])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """The toxicity of every row of ``docs`` (text, and any columns to carry along).

    Adds ``toxic_score`` (0 to 1; texts without words score lowest) and
    ``toxic_spans`` (begin and end, in characters, of the words more likely toxic
    than not). Columns of these names are replaced.
    """
    carried = docs.drop("toxic_score", "toxic_spans")
    span = pa.struct([("begin", pa.int64()), ("end", pa.int64())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE_BYTES):
            words = words_of(batch.column("text"))
            toxic = model.tag(words)
            hit = toxic > 0.5
            counts = starts(hit)[words.text.offsets]
            spans = pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(words.begins[hit]), pa.array(words.ends[hit])], fields=list(span)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(model.score(toxic, words.text)), spans],
                names=[*batch.schema.names, "toxic_score", "toxic_spans"])

    return carried.mapInArrow(apply, widened(carried, "toxic_score double, toxic_spans array<struct<begin:long,end:long>>"))
