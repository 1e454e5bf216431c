"""Token ids of whole texts by a tokenizer file of the ``tokenizers`` library.

A byte-pair tokenizer splits a text into words first and encodes each word by
itself. Texts are therefore cut into those words, each distinct word of a batch
is encoded once, and the ids are spread over the texts. The ids equal those of
encoding each whole text.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from taskweave.llm.units import Ragged, cut, distinct, flat_ragged, starts

#: Words encoded in one call, joined by spaces.
JOINED = 200
#: The word pattern of byte-level tokenizers that name none in their file.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes Arrow arrays of texts. Strings of special tokens count as ordinary text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.word_end = spec["model"].get("end_of_word_suffix")
        vocabulary = spec["model"]["vocab"]
        # The token that opens (space kept) or closes (word ends) each word tells joined words apart.
        self.marks = np.zeros(max(vocabulary.values()) + 1 + len(spec["added_tokens"]), bool)
        for token, number in vocabulary.items():
            self.marks[number] = token.endswith(self.word_end) if self.word_end else token.startswith("Ġ")
        if self.word_end:
            split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
            self.words = regex.compile(split)
        else:
            self.words = regex.compile(BYTE_LEVEL_WORDS)

    def encode(self, texts: pa.Array) -> Ragged:
        """Ids of each text; a null text counts as empty."""
        units, names = cut(texts)
        if self.word_end:
            return self._units(names, units)
        # A space belongs to the word after it, unless white space follows.
        loose = np.fromiter((not n or n[0].isspace() for n in names), bool, len(names))[units.values]
        opens = units.offsets[:-1]
        loose[opens] = False
        odd = np.logical_or.reduceat(loose, opens) if len(texts) else loose
        codes = units.values.astype(np.int64)
        codes[opens] = len(names) + np.arange(len(texts))
        spelled = [" " + n for n in names] + [names[i] for i in units.values[opens].tolist()]
        ids = self._units(spelled, Ragged(codes, units.offsets))
        if not odd.any():
            return ids
        whole = flat_ragged(self._each([t or "" for t in texts.filter(pa.array(odd)).to_pylist()]), np.uint32)
        both = Ragged(np.concatenate([ids.values, whole.values]),
                      np.concatenate([ids.offsets, ids.offsets[-1] + whole.offsets[1:]]))
        rows = np.arange(len(texts))
        rows[odd] = len(texts) + np.arange(odd.sum())
        return both.take(rows)

    def _units(self, names: list[str], units: Ragged) -> Ragged:
        """Ids of texts given as numbers of ``names``."""
        words, counts = [], np.ones(len(names), np.int64)
        for i, name in enumerate(names):
            if name.isalpha() or name[1:].isalpha() and name[0] == " " or not self._splits(name):
                words.append(name)
            else:
                found = self.words.findall(name.lower() if self.word_end and name.isascii() else name)
                counts[i] = len(found)
                words += found
        codes, words = distinct(words)
        of_name = self._words(words).take(codes).merge(starts(counts))
        return of_name.take(units.values).merge(units.offsets)

    def _splits(self, name: str) -> bool:
        """Whether the word pattern cuts ``name`` as it cuts its cleaned-up form."""
        return name.isascii() or unicodedata.is_normalized("NFC", name) and not (self.word_end and "'" in name)

    def _words(self, words: list[str]) -> Ragged:
        """Ids of distinct words, most of them encoded many at a time."""
        joins = np.fromiter((len(w) > 1 and w[0] == " " or bool(self.word_end) for w in words), bool, len(words))
        together, alone = np.flatnonzero(joins), np.flatnonzero(~joins)
        groups = [together[i:i + JOINED] for i in range(0, len(together), JOINED)]
        glue = " " if self.word_end else ""
        ids, order = [], []
        for group, row in zip(groups, self._each([glue.join(words[i] for i in g) for g in groups]), strict=True):
            row = np.asarray(row, np.uint32)
            marked = np.flatnonzero(self.marks[row])
            if len(marked) == len(group):
                edges = np.append(marked, len(row)) if not self.word_end else np.append(0, marked + 1)
                ids.append(Ragged(row, edges))
            else:  # a word that the tokenizer's own clean-up splits further
                ids.append(flat_ragged(self._each([words[i] for i in group]), np.uint32))
            order.append(group)
        ids.append(flat_ragged(self._each([words[i] for i in alone]), np.uint32))
        order.append(alone)
        lengths = np.concatenate([r.lengths for r in ids])
        back = np.empty(len(words), np.int64)
        back[np.concatenate(order)] = np.arange(len(words))
        return Ragged(np.concatenate([r.values for r in ids]), starts(lengths)).take(back)

    def _each(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of a file, loaded once in each worker process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(path)


def with_end(ids: Ragged, end_id: int) -> Ragged:
    """``end_id`` appended to every row."""
    offsets = ids.offsets + np.arange(len(ids.offsets))
    values = np.empty(offsets[-1], np.uint32)
    last = np.zeros(len(values), bool)
    last[offsets[1:] - 1] = True
    values[last], values[~last] = end_id, ids.values
    return Ragged(values, offsets)

