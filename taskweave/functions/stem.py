"""Porter's (1980) suffix-stripping stemmer for one lower-case word.

A pure function of the word. Search jobs apply it through an Arrow-batched
pandas UDF that stems each distinct word of a batch once, so the Python
work is bounded by the vocabulary, not by the number of word occurrences.
Words of one or two characters are returned unchanged.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_VOWELS = "aeiou"

# Suffix rules of steps 2, 3 and 4, as printed in the paper (suffix, replacement).
_STEP2 = (
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"), ("izer", "ize"),
    ("abli", "able"), ("alli", "al"), ("entli", "ent"), ("eli", "e"), ("ousli", "ous"),
    ("ization", "ize"), ("ation", "ate"), ("ator", "ate"), ("alism", "al"), ("iveness", "ive"),
    ("fulness", "ful"), ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
)
_STEP3 = (
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"), ("ful", ""),
    ("ness", ""),
)
_STEP4 = (
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ion", "ou",
    "ism", "ate", "iti", "ous", "ive", "ize",
)


def _is_consonant(w: str, i: int) -> bool:
    ch = w[i]
    if ch in _VOWELS:
        return False
    if ch == "y":
        return i == 0 or not _is_consonant(w, i - 1)
    return True


def _measure(stem: str) -> int:
    """m in [C](VC)^m[V]: the number of vowel-to-consonant transitions."""
    m, seen_vowel = 0, False
    for i in range(len(stem)):
        if not _is_consonant(stem, i):
            seen_vowel = True
        elif seen_vowel:
            m += 1
            seen_vowel = False
    return m


def _has_vowel(stem: str) -> bool:
    return any(not _is_consonant(stem, i) for i in range(len(stem)))


def _double_consonant(w: str) -> bool:
    return len(w) >= 2 and w[-1] == w[-2] and _is_consonant(w, len(w) - 1)


def _cvc(w: str) -> bool:
    """Ends consonant-vowel-consonant, the last not w, x or y."""
    n = len(w)
    return (n >= 3 and _is_consonant(w, n - 3) and not _is_consonant(w, n - 2)
            and _is_consonant(w, n - 1) and w[-1] not in "wxy")


def _longest(w: str, suffixes) -> str | None:
    best = None
    for s in suffixes:
        if w.endswith(s) and (best is None or len(s) > len(best)):
            best = s
    return best


def _replace_step(w: str, rules) -> str:
    """Steps 2 and 3: the longest matching suffix is replaced when m(stem) > 0."""
    table = dict(rules)
    s = _longest(w, table)
    if s is not None and _measure(w[: -len(s)]) > 0:
        return w[: -len(s)] + table[s]
    return w


@lru_cache(maxsize=65536)
def porter_stem(word: str) -> str:
    w = word
    if len(w) <= 2:
        return w
    # Step 1a
    if w.endswith("sses") or w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("s") and not w.endswith("ss"):
        w = w[:-1]
    # Step 1b
    cleanup = False
    if w.endswith("eed"):
        if _measure(w[:-3]) > 0:
            w = w[:-1]
    elif w.endswith("ed") and _has_vowel(w[:-2]):
        w, cleanup = w[:-2], True
    elif w.endswith("ing") and _has_vowel(w[:-3]):
        w, cleanup = w[:-3], True
    if cleanup:
        if w.endswith(("at", "bl", "iz")):
            w += "e"
        elif _double_consonant(w) and w[-1] not in "lsz":
            w = w[:-1]
        elif _measure(w) == 1 and _cvc(w):
            w += "e"
    # Step 1c
    if w.endswith("y") and _has_vowel(w[:-1]):
        w = w[:-1] + "i"
    # Steps 2 and 3
    w = _replace_step(w, _STEP2)
    w = _replace_step(w, _STEP3)
    # Step 4
    s = _longest(w, _STEP4)
    if s is not None:
        stem = w[: -len(s)]
        if _measure(stem) > 1 and (s != "ion" or stem.endswith(("s", "t"))):
            w = stem
    # Step 5a
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _cvc(stem)):
            w = stem
    # Step 5b
    if _measure(w) > 1 and _double_consonant(w) and w.endswith("l"):
        w = w[:-1]
    return w


def stem_prefix(stem: str) -> str:
    """How every word of this stem begins: no rule puts more than two new letters at a stem's end."""
    return stem[:-2]


def _stem_batch(words: pd.Series) -> pd.Series:
    stems = {w: porter_stem(w) for w in words.dropna().unique()}
    return words.map(stems)


def stem(word: Column) -> Column:
    """Porter stem of a lower-case word column (NULL stays NULL)."""
    return F.pandas_udf(_stem_batch, StringType())(word)
