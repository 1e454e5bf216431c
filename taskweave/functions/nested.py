"""Lists and records written as text, in Python or JSON notation.

``["a", None]`` and ``[{'title': 'step', 'status': 0, 'more': [1, 2]}]`` become
arrays of strings and arrays of structs. A text must be one whole list whose
elements have the declared kinds; any other text is malformed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_PART = re.compile(r"""\s*(?:(?P<text>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(?P<number>-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)"""
                   r"""|(?P<name>None|null|True|true|False|false)(?!\w)|(?P<mark>[\[\]{},:]))""", re.DOTALL)
_ESCAPE = re.compile(r"\\(u[0-9a-fA-F]{4}|U[0-9a-fA-F]{8}|x[0-9a-fA-F]{2}|\n|.)", re.DOTALL)
_LETTERS = {"n": "\n", "t": "\t", "r": "\r", "b": "\b", "f": "\f", "a": "\a", "v": "\v", "0": "\0", "\n": ""}
_NAMES = {"None": None, "null": None, "True": True, "true": True, "False": False, "false": False}


def _unescaped(text: str) -> str:
    """The characters that a quoted text stands for; halves of a surrogate pair are joined."""
    if "\\" not in text:
        return text
    plain = _ESCAPE.sub(lambda m: chr(int(m[1][1:], 16)) if len(m[1]) > 1 else _LETTERS.get(m[1], m[1]), text)
    return plain.encode("utf-16", "surrogatepass").decode("utf-16")


def _parts(text: str) -> Iterator[tuple[str, object]]:
    """Marks and plain values in order; ValueError where neither stands."""
    at, end = 0, len(text.rstrip())
    while at < end:
        found = _PART.match(text, at)
        if not found:
            raise ValueError(f"unreadable at {at}")
        kind, at = found.lastgroup, found.end()
        value = found[kind]
        if kind == "mark":
            yield value, None
        else:
            yield "value", (_unescaped(value[1:-1]) if kind == "text" else _NAMES[value] if kind == "name"
                            else int(value) if value.lstrip("-").isdigit() else float(value))
    yield "end", None


def parse(text: str) -> object:
    """The list, record or plain value that ``text`` spells; ValueError if it isn't exactly one."""
    open_values: list = []  # lists and records around the present place
    keys: list = []  # of records, the key that waits for its value
    done, ready = [], True  # ready: a value may come
    for mark, value in _parts(text):
        around = open_values[-1] if open_values else None
        if mark == "end":
            if open_values or len(done) != 1:
                raise ValueError("not one whole value")
            return done[0]
        if mark in "[{":
            value = [] if mark == "[" else {}
        if mark in ("value", "[", "{"):
            if not ready or around is None and done:
                raise ValueError("a value too many")
            if isinstance(around, dict) and keys[-1] is None:
                if mark != "value" or not isinstance(value, str):
                    raise ValueError("a key must be a text")
                keys[-1], ready = (value,), False
                continue
            if isinstance(around, dict):
                around[keys[-1][0]] = value
                keys[-1] = None
            else:
                (done if around is None else around).append(value)
            ready = mark != "value"
            if ready:
                open_values.append(value)
                keys.append(None)
        elif mark in "]}":
            if not isinstance(around, list if mark == "]" else dict) or keys[-1] is not None:
                raise ValueError("closed in the wrong place")
            open_values.pop()
            keys.pop()
            ready = False
        elif mark == ":" and isinstance(around, dict) and keys[-1] is not None and not ready:
            ready = True
        elif mark == "," and around and keys[-1] is None and not ready:
            ready = True
        else:
            raise ValueError(f"{mark} in the wrong place")
    raise ValueError("no value")


def _is(value: object, kind: type) -> bool:
    return value is None or type(value) is kind


def read_list(text: str | None, fields: dict[str, type] | None = None) -> list | None:
    """The texts of a list, or with ``fields`` its records with those keys; ValueError if another kind of value is met."""
    if text is None:
        return None
    found = parse(text)
    if not isinstance(found, list):
        raise ValueError("not a list")
    if fields is None:
        if all(_is(x, str) for x in found):
            return found
        raise ValueError("an element is no text")
    if not all(_is(x, dict) and all(_is((x or {}).get(k), kind) for k, kind in fields.items()) for x in found):
        raise ValueError("an element or key holds another kind of value")
    return [None if x is None else {k: x.get(k) for k in fields} for x in found]


def parsed_list(text: Column, fields: dict[str, type] | None = None) -> Column:
    """``value``, the parsed list, and ``malformed`` for a column of texts.

    Elements are strings or, with ``fields``, structs of those names (``str`` or
    ``int``). NULL stays NULL and isn't malformed.
    """
    names = {str: "string", int: "int"}
    element = "string" if fields is None else f"struct<{','.join(f'{k}:{names[kind]}' for k, kind in fields.items())}>"

    def read(texts: pd.Series) -> pd.DataFrame:
        seen: dict = {None: (None, False)}
        for text in set(texts.dropna()):
            try:
                seen[text] = (read_list(text, fields), False)
            except ValueError:
                seen[text] = (None, True)
        rows = [seen[t if isinstance(t, str) else None] for t in texts]
        return pd.DataFrame({"value": pd.Series([r[0] for r in rows], dtype=object), "malformed": [r[1] for r in rows]})

    return F.pandas_udf(read, f"value array<{element}>, malformed boolean")(text)
