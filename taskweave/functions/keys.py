"""Deterministic surrogate keys for the star schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in for NULL inside a key, so that NULL and '' hash differently.
NULL_KEY_TOKEN = "_null_"


def surrogate_key(*cols: Column | str) -> Column:
    """Null-safe MD5 of the text of one or more columns joined by '-'.

    Equal inputs give equal keys on every executor and in every run, so a
    fact row and its dimension agree without a lookup table.
    """
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"),
                        F.lit(NULL_KEY_TOKEN)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
