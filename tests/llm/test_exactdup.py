"""Exact duplicates against a dictionary of texts, and the fingerprint code."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from taskweave.llm import exactdup


def by_hand(rows: list[tuple]) -> dict:
    texts = defaultdict(list)
    for number, text in rows:
        texts[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), number))
    return {number: (min(found)[1], len(found), number == min(found)[1], hashlib.sha256(text.encode()).hexdigest())
            for text, found in texts.items() for _, number in found}


@pytest.mark.parametrize("at_once", [1 << 20, 5])
def test_groups_equal_a_dictionary(spark, monkeypatch, at_once):
    monkeypatch.setattr(exactdup, "SORTED_AT_ONCE", at_once)
    texts = [None, "", " \t\n", "a b", "ab", "a b", "a  b", "é x", "ex́", "🎉 1", "long " * 30_000]
    rows = [(i, texts[i % 11]) for i in range(60)] + [(100 + i, "one text of many") for i in range(200)]
    rows += [(1000 + i, f"text {i} of its own") for i in range(300)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, share string, kept int").repartition(7)
    found = exactdup.groups(docs).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in found} == by_hand(rows)


def test_texts_meet_without_being_shuffled(spark):
    docs = spark.createDataFrame([(i, f"text {i // 2}") for i in range(50)], "doc_id long, text string").repartition(4)
    rows = exactdup._read(docs)
    other = spark.range(4).selectExpr("cast(id as int) as share").repartition(3)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = rows.join(other, "share")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning") == 1


def test_repeated_rows_missing_ids_and_no_rows(spark):
    schema = "doc_id long, text string"
    found = exactdup.groups(spark.createDataFrame([(7, "a"), (7, "a"), (None, "a"), (None, "b")], schema)).collect()
    assert sorted((r["keep_id"] or 0, r["group_size"], r["kept"]) for r in found) == [(0, 1, True), (7, 3, False), (7, 3, False), (7, 3, True)]
    assert exactdup.groups(spark.createDataFrame([], schema)).count() == 0


def test_code_returns_its_numbers():
    rng = np.random.default_rng(4)
    for values in ([0], [5], [2 ** 47], range(10), np.unique(rng.integers(0, 2 ** 40, 5000)), [0, 1, 2, 2 ** 20]):
        assert exactdup.decode(exactdup.encode(np.array(values))).tolist() == list(values)
    many = np.unique(rng.integers(0, 2 ** 30, 100_000))
    assert len(exactdup.encode(many)) * 8 < 17 * len(many)
