"""Vector searches, near-duplicates and shards against brute force."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from taskweave.llm import nearest, neardup, sharding, topk
from taskweave.llm.components import components

VECTORS = "vec_id long, embedding array<float>, vector string, score string"


def vectors(spark, n: int = 300):
    """Random vectors with copies, and some that cannot take part."""
    rng = np.random.default_rng(3)
    values = rng.standard_normal((n, 12)).astype(np.float32)
    values[5:25] = values[4]
    rows = [(i, v.tolist(), "x", "y") for i, v in enumerate(values)]
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0, 2.0]]
    rows += [(n + i, v, "x", "y") for i, v in enumerate(odd)] + [(None, values[0].tolist(), "x", "y")]
    return values, spark.createDataFrame(rows, VECTORS)


def best(scores: np.ndarray, query: int, k: int) -> list[tuple[int, float]]:
    ids = np.array([i for i in range(len(scores)) if i != query])
    order = np.lexsort((ids, -scores[ids]))[:k]
    return [(int(i), scores[i]) for i in ids[order]]


def test_largest_products_are_exact(spark):
    values, table = vectors(spark)
    whole = np.floor(values.astype(float) * 256).astype(np.int64)
    rows = topk.search(table, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect()
    for query in range(0, 300, 10):
        assert [(r["vec_id"], r["score"]) for r in rows if r["query_id"] == query] == best(whole @ whole[query], query, 5)


def test_nearest_are_found(spark):
    rng = np.random.default_rng(4)
    values = (rng.standard_normal((30, 64))[rng.integers(0, 30, 2000)] + 1.5 * rng.standard_normal((2000, 64))).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist(), "x", "y") for i, v in enumerate(values)], VECTORS)
    unit = values.astype(float) / np.linalg.norm(values.astype(float), axis=1, keepdims=True)
    rows = nearest.search(table, F.col("vec_id") % 20 == 0).collect()
    hits = 0
    for query in range(0, 2000, 20):
        found = {r["vec_id"]: r["score"] for r in rows if r["query_id"] == query}
        want = dict(best(unit @ unit[query], query, 5))
        hits += len(found.keys() & want.keys())
        assert all(abs(s - unit[i] @ unit[query]) < 1e-12 for i, s in found.items())
    assert hits >= 0.9 * 500


def test_a_scan_abandons_far_vectors_early_and_keeps_the_nearest(spark):
    rng = np.random.default_rng(6)
    values = rng.standard_normal((3000, 64))
    values[:5] = values[10] + 0.6 * rng.standard_normal((5, 64))  # the query's neighbours
    turned, ids = nearest.Index(values, 8).turn(values), np.arange(3000)
    limit = 2 - 2 * np.sort(turned[:5] @ turned[10])[0]
    for known, most in ((limit, 0.5), (np.inf, 1.1)):
        (places, scores, read), = nearest.scan(turned[10:11], ids[10:11], np.array([known]), turned, ids, 5)
        assert places[:5].tolist() == np.argsort(-(turned @ turned[10]))[1:6].tolist()
        assert np.allclose(scores[:5], turned[places[:5]] @ turned[10], atol=1e-5)
        assert read < most * values.size


@pytest.mark.parametrize("search", [topk.search, nearest.search])
def test_repeated_rows_change_nothing(spark, search):
    _, table = vectors(spark, 60)
    once, twice = (sorted(map(tuple, search(t, F.col("vec_id") % 10 == 0).collect())) for t in (table, table.unionByName(table)))
    assert once == twice and len(once) == 30


@pytest.mark.parametrize("search", [topk.search, nearest.search])
def test_few_or_no_vectors(spark, search):
    _, table = vectors(spark, 30)
    assert search(table.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2
    assert search(table.where("vec_id < 0"), F.col("vec_id") == 0).count() == 0


def shingles(text: str | None, n: int) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(zip(*(words[i:] for i in range(n)), strict=False)) if len(words) >= n else frozenset([tuple(words)] if words else [])


def test_groups_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "one two", "ONE two", "one two three"]
    for _ in range(12):  # a text and copies of it with more and more words changed
        words = rng.choice(vocabulary, 120).tolist()
        for edits in range(12):
            copy = words.copy()
            for at in rng.choice(120, edits, replace=False):
                copy[at] = "new" + str(rng.integers(10 ** 6))
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    found = {r["doc_id"]: r for r in neardup.groups(docs.unionByName(docs), words=3, percent=85).collect()}
    sets, label = [shingles(t, 3) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    assert {i: r["component_id"] for i, r in found.items()} == dict(enumerate(label))
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in enumerate(sets)}
    assert neardup.groups(docs.where("doc_id < 0")).count() == 0


def test_copies_among_documents_of_one_template(spark):
    rng = np.random.default_rng(8)
    template = " ".join(f"t{i}" for i in range(180))
    texts = []
    for i in range(1000):  # any two documents share 0.77 of their shingles, the two of a pair 0.88 or more
        own = [f"w{i}x{j}" for j in range(26)]
        texts += [" ".join([template, *own]), " ".join([template, *own[:14 + i % 12], *(f"v{i}x{j}" for j in range(12 - i % 12))])]
    order = rng.permutation(len(texts)).tolist()
    docs = spark.createDataFrame([(order[i], t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in neardup.groups(docs).collect()}
    assert found == {i: min(pair) for pair in zip(order[::2], order[1::2], strict=True) for i in pair}


def test_crowded_regions_are_split_until_all_members_can_be_compared(spark):
    hashes = np.random.default_rng(9).integers(0, 2 ** 32, (40, neardup.HASHES))
    hashes[:, :4] = 1  # one region of 40, in which groups of 8 share two hashes more
    hashes[:, 4:6] = np.arange(40)[:, None] // 8
    nodes = spark.createDataFrame([(bytes([i]), bytearray(h.astype(">u4").tobytes()), i) for i, h in enumerate(hashes)],
                                  "node binary, signature binary, doc_id long")
    found = {(r["a"][0], r["b"][0]) for r in neardup._candidates(nodes)[0].collect()}
    assert found >= {(a, b) for b in range(40) for a in range(b) if a // 8 == b // 8}
    assert len(found) < 200  # of 780 pairs


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    rows = components(links.unionByName(spark.createDataFrame([(900, 800), (900, 900)], "a long, b long"))).collect()
    assert {r["node"]: r["root"] for r in rows} == {i: 1 for i in range(2, 201)} | {900: 800}


def test_shards_are_even_and_stable(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 7 > 0, F.lit("é")).alias("text"), F.lit(1).alias("shard"))
    few, more = ({r["doc_id"]: r for r in sharding.assign(docs, n).collect()} for n in (8, 9))
    sizes = Counter(r["shard"] for r in few.values())
    assert len(few) == 4000 and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r["slot"] for r in few.values() if r["shard"] == shard) == list(range(size))
    assert few[0]["size"] == 1 and few[1]["size"] == 3
    moved = sum(few[i]["shard"] != more[i]["shard"] for i in few)
    assert moved < 0.3 * 4000  # a ninth must move; taking ids modulo the count would move eight ninths
    assert sharding.assign(docs.where("doc_id < 0")).count() == 0
