"""Near-duplicate documents through an LSH forest and an exact join where it is crowded.

Every distinct set of word shingles gets a signature of minimum hashes. The
forest keeps several orders of the hashes. In each order a region is what shares
the first hashes, and all members of a small region are compared. A crowded region
is split by further hashes, as deep as its number of members asks for; on the way
down every member meets the hub of its region, which lies where most signatures
agree, so a large group of copies is linked without comparing all of them.

Splitting parts some pairs, such as two copies among many documents that share a
long template. Members of crowded regions are therefore also joined exactly, on
the rarest shingles of each set. Candidates are confirmed on the full sets, and
linked sets form groups.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import re
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskweave.llm.components import components
from taskweave.llm.storage import store
from taskweave.llm.units import Ragged, cut, distinct, slices, starts

#: Minimum hashes of a signature, and orders of them.
HASHES, ORDERS = 64, 16
#: Hashes that a region shares, at first and after each split.
DEPTHS = (4, 6, 8, 12)
#: Members up to which all of a region are compared.
LEAF = 16
#: Standard errors below the threshold at which a signature rules a candidate out.
MARGIN = 5.0
#: Bytes of text handled at once; the hashes of its shingles take some ten times as much memory.
SLICE_BYTES = 10_000_000

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_ODD = np.random.default_rng(11).integers(0, 2 ** 63, (3, HASHES + 3), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_sets(texts: pa.Array, words: int) -> Ragged:
    """The sorted distinct 64-bit hashes of each text's shingles of ``words`` words.

    A-Z are lower-cased; words are runs without ASCII white space. A text with
    fewer words has its whole sequence as one shingle, one without words none.
    """
    units, names = cut(pc.ascii_lower(pc.fill_null(texts, "")))
    found = [[n] if n.isalpha() else _WORD.findall(n) for n in names]
    codes, spelled = distinct([w for f in found for w in f])
    hashes = pd.util.hash_array(np.array(spelled, object), categorize=False)[codes] if spelled else np.empty(0, np.uint64)
    of_unit = Ragged(hashes, starts(np.fromiter(map(len, found), np.int64, len(found))))
    text = of_unit.take(units.values).merge(units.offsets)
    lengths = text.lengths
    sizes = np.where(lengths >= words, lengths - words + 1, np.minimum(lengths, 1))
    offsets = starts(sizes)
    at = np.arange(offsets[-1]) + np.repeat(text.offsets[:-1] - offsets[:-1], sizes)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    shingles = np.zeros(len(at), np.uint64)
    for i in range(words):  # a short text's shingle ends with its last word
        inside = at + i < text.offsets[1:][rows]
        shingles[inside] = _mix(shingles[inside] + text.values[at[inside] + i])
    sets = [np.unique(shingles[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    return Ragged(np.concatenate(sets) if sets else shingles, starts(np.fromiter(map(len, sets), np.int64, len(sets))))


def signatures(sets: Ragged) -> np.ndarray:
    """The minimum of each of ``HASHES`` hash functions over every (non-empty) set."""
    out = np.empty((len(sets.offsets) - 1, HASHES), np.uint32)
    for i in range(HASHES):
        values = ((sets.values ^ _ODD[1, i]) * _ODD[0, i]) >> np.uint64(32)
        out[:, i] = np.minimum.reduceat(values.astype(np.uint32), sets.offsets[:-1])
    return out


def groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates that each row of ``docs`` (doc_id, text) belongs to.

    Two documents are linked if their sets of shingles share at least ``percent``
    per cent of their union. Returns ``doc_id``, ``text_hash`` (which tells rows of
    one id apart), ``n_shingles``, ``component_id`` (the smallest ``doc_id`` linked
    with it through any number of links, itself included) and ``kept`` (whether it
    is that document). Null, empty and blank texts have no shingles and are linked
    with nothing. Other columns are left out; an empty table gives no rows.
    """
    def sign(batches):
        for batch in slices(batches, limit=SLICE_BYTES):
            sets = shingle_sets(batch.column("text"), words)
            sizes, full = sets.lengths, np.flatnonzero(sets.lengths)
            some = sets.take(full) if len(full) < len(sizes) else sets
            node, signature = np.full(len(sizes), None, object), np.full(len(sizes), None, object)
            if len(full):
                sums = [np.add.reduceat(_mix(some.values * _ODD[2, i]), some.offsets[:-1]) for i in (0, 1)]
                node[full] = [row.tobytes() for row in np.stack(sums, axis=1)]
                signature[full] = [row.astype(">u4").tobytes() for row in signatures(some)]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text_hash": batch.column("text_hash"),
                                   "n_shingles": pa.array(sizes), "node": pa.array(node, pa.binary()),
                                   "signature": pa.array(signature, pa.binary())})

    named = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    signed = store(named.mapInArrow(
        sign, "doc_id long, text_hash long, n_shingles long, node binary, signature binary"), "neardup_signatures")
    # Equal sets are one node, whatever the number of copies.
    nodes = store(signed.where("node is not null").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_hash", "signature")).alias("first")).select("node", "first.*"), "neardup_nodes")
    links = _links(nodes, named, words, percent)
    least = nodes.select("node", "doc_id").join(components(links), "node", "left")
    least = store(least.select("node", "doc_id", F.coalesce("root", "node").alias("root")), "neardup_roots")
    of_root = least.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    of_node = least.join(of_root, "root").select("node", "component_id")
    return (signed.select("doc_id", "text_hash", "n_shingles", "node").join(of_node, "node", "left")
            .withColumn("component_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))).drop("node"))


def _links(nodes: DataFrame, named: DataFrame, words: int, percent: int) -> DataFrame:
    """Confirmed links that connect every group: first those of the forest, then what they left apart."""
    pairs, crowded = _candidates(nodes)
    pairs = store(_alike(pairs, nodes, percent), "neardup_candidates")
    involved = pairs.select(F.explode(F.array("a", "b")).alias("node")).unionByName(crowded).distinct()
    sets = store(_sets(nodes.join(involved, "node", "left_semi"), named, words), "neardup_sets")
    first = store(_confirmed(pairs, sets, percent), "neardup_links")
    begins = _beginnings(sets.join(crowded, "node", "left_semi"), percent)
    met = _confirmed(_with_one_member(_by_group(begins, components(first))), sets, percent)
    links = store(first.unionByName(met), "neardup_links")
    apart = _sharing_rare(_by_group(begins, components(links)), percent)
    return links.unionByName(_confirmed(apart, sets, percent))


def _candidates(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) of nodes from small regions and with hubs, and the nodes of crowded regions."""
    wide, step = F.concat("signature", "signature"), 4 * (HASHES // ORDERS)

    def prefix(order, depth):
        return wide.substr(order * step + 1, F.lit(4 * depth))

    orders = F.transform(F.sequence(F.lit(0), F.lit(ORDERS - 1)), lambda t: F.struct(
        t.alias("order"), prefix(t, DEPTHS[0]).alias("region")))
    forest = nodes.select("node", F.explode(orders).alias("o")).select("node", "o.*")
    sizes = forest.groupBy("order", "region").agg(F.count("*").alias("members")).where("members > 1")
    shared = store(forest.join(sizes, ["order", "region"]), "neardup_regions")
    pairs = _within(shared.where(F.col("members") <= LEAF))
    crowded = shared.where(F.col("members") > LEAF).select("order", "node")
    rest = store(crowded.join(nodes, "node").select("order", "node", prefix(F.col("order"), DEPTHS[-1]).alias("prefix")),
                 "neardup_crowded")
    for depth in DEPTHS:
        region = F.substring("prefix", 1, 4 * depth).alias("region")
        leaves = rest.groupBy("order", "prefix").agg(F.count("*").alias("size"), F.min("node").alias("hub"))
        regions = leaves.groupBy("order", region).agg(
            F.sum("size").alias("members"), F.min(F.struct((-F.col("size")).alias("size"), "hub"))["hub"].alias("hub"))
        split = store(rest.select("*", region).join(regions.where("members > 1"), ["order", "region"]), "neardup_split")
        rest = split.where(F.col("members") > LEAF).select("order", "node", "prefix")
        hubs = split.where(F.col("members") > LEAF).select(F.col("node").alias("a"), F.col("hub").alias("b"))
        pairs = pairs.unionByName(hubs).unionByName(_within(split.where(F.col("members") <= LEAF)))
    return _pairs(pairs), crowded.select("node").distinct()


def _within(small: DataFrame) -> DataFrame:
    """All pairs of each region's members, ``LEAF`` at most."""
    members = small.groupBy("order", "region").agg(F.collect_list("node").alias("all"))
    return members.select("all", F.explode("all").alias("a")).select("a", F.explode("all").alias("b")).where("a < b")


def _beginnings(sets: DataFrame, percent: int) -> DataFrame:
    """The rare shingles of each set, one of which any two linked sets share.

    Shingles are ordered from the rarest to the most common. The first one that two
    linked sets share has so many after it in both that it lies near the beginning,
    so only the beginnings are joined. That of the smaller set is shorter, which
    keeps out a template most of the documents share.
    """
    def spread(batches):
        for batch in slices(batches, "shingles", SLICE_BYTES):
            found = [np.frombuffer(x.as_buffer(), np.int64) for x in batch.column("shingles")]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            rows = np.repeat(np.arange(len(found)), sizes)
            yield pa.record_batch({"node": batch.column("node").take(pa.array(rows)), "size": pa.array(sizes[rows]),
                                   "shingle": pa.array(np.concatenate(found))})

    shingles = store(sets.select("node", "shingles").mapInArrow(spread, "node binary, size long, shingle long"), "neardup_shingles")
    counts = shingles.groupBy("shingle").agg(F.count("*").alias("holders"))
    place = F.row_number().over(Window.partitionBy("node").orderBy("holders", "shingle"))
    # ``left``: shingles from this one to the last.
    ranked = shingles.join(counts, "shingle").withColumn("left", F.col("size") - place + 1)
    begins = ranked.where(f"holders > 1 and 100 * left >= {percent} * size")
    return store(begins.select("shingle", "node", "size", "left"), "neardup_begins")


def _by_group(begins: DataFrame, roots: DataFrame) -> DataFrame:
    """Shingles that several groups share, with ``root`` and whether it is the shingle's largest group."""
    begins = begins.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    # Members of a shingle's largest group are compared with the others only, not with each other.
    largest = (begins.groupBy("shingle", "root").count().groupBy("shingle")
               .agg(F.max(F.struct("count", "root"))["root"].alias("largest"), F.count("*").alias("roots")).where("roots > 1"))
    return store(begins.join(largest, "shingle").withColumn("inner", F.col("root") == F.col("largest"))
                 .drop("largest", "roots"), "neardup_shared")


def _with_one_member(begins: DataFrame) -> DataFrame:
    """Pairs of each shingle's other members with one of its largest group, which links most copies left apart."""
    one = begins.where("inner").groupBy("shingle").agg(F.min_by("node", F.xxhash64("shingle", "node")).alias("b"))
    return _pairs(begins.where("not inner").select("shingle", F.col("node").alias("a")).join(one, "shingle"))


def _sharing_rare(begins: DataFrame, percent: int) -> DataFrame:
    """Every pair of sets that may be linked and is in different groups."""
    smaller = begins.where(f"{100 + percent} * left >= {2 * percent} * size")

    def joined(x: DataFrame, y: DataFrame) -> DataFrame:
        return x.alias("x").join(y.alias("y"), F.expr(
            "x.shingle = y.shingle and x.root != y.root and (x.size < y.size or x.size = y.size and x.node < y.node) "
            f"and {100 + percent} * least(x.left, y.left) >= {percent} * (x.size + y.size)")).select(
                F.col("x.node").alias("a"), F.col("y.node").alias("b"))

    return _pairs(joined(smaller.where("not inner"), begins).unionByName(
        joined(smaller.where("inner"), begins.where("not inner"))))


def _pairs(found: DataFrame) -> DataFrame:
    return found.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _alike(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs whose signatures don't rule out a link."""
    share = percent / 100
    least = HASHES * (share - MARGIN * (share * (1 - share) / HASHES) ** 0.5)

    def agree(batches):
        for batch in batches:
            if batch.num_rows:
                x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, HASHES) for c in ("x", "y"))
                yield batch.select(["a", "b"]).filter(pa.array((x == y).sum(axis=1) >= least))

    return (pairs.join(nodes.select(F.col("node").alias("a"), F.col("signature").alias("x")), "a")
            .join(nodes.select(F.col("node").alias("b"), F.col("signature").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(agree, "a binary, b binary"))


def _sets(nodes: DataFrame, named: DataFrame, words: int) -> DataFrame:
    """The full shingle set of each node, from the text of its first document."""
    def gather(batches):
        for batch in slices(batches, limit=SLICE_BYTES):
            sets = shingle_sets(batch.column("text"), words)
            yield pa.record_batch({"node": batch.column("node"), "shingles": pa.array(
                [sets.row(i).tobytes() for i in range(batch.num_rows)], pa.binary())})

    keys = ["doc_id", "text_hash"]
    texts = named.where("text is not null").withColumn("doc_id", F.coalesce("doc_id", F.lit(-1)))
    wanted = nodes.withColumn("doc_id", F.coalesce("doc_id", F.lit(-1))).select("node", *keys)
    return texts.join(wanted, keys).select("node", "text").mapInArrow(gather, "node binary, shingles binary").dropDuplicates(["node"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets share at least ``percent`` per cent of their union."""
    def confirm(batches):
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for i, (x, y) in enumerate(zip(batch.column("x"), batch.column("y"), strict=True)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                if len(x) > len(y):
                    x, y = y, x
                shared = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                keep[i] = 100 * shared >= percent * (len(x) + len(y) - shared)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return (pairs.select("a", "b").join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(confirm, "a binary, b binary"))
