"""Exact duplicates by an exchange of compressed fingerprints.

Texts that only differ in white space are equal. Most texts of a corpus have no
copy, and those never leave the task that read them: every task sorts the
fingerprints of its texts and sends each stretch of the value range to its owner,
as Golomb-coded gaps of about twenty bits a text. The owner sees which values came
from several senders and answers with one bit for each. Only the texts behind a
set bit are suspects. They are shuffled and compared byte for byte.
"""

from __future__ import annotations

import hashlib
import math
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskweave.llm.storage import store, widened
from taskweave.llm.units import slices
from taskweave.sources.tables import run_dir

#: Deleted before texts are compared.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Fingerprints that one sender sorts at once, and about as many as one owner compares.
SORTED_AT_ONCE = 1 << 20
#: Bits of a fingerprint beyond those that number all texts: about one text in 2 ** 10 is a suspect without having a copy.
SPARE_BITS, MOST_BITS = 10, 48


def groups(docs: DataFrame) -> DataFrame:
    """The group of equal texts of every row of ``docs`` (doc_id, text).

    Returns ``doc_id``, ``text_sha256`` (of the text without white space, UTF-8,
    lowercase hex), ``keep_id``, ``group_size`` and ``kept``. The longest
    original text of a group stays, counted in code points, then the smallest
    ``doc_id``, one without an id last. Of rows equal in all that, one stays. A
    null text counts as empty, so null, empty and blank texts form one group.
    Other columns are ignored.
    """
    rows = _read(docs)
    flags = store(_suspects(rows), "exactdup_flags")
    flag = F.bit_get(F.get("flags", (F.col("place") / 64).cast("int")), (F.col("place") % 64).cast("int"))
    marked = rows.join(flags, "share", "left").withColumn("suspect", F.coalesce(flag == 1, F.lit(False))).drop("flags")
    sha = F.lower(F.hex("digest")).alias("text_sha256")
    alone = marked.where("not suspect").select(
        "doc_id", sha, F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))

    suspects = marked.where("suspect")
    compared = (suspects.groupBy("digest", "text").count()
                .groupBy("digest").agg(F.sum("count").alias("group_size"), F.count("*").alias("texts"))
                .select("digest", F.when(F.col("texts") == 1, F.col("group_size")).otherwise(
                    F.raise_error(F.lit("different texts have one SHA-256")).cast("long")).alias("group_size")))
    first = F.min(F.struct(-F.col("chars"), F.col("doc_id").isNull(), "doc_id", "share", "place")).alias("first")
    winners = suspects.groupBy("digest").agg(first).join(compared, "digest")
    together = suspects.select("doc_id", "digest", "share", "place").join(winners, "digest").select(
        "doc_id", sha, F.col("first.doc_id").alias("keep_id"), "group_size",
        ((F.col("share") == F.col("first.share")) & (F.col("place") == F.col("first.place"))).alias("kept"))
    return alone.unionByName(together)


def _read(docs: DataFrame) -> DataFrame:
    """The texts without white space, with digests, kept in buckets of whole shares.

    A share holds what one task has read, in order of ``place``. A join on the
    share then finds the texts where they are and moves only the other side.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share, place = TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            texts = pc.fill_null(batch.column("text"), "")
            bare = [t.translate(None, WHITE_SPACE) for t in texts.cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(bare, pa.binary()), pc.utf8_length(texts).cast(pa.int64()),
                pa.array([hashlib.sha256(t).digest() for t in bare], pa.binary()),
                pa.array(np.full(len(bare), share, np.int32)), pa.array(np.arange(place, place + len(bare)))],
                names=["doc_id", "text", "chars", "digest", "share", "place"])
            place += len(bare)

    schema = widened(docs.select("doc_id"), "text binary, chars long, digest binary, share int, place long")
    read = docs.select("doc_id", "text").mapInArrow(apply, schema)
    spark, name = docs.sparkSession, f"texts_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (read.write.option("path", run_dir(spark, "llm/exactdup_texts")).option("compression", "zstd")
     .bucketBy(buckets, "share").saveAsTable(name))
    kept = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name goes, the files stay
    return kept


def _suspects(rows: DataFrame) -> DataFrame:
    """For each ``share`` the places of its suspects, as the set bits of ``flags`` (array<long>)."""
    n = rows.count()
    bits = min(MOST_BITS, n.bit_length() + SPARE_BITS)
    owners = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(n / SORTED_AT_ONCE))
    letters = store(_letters(rows.select("share", "place", "digest").coalesce(owners), bits, owners), "exactdup_letters")
    answers = letters.select("sender", "owner", "code").groupBy("owner").applyInArrow(_compare, "sender long, owner long, answer binary")
    read = letters.select("sender", "owner", "shares", "places", "copies").join(answers, ["sender", "owner"])
    return read.mapInArrow(_open, "share int, places array<long>").groupBy("share").applyInArrow(
        _flags, "share int, flags array<long>")


def _letters(rows: DataFrame, bits: int, owners: int) -> DataFrame:
    """One row for each sender and owner: the coded fingerprints, and which rows they belong to.

    ``shares`` and ``places`` name the rows in order of fingerprint, ``copies``
    counts them for each distinct one. Those columns stay with the sender.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = TaskContext.get().partitionId() << 32
        for sender, table in enumerate(_gathered(batches), sender):
            digests = np.frombuffer(b"".join(table["digest"].to_pylist()), ">u8")[::4]
            prints = digests.astype(np.uint64) >> np.uint64(64 - bits)
            order = np.argsort(prints, kind="stable")
            values, first, copies = np.unique(prints[order], return_index=True, return_counts=True)
            shares, places = table["share"].to_numpy()[order], table["place"].to_numpy()[order]
            owner = (values * np.uint64(owners)) >> np.uint64(bits)
            edges = np.flatnonzero(np.diff(owner, prepend=owner[0] + np.uint64(1), append=owner[-1] + np.uint64(1)))
            begins = np.append(first, len(order))
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                own, least = slice(begins[a], begins[b]), -(-(int(owner[a]) << bits) // owners)
                yield pa.RecordBatch.from_pylist([{
                    "sender": sender, "owner": int(owner[a]), "code": encode(values[a:b].astype(np.int64) - least),
                    "shares": shares[own].tobytes(), "places": places[own].tobytes(),
                    "copies": copies[a:b].astype(np.int64).tobytes()}])

    return rows.mapInArrow(send, "sender long, owner long, code binary, shares binary, places binary, copies binary")


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches put together until they hold as many rows as are sorted at once."""
    held, size = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.num_rows
        if size >= SORTED_AT_ONCE:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _compare(letters: pa.Table) -> pa.Table:
    """An owner's answer to each letter: one bit a fingerprint, set where another letter names it too."""
    values = [decode(code) for code in letters["code"].to_pylist()]
    _, number, times = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
    shared = np.split(times[number] > 1, np.cumsum([len(v) for v in values])[:-1])
    return pa.table({"sender": letters["sender"], "owner": letters["owner"],
                     "answer": pa.array([np.packbits(s).tobytes() for s in shared], pa.binary())})


def _open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows that an answer, or a copy within the same letter, makes suspects."""
    for batch in batches:
        for letter in batch.to_pylist():
            copies = np.frombuffer(letter["copies"], np.int64)
            answer = np.unpackbits(np.frombuffer(letter["answer"], np.uint8), count=len(copies)).astype(bool)
            suspect = np.repeat(answer | (copies > 1), copies)
            shares = np.frombuffer(letter["shares"], np.int32)[suspect]
            places = np.frombuffer(letter["places"], np.int64)[suspect]
            found = [(int(s), places[shares == s]) for s in np.unique(shares)]
            yield pa.RecordBatch.from_arrays([pa.array([s for s, _ in found], pa.int32()),
                                              pa.array([p for _, p in found], pa.list_(pa.int64()))], names=["share", "places"])


def _flags(found: pa.Table) -> pa.Table:
    places = found["places"].combine_chunks().flatten().to_numpy()
    bits = np.zeros((places.max() // 64 + 1) * 64, np.uint8)
    bits[places] = 1
    words = np.packbits(bits, bitorder="little").view("<i8")
    return pa.table({"share": found["share"][:1], "flags": pa.array([words], pa.list_(pa.int64()))})


def encode(values: np.ndarray) -> bytes:
    """Golomb code of rising whole numbers, with a divisor that is a power of two near the mean gap.

    All quotients come first, each as so many 0 bits and a 1, then all
    remainders in bits of one width.
    """
    gaps = np.diff(values, prepend=0)
    width = max(0, int(np.median(gaps)).bit_length() - 1)
    ends = np.cumsum((gaps >> width) + 1)
    unary = np.zeros(ends[-1], np.uint8)
    unary[ends - 1] = 1
    rest = (gaps[:, None] >> np.arange(width) & 1).astype(np.uint8)
    return struct.pack("<QQB", len(gaps), len(unary), width) + np.packbits(unary).tobytes() + np.packbits(rest).tobytes()


def decode(code: bytes) -> np.ndarray:
    """The numbers that ``encode`` was given."""
    n, length, width = struct.unpack_from("<QQB", code)
    data = np.frombuffer(code, np.uint8, offset=17)
    split = (length + 7) // 8
    quotients = np.diff(np.flatnonzero(np.unpackbits(data[:split], count=length)), prepend=-1) - 1
    rest = np.unpackbits(data[split:], count=n * width).reshape(n, width)
    return np.cumsum((quotients << width) + (rest.astype(np.int64) << np.arange(width)).sum(axis=1))
