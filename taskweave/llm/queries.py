"""Jobs over the tables of a data folder, one function per operator.

Each takes ``(spark, folder)``, applies its operator to the whole table and
returns one row per document, piece, page or found neighbour, with digests in
place of long values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskweave.llm import (alignment, exactdup, idfiles, language, neardup, nearest, packing, pieces, sharding, topk,
                           toxicity, webpages, whitening)
from taskweave.llm.tokens import tokenizer_file
from taskweave.sources.tables import run_dir

#: Share of documents on which a model is judged, never trained: one remainder of the id's hash.
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 3, 1
TOXICITY_FOLDS, TOXICITY_HELD_OUT = 4, 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(folds: int, remainder: int):
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == remainder, F.lit(False))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into training sequences of 2048 tokens, one row per piece."""
    pieces = packing.pack(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, written to files and read back."""
    target = run_dir(spark, "llm/token_ids")
    idfiles.write_ids(_table(spark, folder, "documents"), target, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return idfiles.read_ids(spark, target, with_ids=False).select("doc_id", "start", "n_tokens", "ids_crc32")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors by cosine, found for every fiftieth vector."""
    return nearest.search(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest integer inner products, exact, for every fiftieth vector."""
    return topk.search(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document under equal row counts."""
    placed = sharding.assign(_table(spark, folder, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document: three-word shingles, 85 per cent shared."""
    found = neardup.groups(_table(spark, folder, "documents"), words=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model of the documents that are not held out."""
    docs = _table(spark, folder, "documents").withColumn("held_out", _held_out(LANGUAGE_FOLDS, LANGUAGE_HELD_OUT))
    model = language.train(docs.where("not held_out"))
    found = language.detect(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by a model of the labelled ones that are not held out."""
    docs = _table(spark, folder, "documents").withColumn("held_out", _held_out(TOXICITY_FOLDS, TOXICITY_HELD_OUT))
    model = toxicity.train(docs.where("not held_out"), _table(spark, folder, "labels"))
    found = toxicity.score(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", F.col("toxic_score").alias("score"),
                        (F.col("toxic_score") >= 0.3).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    texts = webpages.extract(pages, webpages.train(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text again."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = pieces.encode(_table(spark, folder, "documents").select("doc_id", "text"), model)
    return pieces.decode(encoded, model).select(
        "doc_id", "n_pieces", F.crc32("piece_ids").alias("ids_crc32"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and which one stays."""
    found = exactdup.groups(_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened coordinates of every vector, one row each.

    The vectors are taken in steps of 1/64. ``deviation`` is ``n`` ** 2 times the
    squared distance from the mean of the ``n`` distinct vectors, a whole number
    that shows whether two runs saw the same vectors.
    """
    rows = whitening.usable(_table(spark, folder, "embeddings"), "embedding").select("vec_id", F.transform(
        "embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000).alias("vector"))
    model = whitening.fit(rows, "vector", components=16)
    if model is None or not len(model.variances):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    n, sums = F.lit(model.n).cast("long"), F.array(*[F.lit(s).cast("long") for s in model.sums])
    squares = F.zip_with("vector", sums, lambda x, s: (n * x - s) * (n * x - s))
    deviation = F.aggregate(squares, F.lit(0).cast("long"), lambda total, x: total + x)
    shares = F.array(*[F.lit(float(e)) for e in model.explained])
    return (whitening.whiten(rows, "vector", model)
            .select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).cast("int").alias("component"), n.alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error")))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary line up in every document."""
    found = alignment.align(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
                            tokenizer_file("piece_bpe_32k.model"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_group_links")
