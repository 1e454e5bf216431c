"""Preparing a text corpus for training a language model, stage by stage.

Each stage takes ``(spark, docs, folder)``, works on every row of ``docs``
(doc_id, text, lang, source, n_chars) and returns what it keeps. ``run`` applies
the stages to the documents of a folder and writes each one's rows as a table
that the next one reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taskweave.llm import language, neardup, packing, toxicity
from taskweave.llm.storage import store
from taskweave.llm.tokens import tokenizer_file

#: Score from which a document counts as toxic.
TOXIC = 0.5


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a language that can be told, and name it where ``lang`` is missing.

    The languages are learnt from the rows that have a ``lang``; if none has, ``lang``
    stays missing. Documents without a single letter (null and empty ones among them)
    are rejected.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.detect(docs, model)
    if "lang" in docs.columns:
        found = found.withColumn("lang", F.when(F.col("lang_pred") != language.UNKNOWN, F.coalesce("lang", "lang_pred")))
    return found.where(F.col("lang_pred") != language.UNKNOWN).select(*docs.columns)


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that are not toxic, by a model of the labelled ones.

    Labels of one class only cannot tell documents apart, so all are kept.
    """
    model = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    if model.slope == 0:
        return docs
    return toxicity.score(docs, model).where(F.col("toxic_score") < TOXIC).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one of the smallest id.

    Of rows that are equal in id and text one stays.
    """
    kept = neardup.groups(docs).where("kept").select(F.col("doc_id").alias("kept_id"), "text_hash").distinct()
    named = docs.withColumn("text_hash", F.xxhash64("text"))
    found = named.join(kept, named["doc_id"].eqNullSafe(kept["kept_id"]) & (named["text_hash"] == kept["text_hash"]))
    first = F.row_number().over(Window.partitionBy(named["doc_id"], named["text_hash"]).orderBy(F.lit(0)))
    return found.withColumn("copy", first).where("copy = 1").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into training sequences, one row per piece."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("languages", identify_languages),
    ("toxicity", reject_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the documents of ``folder``; the result is the packed sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), f"pipeline_{name}")
    return docs
