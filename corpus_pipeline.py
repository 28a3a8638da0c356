"""Preparing a text corpus for training: from raw documents to token ids.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps;
the last returns their tokens.  ``run`` stores every stage's result in the
cluster's shared folder and starts the next from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotwatt.llm import bpe, decontamination, jaccard_join, language_id
from spotwatt.llm.queries import learn_languages, tokenizer_path
from spotwatt.llm.storage import read_table, row_key, staged

# Texts of which the classifier is less sure are in none of the languages it knows.
LEAST_SCORE = 0.3


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without text in a known language, and set ``lang`` to what the text says."""
    found = language_id.identify(docs.select(row_key().alias("key"), "text"), learn_languages(docs))
    known = found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_SCORE))
    known = known.select(F.col("key").alias("_key"), F.col("lang_pred").alias("_predicted")).dropDuplicates(["_key"])
    return docs.withColumn("_key", row_key()).join(known, "_key").withColumn("lang", F.col("_predicted")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of similar texts."""
    return jaccard_join.keep_one_of_each_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    return decontamination.without_items(docs, read_table(spark, tables_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode what is left: ``doc_id`` and its ``ids`` as little-endian unsigned 32-bit integers."""
    return bpe.encode_documents(docs, tokenizer_path("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language identification", identify_language),
    ("near-copy removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``<sf_dir>/documents.parquet``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
