"""Jobs over the corpus tables: each takes ``(spark, tables_dir)`` and covers whole tables.

Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spotwatt.llm import (
    bpe,
    cover_tree,
    decontamination,
    jaccard_join,
    language_id,
    license_scan,
    sharding,
    speculative_bpe,
    token_alignment,
    token_files,
    url_filters,
)
from spotwatt.llm.storage import read_table
from spotwatt.session import shared_dir

# Ends each document in token files.
END_ID = 2


SHARDS = 16

# Part of the site is blocked, with an exception inside and the reverse.
URL_RULES = [
    url_filters.Rule(url_filters.BLOCK, "net"), url_filters.Rule(url_filters.ALLOW, "example.net", "/en/"),
    url_filters.Rule(url_filters.BLOCK, "example.com", "/de/"), url_filters.Rule(url_filters.ALLOW, "org", "/fr/"),
]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as compact token files, read these back, and list where each document lies."""
    path = shared_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path,
                                  tokenizer_path("byte_bpe_50k.json"), END_ID)
    return token_files.read_token_index(spark, path)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its number of tokens, and digests of its ids and of the text they decode to."""
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    encoded = bpe.encode_documents(read_table(spark, tables_dir, "documents"), ranks)
    return bpe.decode_documents(encoded, ranks).select(
        "doc_id", F.floor(F.length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def word_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Like :func:`bpe_round_trip`, by a tokenizer that merges within lower-case words."""
    definition = tokenizer_path("word_bpe_49k.json")
    encoded = speculative_bpe.encode_documents(read_table(spark, tables_dir, "documents"), definition)
    return speculative_bpe.decode_documents(encoded, definition).select(
        "doc_id", F.floor(F.length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how the tokens of a byte-level BPE and of a sentencepiece model line up."""
    return token_alignment.align_tokens(read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"),
                                        tokenizer_path("piece_bpe_32k.model"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard and slot, its size and checksum, and where it would go with one more shard.

    A null text has size 1 and the checksum of no bytes.
    """
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.number_slots(sharding.assign_shards(documents, "doc_id", SHARDS), "doc_id",
                                   ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                         F.col("slot").cast("bigint").alias("slot"), "grown_shard")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by URL rules and by the pages it is equivalent to."""
    return url_filters.judge_pages(read_table(spark, tables_dir, "pages"), URL_RULES)


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: where license phrases stand, and the licenses that phrases and known notices name.

    ``score`` is 1 where a phrase stands, else the largest share of a notice's words, else 0.
    """
    found = license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))
    labels = F.array_distinct(F.concat("phrase_labels", license_scan.notice_labels(F.col("notices"))))
    share = F.coalesce(F.array_max(F.col("notices.share")), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"),
        F.get("places", F.lit(0)).cast("bigint").alias("first_word"),
        F.array_max("places").cast("bigint").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("phrase_labels")), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(share).alias("score"))


def similar_document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's class of near copies, and how many different texts are similar to its own."""
    return jaccard_join.similar_documents(read_table(spark, tables_dir, "documents"))


def _held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by the checksum of their ids, never serves to learn languages."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def learn_languages(documents: DataFrame) -> language_id.ByteNetwork | None:
    return language_id.train(documents.where(~_held_out(F.col("doc_id"))).select(F.col("doc_id").alias("key"), "text", "lang"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, predicted from its text, and whether it was kept from learning."""
    documents = read_table(spark, tables_dir, "documents")
    found = language_id.identify(documents.select(F.col("doc_id").alias("key"), "text"), learn_languages(documents))
    return found.select(F.col("key").alias("doc_id"), _held_out(F.col("key")).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that documents repeat, word for word or with other numbers, names and units."""
    return decontamination.find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth embedding, the ten others with the highest inner product in steps of 1/1024."""
    embeddings = read_table(spark, tables_dir, "embeddings").where(
        "NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))")
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    return cover_tree.top_products(embeddings.select("vec_id", steps.alias("vector")), "vec_id % 100 = 0", 10)
