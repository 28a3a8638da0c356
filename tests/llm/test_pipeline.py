"""The corpus pipeline over tables with nulls and repeated rows."""

from pyspark.sql import functions as F

import corpus_pipeline
from spotwatt.llm.storage import read_table, staged
from tests.compare import data_dir


def test_stages_keep_columns_and_only_drop_documents(spark):
    tables = data_dir("odd")
    docs = read_table(spark, tables, "documents").withColumns({"lang_pred": F.lit("clash"), "key": F.lit(0)})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = staged(stage(spark, docs, tables), "stage")
        assert kept.columns == docs.columns, name
        assert kept.select("doc_id", "text").subtract(docs.select("doc_id", "text")).count() == 0
        assert 0.8 * docs.count() < kept.count() <= docs.count(), name
        docs = kept
    tokens = corpus_pipeline.encode_tokens(spark, docs, tables)
    assert tokens.where(F.length("ids") > 0).count() == docs.count()


def test_missing_and_repeated_ids_lose_no_text(spark):
    tables = data_dir("sf0.001")
    docs = read_table(spark, tables, "documents").where("lang = 'en' AND length(text) > 300").orderBy("doc_id").limit(60)
    first, second, third = (r["text"] for r in docs.orderBy("doc_id").limit(3).collect())
    # Made up: the first text has no id, the next two share one, and the third comes twice.
    odd = spark.createDataFrame([(None, first), (7, second), (7, third), (7, third)], "doc_id BIGINT, text STRING")
    odd = odd.withColumns({"lang": F.lit("en"), "source": F.lit("x"), "n_chars": F.length("text").cast("bigint")}).select(docs.columns)
    known = staged(docs.where(~F.col("text").isin(first, second, third)).unionByName(odd), "odd-ids")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        known = staged(stage(spark, known, tables), "stage")
        kept = {(r["doc_id"], r["text"]) for r in known.collect()}
        assert {(None, first), (7, second), (7, third)} <= kept, name
