"""Guessed and checked tokens against the tokenizer library."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from spotwatt.llm import queries, speculative_bpe
from spotwatt.llm.encoding import read_text
from tests.compare import data_dir

DEFINITION = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

TEXTS = ["It's a test, isn't it?  WE'LL see...\n\n done ", "", None, "a", " ", "\n \t", "naïve Ⅷ 漢字 😀!", "x" * 5000, "the same", "the same",
         "ends with <|endoftext|>here <|startoftext|>", "12 3'4's'", "İSTANBUL ΟΔΥΣΣΕΥΣ é ﬁ", "a\x0bb\x0cc\x1cd\x85e　f\xa0g", "</w> a</w>"]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(DEFINITION)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@pytest.fixture(scope="module")
def encoder():
    return speculative_bpe.SpeculativeEncoder(read_text(DEFINITION))


@pytest.mark.parametrize("letters", ["a", "ab", "thein", "etaoinshrdlu", "!?.-"])
def test_words_are_merged_as_step_by_step(encoder, letters):
    draw = random.Random(letters)
    words = ["".join(draw.choices(letters, k=draw.randrange(1, 30))) for _ in range(5000)]
    assert encoder.encode_words(words) == [[t.id for t in encoder.tokenizer.model.tokenize(w)] for w in words]


def test_every_token_is_its_own_text(encoder):
    words = list(encoder.last)
    assert encoder.encode_words(words) == [[encoder.last[w]] for w in words]


def test_texts_equal_the_library_and_decode(spark, library, encoder):
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id BIGINT, text STRING, ids STRING")
    rows = speculative_bpe.decode_documents(speculative_bpe.encode_documents(table, DEFINITION), DEFINITION).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(TEXTS)))
    for row in rows:
        ids = library.encode(TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(row["ids"]), "<u4").tolist() == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert speculative_bpe.encode_documents(table.limit(0), DEFINITION).count() == 0


def test_forgetting_words_changes_nothing(monkeypatch, encoder):
    texts = pa.array(["one two three", "four five", "one six"] * 3)
    expected = encoder.encode(texts)[0].tolist()
    monkeypatch.setattr(speculative_bpe, "REMEMBERED", 1)
    assert [encoder.encode(texts)[0].tolist() for _ in range(2)] == [expected] * 2


def test_the_job_covers_the_whole_table(spark, library):
    import hashlib

    tables = data_dir("odd")
    documents = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    rows = queries.word_bpe_round_trip(spark, tables).collect()
    assert {r["doc_id"] for r in rows} == set(documents)
    for row in rows:
        ids = library.encode(documents[row["doc_id"]] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert tuple(row)[1:] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
