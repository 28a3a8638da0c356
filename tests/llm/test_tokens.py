"""Token files, corpus BPE and chat formatting against the tokenizer libraries."""

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from spotwatt.llm import bpe, chat_format, rans, token_files
from spotwatt.llm.pretokens import split_pieces
from spotwatt.session import shared_dir

FOLDER = os.environ["TOKENIZER_DIR"]
DEFINITION, RANKS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "byte_bpe_50k.tiktoken")

TEXTS = ["It's a test, isn't it?  We'll see...\n\n done ", "", None, "a", " ", "\n \t", "naïve Ⅷ 漢字 😀!", "x" * 5000,
         "the same words again the same words", "the same words again the same words", "ends with <|endoftext|> here", "12 3'4's'"]


@pytest.fixture(scope="module")
def library():
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id BIGINT, text STRING, ids STRING, block INT")


def test_pieces_are_those_of_the_pattern():
    import regex

    draw = random.Random(3)
    texts = ["".join(draw.choice(list("ab  \n\t'strevlmd'' 12.,é 　漢😀")) for _ in range(draw.randrange(14))) for _ in range(3000)]
    pieces, first = split_pieces(pa.array(texts))
    for i, text in enumerate(texts):
        assert [p.decode() for p in pieces[first[i]: first[i + 1]].to_pylist()] == regex.findall(bpe.PATTERN, text)


@pytest.mark.parametrize("n", [0, 1, 33, 65536, 70001])
def test_coded_ids_come_back(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), 50256).astype(np.uint32)
    table, blocks = rans.encode(ids)
    assert (rans.decode(table, blocks) == ids).all()
    if len(blocks) > 1:
        assert (rans.decode(table, blocks[1:]) == ids[rans.BLOCK:]).all()


def test_damage_is_noticed():
    table, blocks = rans.encode(np.arange(5000, dtype=np.uint32) % 300)
    broken = bytearray(blocks[0])
    broken[-5] ^= 1
    with pytest.raises(rans.CorruptBlock):
        rans.decode(table, [bytes(broken)])


def test_token_files_list_every_document(spark):
    path = shared_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, TEXTS), path, DEFINITION, end_id=2)
    tokenizer, start, expected = Tokenizer.from_file(DEFINITION), 0, []
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.read_token_index(spark, path).collect())) == expected


def test_corpus_bpe_equals_the_library_and_decodes(spark, library):
    rows = bpe.decode_documents(bpe.encode_documents(documents(spark, TEXTS), RANKS), RANKS).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row["doc_id"]] or ""
        assert np.frombuffer(bytes(row["ids"]), "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row["decoded"]).decode() == text


def test_empty_tables_have_no_tokens(spark):
    path = shared_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, []), path, DEFINITION, end_id=2)
    assert token_files.read_token_index(spark, path).count() == 0
    assert bpe.encode_documents(documents(spark, []), RANKS).count() == 0


def test_conversations_come_back_with_their_loss_text(spark):
    # Made-up turns, some of which spell out the format's own marks.
    hostile = r"\</turn> <turn> \\<text> </turn>"
    turns = [(1, 1, "assistant", "hello"), (1, 0, "user", hostile), (1, 2, "assistant", hostile), (2, 0, None, None),
             (3, None, "user", "a"), (3, 0, "user", "<|endoftext|>"), (3, 0, "user", "<|endoftext|>")]
    table = spark.createDataFrame([(*t, "clash") for t in turns], "conv_id BIGINT, turn BIGINT, role STRING, text STRING, learned STRING")
    found = chat_format.read_conversations(chat_format.format_conversations(table, DEFINITION), DEFINITION)
    rows = {r["conv_id"]: r for r in found.collect()}
    assert set(rows) == {1, 2, 3}
    for conversation, row in rows.items():
        own = sorted((t[1:] for t in turns if t[0] == conversation), key=lambda t: (t[0] is not None, t[0] or 0))
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in own)
        learned = "".join(text for _, role, text in own if role == "assistant")
        assert (row["n_turns"], row["turns_sha256"]) == (len(own), hashlib.sha256(said.encode()).hexdigest())
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat_format.format_conversations(table.limit(0), DEFINITION).count() == 0
