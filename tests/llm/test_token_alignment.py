"""Aligned tokens against a plain walk over the libraries' own tokens."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spotwatt.llm import queries, token_alignment
from tests.compare import data_dir

FOLDER = os.environ["TOKENIZER_DIR"]
DEFINITION, MODEL = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")

TEXTS = ["", None, " ", "  a  b ", "a▁b", "é ﬁ", "日本語 テスト😀😀", "<s> hi</s><|endoftext|>", "x" * 9000, "\n\n  foo\n bar", "　 ", "\x00",
         "👩‍👩‍👧" * 300, "ab " * 4000, "the same text", "the same text"]


def token_groups(text, tokenizer, pieces):
    """Groups of ids that end at the same byte, or none where a side's tokens are not the text."""
    if not text:
        return []
    a, b = tokenizer.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    alphabet = {chr(c): i for i, c in enumerate(_byte_characters())}
    bytes_a = [bytes(alphabet[c] for c in tokenizer.id_to_token(i)) for i in a]
    bytes_b = [bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return []
    groups, ends = [], {}
    for side, tokens in enumerate((bytes_a, bytes_b)):
        end = 0
        for i, token in enumerate(tokens):
            end += len(token)
            ends.setdefault(end, [None, None])[side] = i + 1
    before = (0, 0)
    for _, (i, j) in sorted(ends.items()):
        if i and j:
            groups.append((a[before[0]: i], b[before[1]: j]))
            before = i, j
    return groups


def _byte_characters():
    """The characters that stand for the bytes 0 to 255 in byte-level tokens: printable ones for themselves, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [i if i in plain else next(others) for i in range(256)]


def expected_rows(texts):
    tokenizer, pieces = Tokenizer.from_file(DEFINITION), SentencePieceProcessor(model_file=MODEL)
    tokenizer.encode_special_tokens = True
    grouped = [token_groups(t, tokenizer, pieces) for t in texts]
    links = [Counter((a, b) for of_a, of_b in groups for a in of_a for b in of_b) for groups in grouped]
    documents = Counter(pair for own in links for pair in own)
    best = Counter()
    for (a, _), n in documents.items():
        best[a] = max(best[a], n)
    for groups, own in zip(grouped, links):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(own.values()),
               sum(n for pair, n in own.items() if documents[pair] == best[pair[0]]),
               sum(n * documents[pair] for pair, n in own.items()),
               hashlib.sha256(written.encode()).hexdigest() if groups else "")


@pytest.mark.parametrize("lane", [1, 3, 1024])
def test_walking_in_lanes_finds_all_common_ends(monkeypatch, lane):
    monkeypatch.setattr(token_alignment, "LANE_TOKENS", lane)
    monkeypatch.setattr(token_alignment, "LISTED_LINKS", lane)
    draw, ends, first, expected, links, at = random.Random(lane), ([], []), ([0], [0]), [], Counter(), 0
    ids = [np.array(draw.choices(range(5), k=5000)) for _ in ends]
    for text in range(40):
        size = draw.choice([1, 5, 300])
        cuts = [sorted({*draw.sample(range(1, size + 1), draw.randrange(size + 1)), size}) for _ in ends]
        for side, own in enumerate(cuts):
            ends[side].extend(at + c for c in own)
            first[side].append(len(ends[side]))
        before = 0
        for common in sorted(set(cuts[0]) & set(cuts[1])):
            groups = [[ids[s][first[s][-2] + i] for i, c in enumerate(cuts[s]) if before < c <= common] for s in (0, 1)]
            expected.append(tuple(map(len, groups)))
            links.update((text, a * 5 + b) for a in groups[0] for b in groups[1])
            before = common
        at += size
    n_a, n_b = token_alignment.cut_groups(*map(np.array, (*ends, *first)))
    assert list(zip(n_a, n_b)) == expected
    text = np.searchsorted(first[0], np.cumsum(n_a) - n_a, side="right") - 1
    found = token_alignment.link_counts(ids[0], ids[1], n_a, n_b, text, 5)
    assert {(t, p): n for t, p, n in zip(*found)} == links


def test_alignment_equals_a_plain_walk(spark):
    table = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(TEXTS)], "doc_id BIGINT, text STRING, a STRING, block INT")
    rows = {r["doc_id"]: tuple(r)[1:] for r in token_alignment.align_tokens(table, DEFINITION, MODEL).collect()}
    assert rows == dict(enumerate(expected_rows(TEXTS)))
    assert token_alignment.align_tokens(table.limit(0), DEFINITION, MODEL).count() == 0


def test_the_job_covers_the_whole_table(spark):
    tables = data_dir("odd")
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    expected = Counter((d["doc_id"], *row) for d, row in zip(documents, expected_rows([d["text"] for d in documents])))
    assert Counter(map(tuple, queries.token_links(spark, tables).collect())) == expected
