"""The jobs over whole corpus tables against plain Python, column by column."""

import base64
import hashlib
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from spotwatt.llm import bpe, queries
from tests.compare import data_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLDED = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request):
    return data_dir(request.param)


def table(tables, name, *columns):
    return list(zip(*(c.to_pylist() for c in pq.read_table(f"{tables}/{name}.parquet", columns=list(columns)).select(list(columns)).columns)))


def test_token_file_index(spark, tables):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path("byte_bpe_50k.json"))
    start, expected = 0, []
    for doc_id, text in sorted(table(tables, "documents", "doc_id", "text"), key=lambda d: d[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(tuple(r)[:4] for r in queries.token_file_index(spark, tables).collect()) == expected


def test_bpe_round_trip(spark, tables):
    with open(queries.tokenizer_path("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = Counter()
    for doc_id, text in table(tables, "documents", "doc_id", "text"):
        ids = library.encode_ordinary(text or "")
        expected[doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                 hashlib.sha256((text or "").encode()).hexdigest()] += 1
    assert Counter(tuple(r)[:4] for r in queries.bpe_round_trip(spark, tables).collect()) == expected


def test_document_shards(spark, tables):
    rows = queries.document_shards(spark, tables).collect()
    texts = table(tables, "documents", "doc_id", "text")
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == Counter(
        (i, len((t or "").encode()) + 1, crc32((t or "").encode())) for i, t in texts)
    slots = defaultdict(list)
    for row in rows:
        assert row["law"] == "key" and row["grown_shard"] in (row["shard"], queries.SHARDS)
        slots[row["shard"]].append(row["slot"])
    assert set(slots) <= set(range(queries.SHARDS))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_page_verdicts(spark, tables):
    rules = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}
    rows = {r["page_id"]: r for r in queries.page_verdicts(spark, tables).collect()}
    pages = table(tables, "pages", "page_id", "url")
    assert len(rows) == len({p for p, _ in pages})
    for page_id, url in pages:
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (found[1].translate(FOLDED), found[2]) if found else ("", "")
        fitting = [r for r in rules if ("." + host).endswith("." + r[0]) and path.startswith(r[1])]
        rule = max(fitting, key=lambda r: len(r[0] + r[1]), default=None)
        row = rows[page_id]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule and rule[0] + rule[1])
        assert row["verdict"] in ("allow", "block") and (rule is None or row["verdict"] == rules[rule])


def test_license_phrases(spark, tables):
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    expected = Counter()
    for doc_id, text in table(tables, "documents", "doc_id", "text"):
        words = WORD.findall((text or "").translate(FOLDED))
        places = [(i, label) for i in range(len(words)) for phrase, label in phrases.items() if tuple(words[i: i + len(phrase)]) == phrase]
        expected[doc_id, len(words), len(places), min(places)[0] if places else None, max(places)[0] if places else None,
                 ",".join(sorted({label for _, label in places}))] += 1
    rows = queries.license_labels(spark, tables).collect()
    assert Counter(tuple(r)[:6] for r in rows) == expected
    for row in rows:
        assert set(row["base_labels"].split(",")) - {""} <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1


def test_nearest_embeddings(spark, tables):
    vectors = [(i, np.array(v, np.float64)) for i, v in table(tables, "embeddings", "vec_id", "embedding") if v is not None and None not in v]
    vectors = sorted((i, np.floor(v * 1024).astype(np.int64)) for i, v in vectors if np.isfinite(v).all())
    ids, points = np.array([i for i, _ in vectors]), np.stack([v for _, v in vectors])
    expected = []
    for place in np.flatnonzero(ids % 100 == 0):
        scores = points @ points[place]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[place]][:10]
        expected += [(ids[place], rank, ids[i], scores[i]) for rank, i in enumerate(best, 1)]
    assert sorted(tuple(r)[:4] for r in queries.nearest_embeddings(spark, tables).collect()) == sorted(expected)


def test_document_languages(spark, tables):
    documents = {i: (text, lang) for i, text, lang in table(tables, "documents", "doc_id", "text", "lang")}
    rows = queries.document_languages(spark, tables).collect()
    assert {r["doc_id"] for r in rows} == set(documents)
    right = []
    for row in rows:
        text, lang = documents[row["doc_id"]]
        assert row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 4 == 2) and 0 <= row["score"] <= 1
        assert (row["lang_pred"] == "und") == (not any(c.isalpha() for c in text or ""))
        if row["held_out"] and lang and row["lang_pred"] != "und":
            right.append(row["lang_pred"] == lang)
    assert np.mean(right) > 0.9
