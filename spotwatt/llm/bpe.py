"""Byte-level BPE over a whole corpus, encoding each distinct piece of text once.

Texts are split into pieces, the units that merges never cross.  Blocks of
documents keep their pieces' positions as numbers into the block's own list of
distinct pieces; only those lists are shuffled, by piece.  Whoever gets a piece
encodes it once for the whole corpus, its ids go back to the blocks that hold it,
and each block writes its documents' ids by position.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwatt.llm.encoding import read_text
from spotwatt.llm.pretokens import split_pieces
from spotwatt.llm.storage import ragged, staged_by_key, text_slices

# The split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Text in a block of documents; a longer document makes a longer block.
BLOCK_BYTES = 16 << 20
# Ids put together at once when a block's documents are written.
WRITTEN_PIECES = 1 << 18
# Never part of UTF-8, so it separates pieces.
_BETWEEN = b"\xff"

_BLOCKS = "block BIGINT, doc_ids ARRAY<BIGINT>, counts ARRAY<BIGINT>, positions BINARY, bucket INT, pieces BINARY"
_LOADED: dict[int, tiktoken.Encoding] = {}


def _ranks(rank_lines: str) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, rank_lines.splitlines())}


def _encoding(rank_lines: str) -> tiktoken.Encoding:
    key = hash(rank_lines)
    if key not in _LOADED:
        _LOADED[key] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=_ranks(rank_lines), special_tokens={})
    return _LOADED[key]


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed u32 numbers; bytes of equal weight lie together, which suits small numbers."""
    planes = numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return np.uint64(len(numbers)).tobytes() + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    n = int(np.frombuffer(packed, np.uint64, 1)[0])
    planes = np.frombuffer(pa.decompress(packed[8:], decompressed_size=4 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, n).T).view("<u4").reshape(-1)


def _rows(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"BIGINT": pa.int64(), "INT": pa.int32(), "BINARY": pa.binary(), "ARRAY<BIGINT>": pa.list_(pa.int64())}
    fields = [f.split() for f in schema.split(", ")]
    return pa.record_batch([pa.array(c, kinds[kind]) for c, (_, kind) in zip(zip(*rows), fields)], [n for n, _ in fields])


def _blocks(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """A row with the documents and positions of each block, and one for each bucket of its distinct pieces."""
    number = TaskContext.get().partitionId() << 32
    docs, counts, coded, size = [], [], [], 0

    def flush() -> Iterator[pa.RecordBatch]:
        chunks = pa.chunked_array(coded).unify_dictionaries().chunks
        pieces = chunks[-1].dictionary.to_pylist()
        which = np.concatenate([c.indices.to_numpy() for c in chunks])
        used = np.bincount(which, minlength=len(pieces))
        # A piece's number is its place by frequency in its bucket, times the buckets, plus its
        # bucket: frequent pieces get small numbers, and each bucket's list tells its own.
        bucket = np.fromiter((crc32(p) % buckets for p in pieces), np.int64, len(pieces))
        order = np.lexsort((-used, bucket))
        sizes = np.bincount(bucket, minlength=buckets)
        firsts = np.cumsum(sizes) - sizes
        numbers = np.empty(len(pieces), np.int64)
        numbers[order] = (np.arange(len(pieces)) - np.repeat(firsts, sizes)) * buckets + bucket[order]
        yield _rows(_BLOCKS, [(number, docs, np.concatenate(counts), _pack(numbers[which]), None, None)])
        for b in np.flatnonzero(sizes):
            own = order[firsts[b]: firsts[b] + sizes[b]]
            yield _rows(_BLOCKS, [(number, None, None, None, b, _BETWEEN.join([pieces[i] for i in own]))])

    for batch in text_slices(batches):
        texts = pc.fill_null(batch.column("text"), "")
        pieces, first = split_pieces(texts)
        docs += batch.column("doc_id").to_pylist()
        counts.append(np.diff(first))
        coded.append(pieces.dictionary_encode())
        size += texts.nbytes
        if size >= BLOCK_BYTES:
            yield from flush()
            docs, counts, coded, size, number = [], [], [], 0, number + 1
    if docs:
        yield from flush()


def _encode_pieces(batches: Iterator[pa.RecordBatch], rank_lines: str) -> Iterator[pa.RecordBatch]:
    """The ids of each list of pieces; rows come bucket by bucket, and a bucket's pieces are remembered."""
    encoding, current, known = _encoding(rank_lines), None, {}
    for batch in batches:
        for block, bucket, packed in zip(*(batch.column(c).to_pylist() for c in ("block", "bucket", "pieces"))):
            if bucket != current:
                current, known = bucket, {}
            lists = []
            for piece in packed.split(_BETWEEN):
                if piece not in known:
                    known[piece] = encoding.encode_ordinary(piece.decode())
                lists.append(known[piece])
            lengths = np.fromiter(map(len, lists), np.int64, len(lists))
            ids = np.fromiter((i for x in lists for i in x), np.int64, int(lengths.sum()))
            yield _rows("block BIGINT, bucket INT, lengths BINARY, ids BINARY", [(block, bucket, _pack(lengths), _pack(ids))])


def _assemble(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Documents' ids, from a block's positions and the ids of its pieces."""
    for batch in batches:
        for row in range(batch.num_rows):
            one = batch.slice(row, 1)
            lengths, starts, pool, before = np.zeros(0, np.int64), np.zeros(0, np.int64), [], 0
            parts = one.column("parts")[0].as_py() or []
            sizes = [(p["bucket"], _unpack(p["lengths"]).astype(np.int64), _unpack(p["ids"])) for p in parts]
            if sizes:
                lengths = np.zeros(max(len(n) for _, n, _ in sizes) * buckets, np.int64)
                starts = np.zeros(len(lengths), np.int64)
            for bucket, n, ids in sizes:
                lengths[bucket: len(n) * buckets: buckets] = n
                starts[bucket: len(n) * buckets: buckets] = np.cumsum(n) - n + before
                pool.append(ids)
                before += len(ids)
            pool = np.concatenate(pool) if pool else np.zeros(0, np.uint32)
            docs, ends = one.column("doc_ids").flatten(), np.cumsum(one.column("counts").flatten().to_numpy())
            positions = _unpack(one.column("positions")[0].as_py())
            first = 0
            while first < len(docs):
                begin = int(ends[first - 1]) if first else 0
                last = max(first + 1, int(np.searchsorted(ends, begin + WRITTEN_PIECES, side="right")))
                which = positions[begin: int(ends[last - 1])]
                ids = pool[ragged(starts[which], lengths[which])]
                offsets = np.append(0, np.cumsum(lengths[which]))[np.append(begin, ends[first:last]) - begin]
                values = pa.Array.from_buffers(pa.binary(), last - first, [
                    None, pa.py_buffer((4 * offsets).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                yield pa.record_batch([docs.slice(first, last - first), values], ["doc_id", "ids"])
                first = last


def encode_documents(documents: DataFrame, rank_file: str) -> DataFrame:
    """Encode each whole ``text`` by the merge ranks in ``rank_file``, without special tokens.

    Returns ``doc_id`` and ``ids``: the token ids as little-endian unsigned
    32-bit integers.  One row for each input row, repeated ones included; a null
    or empty text has no ids.
    """
    spark, rank_lines = documents.sparkSession, read_text(rank_file)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = staged_by_key(
        documents.select("doc_id", "text").mapInArrow(lambda b: _blocks(b, buckets), _BLOCKS), "pieces", "block")
    encoded = (
        blocks.where("bucket IS NOT NULL").select("block", "bucket", "pieces")
        .repartition("bucket").sortWithinPartitions("bucket")
        .mapInArrow(lambda b: _encode_pieces(b, rank_lines), "block BIGINT, bucket INT, lengths BINARY, ids BINARY")
    )
    parts = encoded.groupBy("block").agg(F.collect_list(F.struct("bucket", "lengths", "ids")).alias("parts"))
    placed = blocks.where("bucket IS NULL").select("block", "doc_ids", "counts", "positions").join(parts, "block", "left")
    return placed.mapInArrow(lambda b: _assemble(b, buckets), "doc_id BIGINT, ids BINARY")


def _decode(batches: Iterator[pa.RecordBatch], rank_lines: str) -> Iterator[pa.RecordBatch]:
    tokens = sorted(_ranks(rank_lines).items(), key=lambda x: x[1])
    lengths = np.zeros(tokens[-1][1] + 1, np.int64)
    lengths[[i for _, i in tokens]] = [len(t) for t, _ in tokens]
    starts, table = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(t for t, _ in tokens), np.uint8)
    for batch in text_slices(batches, "ids"):
        texts = []
        for value in batch.column("ids"):
            ids = np.frombuffer(value.as_buffer() or b"", "<u4")
            texts.append(table[ragged(starts[ids], lengths[ids])].tobytes())
        yield pa.record_batch([*batch.columns, pa.array(texts, pa.binary())],
                              [*batch.schema.names, "decoded"])


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded``, the bytes that the tokens of ``ids`` stand for; null ids give no bytes.

    The token-byte table has a row for each vocabulary entry, tens of thousands,
    so every task joins it by token id in memory.
    """
    rank_lines = read_text(rank_file)
    return encoded.select("doc_id", "ids").mapInArrow(lambda b: _decode(b, rank_lines), "doc_id BIGINT, ids BINARY, decoded BINARY")
