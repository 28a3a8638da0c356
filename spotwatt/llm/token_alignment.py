"""Aligning the tokens of two tokenizers over the same text.

Both tokenizers cut a text's bytes.  Where both cut at the same byte, a group of
tokens of the one ends together with a group of tokens of the other, and the tokens
of a group are linked.  The documents of a batch are walked in lockstep: one vector
holds every document's place in both token lists, and each step moves all of them at
once.  How many documents link a pair of tokens tells which links are typical.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotwatt.llm.encoding import TextEncoder, joined, read_text, text_encoder
from spotwatt.llm.storage import ragged, staged, text_bytes, text_slices

# A lane of the walk starts about every so many tokens, so that one long document doesn't hold up a batch.
LANE_TOKENS = 1024
# Groups with more links than this are counted by distinct tokens instead of listed.
LISTED_LINKS = 1024
# Text whose links share one list of token pairs.
BLOCK_BYTES = 4 << 20
REMEMBERED_WORDS = 345_000

_SPACE = "▁"
_LINKED = ("block BIGINT, doc_id BIGINT, n_a BIGINT, n_b BIGINT, n_groups BIGINT, n_links BIGINT, groups_sha256 STRING, "
           "pairs ARRAY<INT>, times ARRAY<BIGINT>, a ARRAY<INT>, b ARRAY<INT>, n_docs ARRAY<INT>")
_ALIGNED = ("doc_id BIGINT, n_a BIGINT, n_b BIGINT, n_groups BIGINT, n_links BIGINT, n_best BIGINT, count_sum BIGINT, "
            "groups_sha256 STRING")
_PIECES: dict[int, "PieceEncoder"] = {}


class PieceEncoder:
    """Encodes texts as a sentencepiece model does, each distinct word once.

    The model must put a blank before a text, and none of its pieces may hold a blank
    after another character; merges then never cross from one word to the next.
    """

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.vocab_size())]
        if any(_SPACE in p.lstrip(_SPACE) for p in pieces):
            raise ValueError("the model has pieces that go on after a word's end")
        self.bytes = [bytes([int(p[3:-1], 16)]) if self.processor.is_byte(i) else p.replace(_SPACE, " ").encode()
                      for i, p in enumerate(pieces)]
        self.lengths = np.fromiter(map(len, self.bytes), np.int64, len(pieces))
        self.blank = self.processor.piece_to_id(_SPACE)
        self.known: dict[bytes, bytes] = {}

    def _word_ids(self, words: list[bytes]) -> list[bytes]:
        """The ids of words, each with the blanks before it; none if the ids stand for other bytes."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        # The model puts the first blank there itself, but not before an empty text.
        found = self.processor.encode([w[1:].decode() for w in new], num_threads=1)
        for word, ids in zip(new, found):
            ids = ids or [self.blank]
            same = b"".join([self.bytes[i] for i in ids]) == word
            self.known[word] = np.array(ids if same else [], np.uint32).tobytes()
        return [self.known[w] for w in words]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids, where each text's ids start (and the total), and whether they stand for the text's bytes.

        ``data`` holds the texts with the blank before each.
        """
        blank = data == 0x20
        start = blank & ~np.append(False, blank[:-1])
        start[offsets[offsets < len(data)]] = True
        at = np.flatnonzero(start)
        ends = np.append(at, len(data)).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(data)]).dictionary_encode()
        ids, lengths = joined(self._word_ids(words.dictionary.to_pylist()))
        which, first = words.indices.to_numpy(), np.searchsorted(at, offsets)
        failed = np.append(0, np.cumsum(lengths[which] == 0))
        starts = np.cumsum(lengths) - lengths
        return (ids[ragged(starts[which], lengths[which])], np.append(0, np.cumsum(lengths[which]))[first],
                failed[first[1:]] == failed[first[:-1]])


def piece_encoder(model: bytes) -> PieceEncoder:
    """The worker's encoder for a sentencepiece model, kept between tasks."""
    key = hash(model)
    if key not in _PIECES:
        _PIECES[key] = PieceEncoder(model)
    return _PIECES[key]


def _lanes(ends_a: np.ndarray, ends_b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of tokens at which both lists start afresh: each text's first, and some inside long texts."""
    sizes = np.diff(first_a)
    more = np.maximum(sizes - 1, 0) // LANE_TOKENS
    a = first_a[:-1].repeat(more) + (np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1) * LANE_TOKENS
    until = np.minimum(a + LANE_TOKENS, first_a[1:].repeat(more))
    found_a, found_b = [first_a[:-1]], [first_b[:-1]]
    while len(a):  # move on to the next place where both end
        b = np.searchsorted(ends_b, ends_a[a - 1])
        same = ends_b[b] == ends_a[a - 1]
        found_a.append(a[same])
        found_b.append(b[same] + 1)
        a, until = a[~same] + 1, until[~same]
        a, until = a[a < until], until[a < until]
    a, b = np.concatenate(found_a), np.concatenate(found_b)
    order = np.lexsort((b, a))
    return a[order], b[order]


def cut_groups(ends_a: np.ndarray, ends_b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Walk all texts in lockstep and return how many tokens of each side every group holds, in order.

    ``ends_a`` and ``ends_b`` say at which byte of all texts each token ends; ``first_a`` and
    ``first_b`` are each text's first tokens, and the totals.  Every text has tokens, and both sides end with it.
    """
    a, b = _lanes(ends_a, ends_b, first_a, first_b)
    stop = np.append(a[1:], len(ends_a))
    open_a, open_b = a.copy(), b.copy()  # where the lane's present group began
    cuts = []
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        cut = end_a == end_b
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        cuts.append(np.stack([open_a[cut], a[cut] - open_a[cut], b[cut] - open_b[cut]]))
        open_a, open_b = np.where(cut, a, open_a), np.where(cut, b, open_b)
        on = a < stop  # a lane ends with a cut
        if not on.all():
            a, b, stop, open_a, open_b = a[on], b[on], stop[on], open_a[on], open_b[on]
    begin, n_a, n_b = np.concatenate(cuts, axis=1) if cuts else np.zeros((3, 0), np.int64)
    order = np.argsort(begin, kind="stable")
    return n_a[order], n_b[order]


def _encoded(texts: pa.Array, encoder_a: TextEncoder, lengths_a: np.ndarray, encoder_b: PieceEncoder) -> tuple[np.ndarray, ...]:
    """The texts that both sides give back byte for byte, and for each side the ids, their last bytes and each text's first."""
    rows = np.flatnonzero(pc.fill_null(pc.binary_length(texts), 0).to_numpy() > 0)
    texts = pc.binary_join_element_wise(pa.scalar(""), texts.take(pa.array(rows)), pa.scalar(" "))
    ids_a, first_a = encoder_a.encode(texts)
    data, offsets = text_bytes(texts)
    ids_b, first_b, same = encoder_b.encode(data, offsets)
    sizes = np.append(0, np.cumsum(lengths_a[ids_a]))[first_a]
    keep = np.flatnonzero(same & (np.diff(sizes) == np.diff(offsets)))
    out = [rows[keep]]
    for ids, first, lengths in ((ids_a, first_a, lengths_a), (ids_b, first_b, encoder_b.lengths)):
        count = np.diff(first)[keep]
        ids = ids[ragged(first[keep], count)].astype(np.int64)
        out += [ids, np.cumsum(lengths[ids]), np.append(0, np.cumsum(count))]
    return tuple(out)


def _digests(ids_a: np.ndarray, ids_b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, tokens: np.ndarray) -> list[str]:
    """SHA-256 of each text's groups written as ``a1,a2|b1;a3|b2,b3``; ``tokens`` counts each text's tokens of both sides."""
    begin_a, begin_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
    at_a = np.arange(len(ids_a)) + np.repeat(begin_b, n_a)
    at_b = np.arange(len(ids_b)) + np.repeat(begin_a + n_a, n_b)
    ids = np.empty(len(ids_a) + len(ids_b), np.int64)
    ids[at_a], ids[at_b] = ids_a, ids_b
    # Digits from the right, blanks before them, and what follows the number.
    digits = len(str(ids.max(initial=0)))
    written = np.full((len(ids), digits + 1), 0x20, np.uint8)
    rest, more = ids.copy(), np.ones(len(ids), bool)
    for column in range(digits - 1, -1, -1):
        written[more, column] = 0x30 + rest[more] % 10
        rest //= 10
        more = rest > 0
    written[:, -1] = ord(",")
    written[begin_a + begin_b + n_a - 1, -1] = ord("|")
    written[begin_a + begin_b + n_a + n_b - 1, -1] = ord(";")
    shown = written != 0x20
    ends = np.append(0, np.cumsum(shown.sum(1)))[np.append(0, np.cumsum(tokens))]
    text = written[shown]
    return [hashlib.sha256(text[a: b - 1]).hexdigest() for a, b in zip(ends, ends[1:])]


def link_counts(ids_a: np.ndarray, ids_b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, text: np.ndarray,
                size_b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of linked ids of each text: text, a * ``size_b`` + b, and how many links they have."""
    begin_a, begin_b, links = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b, n_a * n_b
    listed = np.flatnonzero(links <= LISTED_LINKS)
    group = np.repeat(listed, links[listed])
    place = ragged(np.zeros(len(listed)), links[listed])
    texts, pairs = [text[group]], [ids_a[begin_a[group] + place // n_b[group]] * size_b + ids_b[begin_b[group] + place % n_b[group]]]
    times = [np.ones(len(group), np.int64)]
    for g in np.flatnonzero(links > LISTED_LINKS):
        a, of_a = np.unique(ids_a[begin_a[g]: begin_a[g] + n_a[g]], return_counts=True)
        b, of_b = np.unique(ids_b[begin_b[g]: begin_b[g] + n_b[g]], return_counts=True)
        pairs.append((a[:, None] * size_b + b).reshape(-1))
        times.append((of_a[:, None] * of_b).reshape(-1))
        texts.append(np.full(len(pairs[-1]), text[g]))
    texts, pairs, times = map(np.concatenate, (texts, pairs, times))
    order = np.lexsort((pairs, texts))
    texts, pairs, times = texts[order], pairs[order], times[order]
    new = np.flatnonzero(np.append(True, (texts[1:] != texts[:-1]) | (pairs[1:] != pairs[:-1]))[: len(pairs)])
    return texts[new], pairs[new], np.add.reduceat(times, new) if len(new) else times


def _align(batches: Iterator[pa.RecordBatch], definition: str, model: bytes) -> Iterator[pa.RecordBatch]:
    """A row for each document, whose links are places in a list of pairs, and one with that list for each block."""
    encoder_a, encoder_b = text_encoder(definition, ordinary=True), piece_encoder(model)
    # Byte-level tokens are written with one character for each byte.
    size_a, size_b = encoder_a.tokenizer.get_vocab_size(), len(encoder_b.lengths)
    lengths_a = np.fromiter((len(encoder_a.tokenizer.id_to_token(i)) for i in range(size_a)), np.int64, size_a)
    schema = pa.schema([(n, {"BIGINT": pa.int64(), "STRING": pa.string(), "ARRAY<INT>": pa.list_(pa.int32()),
                             "ARRAY<BIGINT>": pa.list_(pa.int64())}[t]) for n, t in map(str.split, _LINKED.split(", "))])
    block, waiting, size = TaskContext.get().partitionId() << 32, [], 0

    def flush() -> Iterator[pa.RecordBatch]:
        pairs, which = np.unique(np.concatenate([w[2] for w in waiting]), return_inverse=True)
        begin = 0
        for columns, counts, own, times in waiting:
            offsets = pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))
            places = which[begin: begin + len(own)].astype(np.int32)
            begin += len(own)
            n = len(counts)
            yield pa.record_batch([pa.array(np.full(n, block)), *columns, pa.ListArray.from_arrays(offsets, pa.array(places)),
                                   pa.ListArray.from_arrays(offsets, pa.array(times)), *[pa.nulls(n, pa.list_(pa.int32()))] * 3], schema=schema)
        lists = [pa.array([x.astype(np.int32)], pa.list_(pa.int32())) for x in (
            pairs // size_b, pairs % size_b, np.bincount(which, minlength=len(pairs)))]
        yield pa.record_batch([pa.array([block]), *[pa.nulls(1, f.type) for f in list(schema)[1:-3]], *lists], schema=schema)

    def linked(batch: pa.RecordBatch) -> tuple[list[pa.Array], np.ndarray, np.ndarray, np.ndarray]:
        """The documents' columns, each one's number of different links, and these links with how often they occur."""
        texts, n = batch.column("text"), batch.num_rows
        rows, ids_a, ends_a, first_a, ids_b, ends_b, first_b = _encoded(texts, encoder_a, lengths_a, encoder_b)
        n_a, n_b = cut_groups(ends_a, ends_b, first_a, first_b)
        text = np.searchsorted(first_a, np.cumsum(n_a) - n_a, side="right") - 1
        counts = np.zeros((4, n), np.int64)
        counts[0, rows], counts[1, rows], counts[2, rows] = np.diff(first_a), np.diff(first_b), np.bincount(text, minlength=len(rows))
        np.add.at(counts[3], rows[text], n_a * n_b)
        digests = np.full(n, "", object)
        digests[rows] = _digests(ids_a, ids_b, n_a, n_b, np.diff(first_a) + np.diff(first_b))
        owner, pairs, times = link_counts(ids_a, ids_b, n_a, n_b, text, size_b)
        return ([batch.column("doc_id"), *map(pa.array, counts), pa.array(digests, pa.string())],
                np.bincount(rows[owner], minlength=n), pairs, times)

    for batch in text_slices(batches, max_bytes=2 << 20):
        waiting.append(linked(batch))
        size += batch.column("text").nbytes
        if size >= BLOCK_BYTES:
            yield from flush()
            block, waiting, size = block + 1, [], 0
    if waiting:
        yield from flush()


def _rated(documents: pa.Table, pairs: pa.Table) -> pa.Table:
    """Sum up the corpus-wide counts of the links of a block's documents."""
    count, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
    place = pairs.column("pair").to_numpy()
    count[place], best[place] = pairs.column("count").to_numpy(), pairs.column("best").to_numpy(zero_copy_only=False)
    links, times = (documents.column(c).combine_chunks() for c in ("pairs", "times"))
    ends = np.append(0, np.cumsum(pc.list_value_length(links).to_numpy()))
    links, times = links.flatten().to_numpy(), times.flatten().to_numpy()
    sums = [pa.array(np.diff(np.append(0, np.cumsum(times * of[links]))[ends])) for of in (best, count)]
    names = [f.split()[0] for f in _ALIGNED.split(", ")]
    kept = documents.select([n for n in names if n not in ("n_best", "count_sum")])
    return kept.append_column("n_best", sums[0]).append_column("count_sum", sums[1]).select(names)


def align_tokens(documents: DataFrame, definition_file: str, model_file: str) -> DataFrame:
    """Align the tokens that two tokenizers make of each whole ``text`` of ``documents`` (doc_id, text).

    Side a is the byte-level BPE of ``definition_file``, applied to the text with a
    blank before it; side b is the sentencepiece model of ``model_file``, which puts the blank
    there itself.  Special tokens are not added, and their names are plain text.

    Returns for each row ``doc_id``; ``n_a`` and ``n_b``, its tokens; ``n_groups``;
    ``n_links``, the pairs of tokens that share a group; ``n_best``, the links that are in as many
    documents as any of their a side's; ``count_sum``, the links' document counts in sum;
    and ``groups_sha256``, a digest of all groups.  Null and empty texts, and those whose
    tokens stand for other bytes than the text's, have no tokens: zeros and an empty digest.
    """
    definition = read_text(definition_file)
    with open(model_file, "rb") as file:
        model = file.read()
    linked = staged(documents.select("doc_id", "text").mapInArrow(lambda b: _align(b, definition, model), _LINKED), "linked-tokens")
    pairs = linked.where("a IS NOT NULL").select("block", F.posexplode(F.arrays_zip("a", "b", "n_docs")).alias("pair", "p")).select(
        "block", "pair", "p.a", "p.b", "p.n_docs")
    counts = pairs.groupBy("a", "b").agg(F.sum("n_docs").alias("count"))
    # An id of side a is linked to as many others as side b has, at most.
    most = Window.partitionBy("a")
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(most))
    rated = pairs.select("block", "pair", "a", "b").join(counts, ["a", "b"]).select(
        F.col("block").alias("of_block"), "pair", "count", "best")
    return linked.where("a IS NULL").drop("a", "b", "n_docs").groupBy("block").cogroup(
        rated.groupBy("of_block")).applyInArrow(_rated, _ALIGNED)
