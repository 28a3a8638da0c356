"""BPE that guesses a word's tokens, checks the guess, and merges only where it fails.

The guess takes the longest token from the left, again and again.  Merging a word
ends in given tokens exactly if merging the text of any two neighbours ends in
these two, and that can be told from the merges the two are made of.  All
neighbours of a batch are checked together; words with a pair that does not hold
are merged step by step.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from spotwatt.llm.encoding import joined, read_text
from spotwatt.llm.runs import runs
from spotwatt.llm.storage import ragged, text_bytes, text_slices

# Stretches of text that a worker remembers, long ones counting more; beyond that it starts afresh.
REMEMBERED = 500_000

_NEVER = np.iinfo(np.int64).max
_LOADED: dict[int, "SpeculativeEncoder"] = {}


class Merges:
    """The merges that made each token: its two parts and its rank, the place in the list of merges.

    Characters that no merge made have rank -1.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]], suffix: str):
        size = max(vocabulary.values()) + 1
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.rank, self.size = np.full(size, -1), size
        parts = np.array([(vocabulary[a], vocabulary[b], vocabulary[a.removesuffix(suffix) + b if suffix else a + b])
                          for a, b in merges], np.int64).reshape(-1, 3)
        made = parts[:, 2]
        # A token that two merges make is made by the first.
        for column, values in ((self.left, parts[:, 0]), (self.right, parts[:, 1]), (self.rank, np.arange(len(parts)))):
            column[made[::-1]] = values[::-1]
        pairs = parts[:, 0] * size + parts[:, 1]
        self._order = np.argsort(pairs, kind="stable")
        self._pairs = np.append(pairs[self._order], _NEVER)
        self.sound = self._sound()

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of the merge of ``a`` and ``b``, far beyond all others where there is none."""
        pairs = a * self.size + b
        at = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[at] == pairs, np.append(self._order, _NEVER)[at], _NEVER)

    def hold(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether merging the text of ``a`` followed by that of ``b`` ends in these two tokens.

        It does not if a merge across their border comes before one of those that made
        the parts there.  So the later of these is undone again and again, of equal ones
        that of ``b``, as merges of one rank go from left to right.  ``until`` is the rank
        before which both tokens are looked at, the end if left out.
        """
        good, waiting = np.ones(len(a), bool), np.arange(len(a))
        until_a = until_b = np.full(len(a), _NEVER) if until is None else until
        while len(waiting):
            across = self.ranks(a, b)
            broken = (across < until_a) & (across <= until_b)
            good[waiting[broken]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            of_b = rank_b >= rank_a
            a, until_a = np.where(of_b, a, self.right[a]), np.where(of_b, until_a, rank_a)
            b, until_b = np.where(of_b, self.left[b], b), np.where(of_b, rank_b, until_b)
            on = ~broken & (np.maximum(rank_a, rank_b) >= 0)
            waiting, a, b, until_a, until_b = waiting[on], a[on], b[on], until_a[on], until_b[on]
        return good

    def _sound(self) -> np.ndarray:
        """Tokens whose own text merges to them, by merges that come in the order of their ranks."""
        made = np.flatnonzero(self.rank >= 0)
        left, right, rank = self.left[made], self.right[made], self.rank[made]
        good = np.ones(self.size, bool)
        good[made] = (np.maximum(self.rank[left], self.rank[right]) < rank) & self.hold(left, right, rank)
        while True:
            now = good.copy()
            now[made] &= good[left] & good[right]
            if (now == good).all():
                return good
            good = now


class SpeculativeEncoder:
    """Encodes texts as ``tokenizer.encode(text, add_special_tokens=False)`` does, without truncation or padding.

    The definition must be a BPE whose words end at white space.  Each distinct
    stretch of text without white space is normalised and split into words once.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        model = json.loads(definition)["model"]
        suffix, vocabulary = model["end_of_word_suffix"] or "", model["vocab"]
        self.merges = Merges(vocabulary, [m if isinstance(m, list) else m.split(" ") for m in model["merges"]], suffix)
        self.last = {t.removesuffix(suffix): i for t, i in vocabulary.items() if t.endswith(suffix)}
        self.inner = {t: i for t, i in vocabulary.items() if not suffix or not t.endswith(suffix)}
        self.longest = max(map(len, (*self.last, *self.inner)))
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words: dict[str, list[int]] = {}
        self.known: dict[bytes, bytes] = {}
        self.size = 0

    def _guess(self, word: str) -> list[int]:
        """The longest token from the left, then from where it ends, and so on."""
        ids, at, n = [], 0, len(word)
        while at < n:
            found, end = self.last.get(word[at:]) if n - at <= self.longest else None, n
            while found is None:
                end = min(end - 1, at + self.longest)
                found = self.inner.get(word[at:end])
            ids.append(found)
            at = end
        return ids

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of words as the pre-tokenizer gives them."""
        guesses = [self._guess(w) for w in words]
        lengths = np.fromiter(map(len, guesses), np.int64, len(guesses))
        ids = np.fromiter((i for g in guesses for i in g), np.int64, int(lengths.sum()))
        word = np.repeat(np.arange(len(words)), lengths)
        failed = np.zeros(len(words), bool)
        failed[word[~self.merges.sound[ids]]] = True
        inside = np.flatnonzero(word[1:] == word[:-1])
        pairs, which = np.unique(ids[inside] * self.merges.size + ids[inside + 1], return_inverse=True)
        good = self.merges.hold(pairs // self.merges.size, pairs % self.merges.size)
        failed[word[inside[~good[which]]]] = True
        for i in np.flatnonzero(failed):
            guesses[i] = [t.id for t in self.tokenizer.model.tokenize(words[i])]
        return guesses

    def _stretch_ids(self, stretches: list[bytes]) -> list[bytes]:
        """The ids of stretches without white space; those that spell out a special token are left to the tokenizer."""
        if self.size > REMEMBERED:
            self.known.clear()
            self.words.clear()
            self.size = 0
        split, whole = {}, b" ".join(stretches)
        special = [s for s in self.special if s in whole]
        for stretch in stretches:
            if stretch in self.known:
                continue
            if special and any(s in stretch for s in special):
                ids = self.tokenizer.encode(stretch.decode(), add_special_tokens=False).ids
                self.known[stretch] = np.array(ids, np.uint32).tobytes()
            else:
                text = self.tokenizer.normalizer.normalize_str(stretch.decode())
                split[stretch] = [w for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        new = list({w for words in split.values() for w in words if w not in self.words})
        self.words.update(zip(new, self.encode_words(new)))
        for stretch, words in split.items():
            self.known[stretch] = np.array([i for w in words for i in self.words[w]], np.uint32).tobytes()
            self.size += 1 + len(stretch) // 64
        return [self.known[s] for s in stretches]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and where each text's ids start (and the total); nulls are empty."""
        data, offsets = text_bytes(pc.fill_null(texts, ""))
        stretches, first = runs(data, offsets, ~np.isin(data, np.frombuffer(b" \t\r\n", np.uint8)))
        coded = stretches.dictionary_encode()
        ids, lengths = joined(self._stretch_ids(coded.dictionary.to_pylist()))
        which = coded.indices.to_numpy()
        starts = (np.cumsum(lengths) - lengths)[which]
        return ids[ragged(starts, lengths[which])], np.append(0, np.cumsum(lengths[which]))[first]


def speculative_encoder(definition: str) -> SpeculativeEncoder:
    """The worker's encoder for a tokenizer definition, kept between tasks."""
    key = hash(definition)
    if key not in _LOADED:
        _LOADED[key] = SpeculativeEncoder(definition)
    return _LOADED[key]


def _encode(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    encoder = speculative_encoder(definition)
    for batch in text_slices(batches, max_bytes=2 << 20):
        ids, offsets = encoder.encode(batch.column("text"))
        values = pa.Array.from_buffers(pa.binary(), batch.num_rows, [
            None, pa.py_buffer((4 * offsets).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
        yield pa.record_batch([batch.column("doc_id"), values], ["doc_id", "ids"])


def encode_documents(documents: DataFrame, definition_file: str) -> DataFrame:
    """Encode each whole ``text`` by the tokenizer definition in ``definition_file``.

    Returns ``doc_id`` and ``ids``: the token ids as little-endian unsigned 32-bit
    integers.  One row for each input row, repeated ones included; a null or empty
    text has no ids.  Special tokens are not added, but recognised where a text spells them out.
    """
    definition = read_text(definition_file)
    return documents.select("doc_id", "text").mapInArrow(lambda b: _encode(b, definition), "doc_id BIGINT, ids BINARY")


def _decode(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    tokenizer = Tokenizer.from_str(definition)
    tokens = [(tokenizer.id_to_token(i) + " ").encode() for i in range(tokenizer.get_vocab_size())]
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    starts, table = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(tokens), np.uint8)
    for batch in text_slices(batches, "ids", max_bytes=2 << 20):
        texts = []
        for value in batch.column("ids"):
            ids = np.frombuffer(value.as_buffer() or b"", "<u4")
            texts.append(table[ragged(starts[ids], lengths[ids])][:-1].tobytes())
        yield pa.record_batch([*batch.columns, pa.array(texts, pa.binary()).cast(pa.string())], [*batch.schema.names, "decoded"])


def decode_documents(encoded: DataFrame, definition_file: str) -> DataFrame:
    """Add ``decoded``, the tokens of ``ids`` with a blank between them; null ids give no text.

    That is how a tokenizer decodes whose definition names no decoder; others are refused.
    """
    definition = read_text(definition_file)
    if json.loads(definition).get("decoder"):
        raise ValueError("the definition names a decoder of its own")
    return encoded.select("doc_id", "ids").mapInArrow(lambda b: _decode(b, definition), "doc_id BIGINT, ids BINARY, decoded STRING")
