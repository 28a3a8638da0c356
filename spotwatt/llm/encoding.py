"""Encoding whole texts to token ids, meeting every distinct piece only once per worker."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from spotwatt.llm.pretokens import split_pieces
from spotwatt.llm.storage import ragged

# Pieces a worker remembers; beyond that it starts afresh.
REMEMBERED_PIECES = 690_000

_LOADED: dict[tuple[int, bool], "TextEncoder"] = {}


class TextEncoder:
    """Encodes texts as ``tokenizer.encode(text, add_special_tokens=False)`` does.

    Byte-level BPE never merges across pieces, so a text's ids are those of its
    pieces.  Texts that spell out a special token are left to the tokenizer, or
    with ``ordinary`` encoded like any other text.
    """

    def __init__(self, definition: str, ordinary: bool = False):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = ordinary
        self.special = [] if ordinary else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, bytes] = {}

    def _piece_ids(self, pieces: list[bytes]) -> list[bytes]:
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        new = [p for p in pieces if p not in self.known]
        found = self.tokenizer.encode_batch_fast([p.decode() for p in new], add_special_tokens=False)
        self.known.update((p, np.array(e.ids, np.uint32).tobytes()) for p, e in zip(new, found))
        return [self.known[p] for p in pieces]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and where each text's ids start (and the total); nulls are empty."""
        texts = pc.fill_null(texts, "")
        spelled = np.zeros(len(texts), bool)
        for token in self.special:
            spelled |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        pieces, first = split_pieces(texts)
        coded = pieces.dictionary_encode()
        ids, lengths = joined(self._piece_ids(coded.dictionary.to_pylist()))
        which = coded.indices.to_numpy()
        starts = (np.cumsum(lengths) - lengths)[which]
        ids = ids[ragged(starts, lengths[which])]
        offsets = np.append(0, np.cumsum(lengths[which]))[first]
        if spelled.any():
            each = [ids[a:b] for a, b in zip(offsets, offsets[1:])]
            for i in np.flatnonzero(spelled):
                each[i] = np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint32)
            ids, offsets = np.concatenate(each), np.append(0, np.cumsum([len(x) for x in each]))
        return ids, offsets


def joined(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Little-endian ids of all parts one after another, and the number in each part."""
    lengths = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
    return np.frombuffer(b"".join(parts), np.uint32), lengths


def text_encoder(definition: str, ordinary: bool = False) -> TextEncoder:
    """The worker's encoder for a tokenizer definition, kept between tasks."""
    key = hash(definition), ordinary
    if key not in _LOADED:
        _LOADED[key] = TextEncoder(definition, ordinary)
    return _LOADED[key]


def read_text(path: str) -> str:
    """A tokenizer file of the machine that plans the job; its content travels to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()
