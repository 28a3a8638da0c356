"""Words of many texts at once: where they stand, and a 64-bit hash of each.

Words are runs of letters, digits and other characters beyond ASCII; ASCII and
general punctuation, symbols of Latin-1 and white space stand between them.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from spotwatt.llm.storage import text_bytes

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2 ** 64
_INVERSE = pow(_BASE, -1, 1 << 64)
# Bytes hashed at once.
STRETCH = 1 << 20


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, base, np.uint64)]), dtype=np.uint64)


@lru_cache(maxsize=1)
def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    folded = np.arange(256, dtype=np.uint8)
    folded[0x41:0x5B] += 0x20
    inside = np.zeros(256, bool)
    inside[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
    return folded, inside


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """Words of an array of texts (nulls have none), in order.

    ``hashes``: of the words in lower case (A-Z and À-Þ folded); ``first``: index of
    each text's first word, and the total; ``starts``, ``ends``: byte offsets in ``data``.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = text_bytes(texts)
        n = len(data)
        table, word = _byte_tables()
        inside, folded = word[data], table[data]
        lead = np.flatnonzero(data[:-1] >= 0xC2) if n else np.zeros(0, np.int64)
        kind, following = data[lead], data[lead + 1] if lead.size else data[lead]
        capital = (kind == 0xC3) & (following >= 0x80) & (following <= 0x9E) & (following != 0x97)
        folded[lead[capital] + 1] += 0x20
        wide = lead[(kind == 0xE2) & (following <= 0x81)]
        for between in (lead[kind == 0xC2], lead[kind == 0xC2] + 1, wide, wide + 1, wide + 2):
            inside[between] = False
        edge = np.zeros(n + 1, bool)  # where a word may not continue
        edge[offsets] = True
        before = np.concatenate([[False], inside]) & ~edge
        after = np.concatenate([inside, [False]])
        self.data, self.starts = data, np.flatnonzero(after & ~before)
        self.ends = np.flatnonzero(np.concatenate([[False], inside]) & (~after | edge))
        self.first = np.searchsorted(self.starts, offsets)
        self.hashes = mixed(self._folded_hashes(folded))

    def _folded_hashes(self, folded: np.ndarray) -> np.ndarray:
        """Polynomial hashes of the words, from running totals over stretches of text."""
        out = np.empty(len(self.starts), np.uint64)
        first = 0
        while first < len(out):
            begin = self.starts[first]
            last = int(np.searchsorted(self.starts, begin + STRETCH))
            end = self.ends[last - 1]
            values = folded[begin:end].astype(np.uint64) + np.uint64(1)
            size = 1 << int(len(values) - 1).bit_length()
            total = np.zeros(len(values) + 1, np.uint64)
            np.cumsum(values * _powers(_BASE, size)[: len(values)], out=total[1:])
            at = self.starts[first:last] - begin
            out[first:last] = (total[self.ends[first:last] - begin] - total[at]) * _powers(_INVERSE, size)[at]
            first = last
        return out

    def windows(self, hashes: np.ndarray, length: int, first: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of ``length`` consecutive words within a text, their first words, and their texts.

        ``first`` is given where ``hashes`` are not one for each word: the index of each text's first, and the total.
        """
        first = self.first if first is None else first
        sizes = np.maximum(np.diff(first) - length + 1, 0)
        text = np.repeat(np.arange(len(sizes)), sizes)
        at = np.arange(len(text)) + np.repeat(first[:-1] - (np.cumsum(sizes) - sizes), sizes)
        out = np.zeros(len(at), np.uint64)
        for i in range(length):
            out = out * np.uint64(_BASE) + hashes[at + i]
        return mixed(out + np.uint64(length)), at, text
