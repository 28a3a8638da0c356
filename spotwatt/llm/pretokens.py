"""Splitting text into the pieces that byte-level BPE merges within.

The split is that of the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
A regular expression engine spends most of an encoder's time here, so the same
boundaries are found for a whole batch at once from the class of each character.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

from spotwatt.llm.storage import text_bytes

OTHER, LETTER, NUMBER, SPACE = range(4)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every code point."""
    points = [i for i in range(0x110000) if not 0xD800 <= i < 0xE000]
    chars, number = "".join(map(chr, points)), np.array(points)
    table = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, chars):
            table[number[found.start(): found.end()]] = kind
    return table


def _classes(data: np.ndarray) -> np.ndarray:
    """The class of the character each byte belongs to; ``data`` ends with three spare bytes."""
    table = character_classes()
    out = table[data]
    lead = np.flatnonzero(data >= 0xC0)
    if lead.size:
        b = [data[lead + i].astype(np.uint32) for i in range(4 if (data >= 0xF0).any() else 3)]
        low = [x & 0x3F for x in b]
        point = ((b[0] & 0x1F) << 6) | low[1]
        three = b[0] >= 0xE0
        point = np.where(three, ((b[0] & 0x0F) << 12) | (low[1] << 6) | low[2], point)
        if len(b) == 4:
            four = b[0] >= 0xF0
            point = np.where(four, ((b[0] & 0x07) << 18) | (low[1] << 12) | (low[2] << 6) | low[3], point)
        kind = table[point]
        out[lead] = out[lead + 1] = kind
        out[lead[three] + 2] = kind[three]
        if len(b) == 4:
            out[lead[four] + 3] = kind[four]
    return out


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte offsets at which pieces start, in texts that lie one after another."""
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    data = np.concatenate([data, np.zeros(3, np.uint8)])
    kind = _classes(data)
    first = np.zeros(n + 4, bool)  # of a text
    first[offsets] = True
    start = first.copy()
    start[1:n] |= kind[1:n] != kind[: n - 1]
    start[n:] = False
    # White space before a word: a blank joins the word, any other last character stands alone.
    after = np.flatnonzero(start[:n] & ~first[:n] & (kind[:n] != SPACE))
    after = after[kind[after - 1] == SPACE]
    blank = data[after - 1] == 0x20
    start[after[blank]] = False
    start[after[blank] - 1] = True
    last = after[~blank] - 1
    for _ in range(2):
        last = np.where((data[last] & 0xC0) == 0x80, last - 1, last)
    start[last] = True
    # Contractions: a lone apostrophe takes the letters after it.
    quote = np.flatnonzero((data[: n - 1] == 0x27) & start[: n - 1]) if n > 1 else np.zeros(0, np.int64)
    quote = quote[(kind[quote + 1] == LETTER) & ~first[quote + 1]]
    one = quote[np.isin(data[quote + 1], np.frombuffer(b"stmd", np.uint8))]
    pair = data[quote + 1].astype(np.uint16) << 8 | data[quote + 2]
    two = quote[np.isin(pair, [int.from_bytes(x, "big") for x in (b"re", b"ve", b"ll")]) & ~first[quote + 2]]
    for at, length in ((one, 2), (two, 3)):
        start[at + 1] = False
        start[at + length] = True
    return np.flatnonzero(start[:n])


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all texts as one binary array, and the index of each text's first piece (and the total)."""
    data, offsets = text_bytes(texts)
    starts = piece_starts(data, offsets)
    ends = np.append(starts, len(data)).astype(np.int32)
    pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    return pieces, np.searchsorted(starts, offsets)
