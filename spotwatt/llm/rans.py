"""Static range asymmetric numeral system for token ids.

A section's ids share one frequency table.  They are cut into blocks that decode
independently; in a block, ids go round ``LANES`` interleaved coders that write
to one stream of 32-bit words.  Each block notes the coders' states every
``STRIDE`` steps, so decoding can also start inside it, and a checksum of its
ids.  All blocks of a section are coded side by side.

Block layout, little-endian: ids u32, CRC-32 of the ids as u32, checkpoints u32,
then per checkpoint its word offset u32, then the states i64, then the words u32.
"""

from __future__ import annotations

import zlib

import numpy as np

SCALE = 20  # frequencies add up to 2 ** SCALE
LANES = 32
STRIDE = 512
BLOCK = LANES * STRIDE * 4
# Coder states stay in [LOW, 2 ** 52), where double precision divides exactly.
LOW = 1 << SCALE
_MASK, _WORD_MASK = (1 << SCALE) - 1, (1 << 32) - 1


class CorruptBlock(ValueError):
    """A block's ids don't match its checksum."""


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their frequencies, scaled to 2 ** SCALE and never zero."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    if len(symbols) > 1 << (SCALE - 1):
        raise ValueError(f"more than {1 << (SCALE - 1)} distinct ids in a section")
    counts = counts[symbols]
    scaled = np.maximum(1, counts * (1 << SCALE) // counts.sum())
    order = np.argsort(-scaled, kind="stable")
    spare = (1 << SCALE) - int(scaled.sum())
    if spare > 0:
        scaled[order[0]] += spare
    for i in order:
        if spare >= 0:
            break
        taken = min(-spare, int(scaled[i]) - 1)
        scaled[i] -= taken
        spare += taken
    return symbols.astype(np.uint32), scaled.astype(np.uint32)


def pack_table(symbols: np.ndarray, frequencies: np.ndarray) -> bytes:
    gaps = np.diff(symbols, prepend=np.uint32(0)).astype(np.uint32)
    return zlib.compress(gaps.tobytes() + frequencies.tobytes(), 1)


def unpack_table(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    gaps, frequencies = np.frombuffer(zlib.decompress(packed), np.uint32).reshape(2, -1)
    return np.cumsum(gaps).astype(np.uint32), frequencies


def _encode_group(ids: np.ndarray, table: tuple[np.ndarray, np.ndarray], ranks: np.ndarray) -> list[bytes]:
    """Encode blocks of equal length, given as the rows of ``ids``."""
    blocks, length = ids.shape
    steps = -(-length // LANES)
    padded = np.full((blocks, steps * LANES), table[0][0], np.uint32)
    padded[:, :length] = ids
    ranked = ranks[padded].reshape(blocks, steps, LANES).transpose(1, 0, 2).reshape(steps, -1)
    frequency = table[1].astype(np.int64)
    below = np.cumsum(frequency) - frequency
    state = np.full(blocks * LANES, LOW, np.int64)
    words = np.empty(ranked.shape, np.uint32)
    wrote = np.empty(ranked.shape, bool)
    marks = {}
    for step in range(steps - 1, -1, -1):
        f = frequency.take(ranked[step], mode="clip")
        full = np.greater_equal(state, f << 32, out=wrote[step])
        words[step] = state
        state = state >> (full * 32)
        quotient = (state / f).astype(np.int64)
        state += quotient * (LOW - f)
        state += below.take(ranked[step], mode="clip")
        if step % STRIDE == 0:
            marks[step] = state.reshape(blocks, LANES)
    out = []
    for block in range(blocks):
        lanes = slice(block * LANES, (block + 1) * LANES)
        used = wrote[:, lanes]
        offsets = np.append(0, np.cumsum(used.sum(1)))[sorted(marks)].astype(np.uint32)
        head = np.array([length, zlib.crc32(ids[block].tobytes()), len(marks)], np.uint32)
        states = np.concatenate([marks[k][block] for k in sorted(marks)])
        out.append(b"".join(x.tobytes() for x in (head, offsets, states, words[:, lanes][used])))
    return out


def encode(ids: np.ndarray) -> tuple[bytes, list[bytes]]:
    """A section's packed frequency table and its blocks."""
    ids = np.ascontiguousarray(ids, np.uint32)
    if not len(ids):
        return b"", []
    table = frequency_table(ids)
    ranks = np.zeros(int(table[0][-1]) + 1, np.intp)
    ranks[table[0]] = np.arange(len(table[0]))
    whole = len(ids) // BLOCK
    blocks = _encode_group(ids[: whole * BLOCK].reshape(whole, BLOCK), table, ranks) if whole else []
    if len(ids) % BLOCK:
        blocks += _encode_group(ids[whole * BLOCK:].reshape(1, -1), table, ranks)
    return pack_table(*table), blocks


def _decode_runs(state: np.ndarray, at: np.ndarray, words: np.ndarray, steps: int, tables: tuple) -> np.ndarray:
    """Decode ``steps`` steps from several checkpoints at once: ids by (checkpoint, step and lane)."""
    slot_rank, frequency, below, symbols = tables
    ranks = np.empty((steps, len(at), LANES), np.intp)
    words = np.append(words, np.int64(0))
    for step in range(steps):
        slot = state & _MASK
        rank = slot_rank.take(slot, out=ranks[step], mode="clip")
        state >>= SCALE
        state *= frequency.take(rank, mode="clip")
        slot -= below.take(rank, mode="clip")
        state += slot
        short = np.flatnonzero(state < LOW)
        # Words follow each other by lane, so a coder's word is its place among those that need one.
        count = np.bincount(short // LANES, minlength=len(at))
        place = np.arange(len(short)) + np.repeat(at - np.cumsum(count) + count, count)
        flat = state.reshape(-1)
        flat[short] = flat[short] << 32 | words[place]
        at = at + count
    out = symbols[ranks]
    return out.transpose(1, 0, 2).reshape(len(at), -1)


def decode(table: bytes, blocks: list[bytes]) -> np.ndarray:
    """The ids of some blocks of a section; raises ``CorruptBlock`` on damage."""
    if not blocks:
        return np.zeros(0, np.uint32)
    symbols, frequency = unpack_table(table)
    frequency = frequency.astype(np.int64)
    tables = (np.repeat(np.arange(len(symbols)), frequency), frequency,
              np.cumsum(frequency) - frequency, symbols)
    states, starts, steps, words, heads, base = [], [], [], [], [], 0
    for block in blocks:
        length, crc, marks = (int(x) for x in np.frombuffer(block, np.uint32, 3))
        offsets = np.frombuffer(block, np.uint32, marks, 12).astype(np.int64)
        body = 12 + 4 * marks
        states.append(np.frombuffer(block[body: body + 8 * LANES * marks], np.int64).reshape(marks, LANES))
        stream = np.frombuffer(block[body + 8 * LANES * marks:], np.uint32).astype(np.int64)
        starts.append(offsets + base)
        total = -(-length // LANES)
        steps.append(np.minimum(STRIDE, total - STRIDE * np.arange(marks)))
        words.append(stream)
        heads.append((length, crc, marks))
        base += len(stream)
    state, start, step, word = np.concatenate(states), np.concatenate(starts), np.concatenate(steps), np.concatenate(words)
    runs: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(step)
    for length in np.unique(step):
        which = np.flatnonzero(step == length)
        for i, run in zip(which, _decode_runs(state[which], start[which], word, int(length), tables)):
            runs[i] = run
    out, first = [], 0
    for length, crc, marks in heads:
        ids = np.concatenate(runs[first: first + marks])[:length]
        if zlib.crc32(ids.tobytes()) != crc:
            raise CorruptBlock("a block of token ids is damaged")
        out.append(ids)
        first += marks
    return np.concatenate(out)
