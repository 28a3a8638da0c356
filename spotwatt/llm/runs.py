"""Stretches of text between other characters, found for a whole batch at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def runs(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The longest stretches of ``inside`` bytes within each text, in order.

    ``data`` holds the bytes of all texts and ``offsets`` where each begins, and the
    total.  Returns the stretches as a binary array, and the index of each text's
    first one (and the total).
    """
    before = np.concatenate([[False], inside[:-1]]) if len(inside) else inside
    starts = inside & ~before
    edges = offsets[offsets < len(data)]
    starts[edges] = inside[edges]
    at = np.flatnonzero(starts)
    kept = data[inside]
    begins = (np.cumsum(inside) - inside)[at]
    ends = np.append(begins, len(kept)).astype(np.int32)
    found = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(kept)])
    return found, np.searchsorted(at, offsets)
