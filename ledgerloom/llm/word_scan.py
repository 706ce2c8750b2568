"""Vectorised word scan of an Arrow text column.

Words are runs of bytes other than space and the control characters 9 to 13.
The scan works on the column's UTF-8 buffer, so no Python object is made per
word; callers get word borders as byte offsets and one 64-bit hash per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit of 64-bit values over all output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """Words of a batch of texts; ``first[d]:first[d + 1]`` are those of text ``d``,
    whose bytes are ``offsets[d]:offsets[d + 1]`` of ``data``."""

    data: np.ndarray
    offsets: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def hashes(self, seed: int = 1) -> np.ndarray:
        """One 64-bit hash per word, of all its bytes and their places; other seeds give independent hashes."""
        if not len(self.start):
            return np.zeros(0, dtype=np.uint64)
        size = self.end - self.start
        border = np.concatenate(([0], np.cumsum(size)))
        inner = np.arange(border[-1]) - np.repeat(border[:-1], size)
        letters = self.data[inner + np.repeat(self.start, size)].astype(np.uint64) + (inner.astype(np.uint64) << np.uint64(8))
        return mix(np.add.reduceat(mix(letters + np.uint64(seed << 48)), border[:-1]) + size.astype(np.uint64))


def scan(texts: pa.Array) -> Words:
    """Finds the words of every text (a null text has none)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if offsets else np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = ~_IS_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    start = np.flatnonzero(first)
    return Words(data, offsets, np.searchsorted(start, offsets), start, np.flatnonzero(last) + 1)


def slices(texts: pa.Array, most_bytes: int = 8 << 20):
    """Cuts a column into runs of rows of about ``most_bytes`` of text each, to bound temporary arrays."""
    size = np.zeros(len(texts), np.int64) if not len(texts) else np.asarray(pc.binary_length(texts).fill_null(0)).astype(np.int64)
    group = np.cumsum(size) // most_bytes
    at = np.concatenate(([0], np.flatnonzero(np.diff(group)) + 1, [len(texts)])) if len(texts) else np.array([0])
    for a, b in zip(at[:-1], at[1:]):
        yield int(a), int(b)
