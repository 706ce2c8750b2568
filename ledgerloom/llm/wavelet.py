"""A wavelet matrix over token ids: one file that answers access, count and locate.

The ids stand as one bit-plane per bit, highest bit first; after each plane the
ids are reordered, those with bit 0 first.  A plane is kept in blocks of
``BLOCK`` bits, each compressed on its own, with the number of ones before every
block, so a query opens only the blocks it touches.
"""

from __future__ import annotations

import struct
from functools import lru_cache

import numpy as np
import zstandard

BLOCK = 1 << 17
_HEAD = struct.Struct("<4sQB")
_MAGIC = b"WVM1"


def build(ids: np.ndarray) -> bytes:
    """The file for a sequence of unsigned 32-bit ids."""
    planes = max(int(ids.max()).bit_length(), 1) if len(ids) else 1
    squeeze = zstandard.ZstdCompressor(level=1).compress
    out, left = [_HEAD.pack(_MAGIC, len(ids), planes)], ids.astype(np.uint16 if planes <= 16 else np.uint32)
    for plane in reversed(range(planes)):
        bit = (left >> plane & 1).astype(bool)
        packed = np.packbits(bit, bitorder="little")
        blocks = [squeeze(packed[i : i + BLOCK // 8].tobytes()) for i in range(0, len(packed), BLOCK // 8)]
        ones = np.add.reduceat(bit, np.arange(0, len(bit), BLOCK), dtype=np.uint64) if len(bit) else np.zeros(0, np.uint64)
        ends = np.cumsum([len(b) for b in blocks], dtype=np.uint64) if blocks else np.zeros(0, np.uint64)
        out += [np.cumsum(ones, dtype=np.uint64).tobytes(), ends.tobytes(), *blocks]
        left = np.concatenate((np.compress(~bit, left), np.compress(bit, left)))
    return b"".join(out)


class WaveletMatrix:
    """Reads what :func:`build` wrote."""

    def __init__(self, data: bytes):
        magic, self.length, planes = _HEAD.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("not a wavelet matrix")
        self._data, at, blocks = memoryview(data), _HEAD.size, -(-self.length // BLOCK)
        self._planes = []
        for _ in range(planes):
            ones, ends = np.frombuffer(data, np.uint64, 2 * blocks, at).astype(np.int64).reshape(2, blocks)
            at += 16 * blocks
            self._planes.append((np.concatenate(([0], ones)), at + np.concatenate(([0], ends))))
            at = int(self._planes[-1][1][-1])
        self._block = lru_cache(maxsize=256)(self._open)

    def _open(self, plane: int, block: int) -> np.ndarray:
        ends = self._planes[plane][1]
        raw = zstandard.ZstdDecompressor().decompress(self._data[ends[block] : ends[block + 1]], max_output_size=BLOCK // 8)
        return np.unpackbits(np.frombuffer(raw, np.uint8), bitorder="little", count=min(BLOCK, self.length - block * BLOCK)).astype(bool)

    def _plane(self, plane: int) -> np.ndarray:
        blocks = [self._open(plane, b) for b in range(len(self._planes[plane][1]) - 1)]
        return np.concatenate(blocks) if blocks else np.zeros(0, bool)

    def _rank(self, plane: int, at: int) -> int:
        """Ones before a position."""
        block, inside = divmod(at, BLOCK)
        return int(self._planes[plane][0][block]) + (int(np.count_nonzero(self._block(plane, block)[:inside])) if inside else 0)

    def _zeros(self, plane: int) -> int:
        return self.length - int(self._planes[plane][0][-1])

    def __getitem__(self, at: int) -> int:
        """The id at a position."""
        if not 0 <= at < self.length:
            raise IndexError(at)
        value = 0
        for plane in range(len(self._planes)):
            bit = bool(self._block(plane, at // BLOCK)[at % BLOCK])
            ones = self._rank(plane, at)
            value, at = value << 1 | bit, self._zeros(plane) + ones if bit else at - ones
        return value

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the token's places in ``start:end`` stand below the last plane."""
        if token >> len(self._planes):
            return 0, 0
        for plane in range(len(self._planes)):
            a, b = self._rank(plane, start), self._rank(plane, end)
            if token >> (len(self._planes) - 1 - plane) & 1:
                start, end = self._zeros(plane) + a, self._zeros(plane) + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often a token stands in ``start:end``."""
        start, end = self._range(token, start, self.length if end is None else end)
        return end - start

    def locate(self, token: int) -> np.ndarray:
        """All positions of a token, ascending."""
        at = np.arange(*self._range(token, 0, self.length))
        for plane in reversed(range(len(self._planes))):
            if not len(at):
                break
            bit = self._plane(plane)
            one = token >> (len(self._planes) - 1 - plane) & 1
            at = np.flatnonzero(bit)[at - self._zeros(plane)] if one else np.flatnonzero(~bit)[at]
        return at

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        out = np.zeros(self.length, np.uint16 if len(self._planes) <= 16 else np.uint32)
        for plane in reversed(range(len(self._planes))):
            bit, below = self._plane(plane), out
            zeros = self._zeros(plane)
            out = np.empty_like(below)
            out[np.flatnonzero(~bit)] = below[:zeros]
            out[np.flatnonzero(bit)] = below[zeros:] | out.dtype.type(1 << (len(self._planes) - 1 - plane))
        return out.astype(np.uint32)
