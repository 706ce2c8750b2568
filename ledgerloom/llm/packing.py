"""Packs documents into training windows of several context sizes.

Every document is tokenised and routed to the smallest context size (tier) that
holds it; of a longer one, full windows of the longest tier are cut first.
Tiers are packed from the longest down: a window opens with the longest open
document, its gap takes the longest shorter documents that fit, and what is
still free takes the head of one more.  So every window is full.  The last
documents of a task, too few for a window of their tier, go into windows of
falling powers of two, which need no padding either.

Windows of one size are grouped into steps of equal numbers of tokens.

Each task packs the rows it reads, in bounded buffers, and nothing is shuffled.
A null text is an empty document, which still has its end token; repeated rows
are packed as documents of their own.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerloom.llm.tokens import tokenizer
from ledgerloom.llm.word_scan import slices

TIERS = (512, 1024, 2048, 4096)
STEP_TOKENS = 16 * 4096
BUFFER_TOKENS = 1_000_000
#: Text encoded at a time: the encoder's temporary arrays take some 25 times as much.
ENCODED_BYTES = 2 << 20
KNOWN_WORDS = 350_000
SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long, window int, step long"
ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary()),
                   ("sequence_id", pa.int64()), ("offset", pa.int64()), ("window", pa.int32()), ("step", pa.int64())])


class Packer:
    """Open pieces ``(length, number, start, doc_id, ids)``, shortest first; ``ids`` are those of the whole document."""

    def __init__(self, task: int, tiers: tuple[int, ...]):
        self.tiers, self.open, self.tokens, self.added = tiers, [], 0, 0
        self.next_id = task << 32
        self.steps: dict[int, int] = defaultdict(int)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.added += 1
        self.open.append((len(ids), self.added, 0, doc_id, ids))
        self.tokens += len(ids)

    def _take(self, i: int, most: int) -> tuple:
        """Removes an open piece, or its first ``most`` tokens."""
        n, number, start, doc_id, ids = self.open.pop(i)
        if n > most:
            insort(self.open, (n - most, number, start + most, doc_id, ids), key=lambda p: p[:2])
        self.tokens -= min(n, most)
        return min(n, most), start, doc_id, ids

    def windows(self, last: bool) -> Iterator[tuple]:
        """Rows of all windows that can be filled; with ``last``, of all that is open."""
        self.open.sort(key=lambda p: p[:2])
        while self.open:
            size = next((t for t in self.tiers if t >= self.open[-1][0]), self.tiers[-1])
            if self.tokens < size:
                if not last:
                    return
                size = 1 << (self.tokens.bit_length() - 1)
            parts = [self._take(-1, size)]
            gap = size - parts[0][0]
            while gap:
                fits = bisect_right(self.open, gap, key=lambda p: p[0])
                parts.append(self._take(max(fits - 1, 0), gap))
                gap -= parts[-1][0]
            yield from self._rows(size, parts)

    def _rows(self, size: int, parts: list[tuple]) -> Iterator[tuple]:
        per_step = max(STEP_TOKENS // size, 1)
        step = (self.next_id >> 32 << 32) + (size.bit_length() << 26) + self.steps[size] // per_step
        offset = 0
        for n, start, doc_id, ids in parts:
            yield doc_id, start, n, len(ids), ids[start : start + n].tobytes(), self.next_id, offset, size, step
            offset += n
        self.steps[size] += 1
        self.next_id += 1


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 2, tiers: tuple[int, ...] = TIERS,
         known_words: int = KNOWN_WORDS, encoded_bytes: int = ENCODED_BYTES) -> DataFrame:
    """One row per piece of a document: ``ids`` (little-endian unsigned 32-bit) from ``start`` on
    stand at ``offset`` of sequence ``sequence_id``, which has ``window`` tokens and belongs to ``step``."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = tokenizer(tokenizer_path, end_id, known_words), Packer(TaskContext.get().partitionId(), tiers)

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            rows = list(packer.windows(last))
            if rows:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), ARROW)], schema=ARROW)

        for batch in batches:
            for a, b in slices(batch["text"], encoded_bytes):
                ids, offsets = encoder.encode(batch["text"].slice(a, b - a))
                for i, doc_id in enumerate(batch["doc_id"].slice(a, b - a).to_pylist()):
                    packer.add(doc_id, ids[offsets[i] : offsets[i + 1]])
                if packer.tokens >= BUFFER_TOKENS:
                    yield from packed(False)
        yield from packed(True)
        pa.default_memory_pool().release_unused()  # the worker process lives on

    return docs.select("doc_id", "text").mapInArrow(task, SCHEMA)
