"""Batch tokenisation with a ``tokenizers`` file, encoding every distinct word once.

Tokenizers that split at white space before merging give a word the same ids
wherever it stands.  So texts are cut before every single space or line feed
between two words, equal chunks are encoded once per worker, and the ids are
gathered for all places.  Longer runs of white space stay inside a chunk.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.word_scan import scan

#: Chunks remembered by a worker; beyond that it keeps those of the current batch.
MOST_CHUNKS = 1_000_000
#: Words whose letters have one lower-case form and no combining marks, after a space.
_PLAIN = re.compile(" [A-Za-zÀ-ÖØ-öø-ÿ]+")
#: Byte-level vocabularies write printable Latin-1 characters as themselves and the other bytes from character 256 on.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _SHOWN)}


class WordCachingTokenizer:
    def __init__(self, path: str, end_id: int, most_chunks: int = MOST_CHUNKS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library, self.end_id, self.most_chunks = Tokenizer.from_file(path), end_id, most_chunks
        self.model, self.known = self.library.model, {}
        self.marks = dict(zip(".,", self._whole([".", ","])))
        sample = " Aé"
        split = self.library.normalizer.normalize_str(sample) if self.library.normalizer else sample
        split = [piece for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(split)]
        #: How the model wants a plain word: with its space, without and in lower case, or None if it must go through the whole library.
        self.form = {sample.encode().decode("latin-1").translate(_BYTES): lambda w: w, "aÃ©": lambda w: w[1:].lower()}.get("|".join(split))

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, np.uint32).tobytes() for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _plain(self, word: str) -> bytes:
        word = self.form(word)
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_BYTES)
        return array("I", [t.id for t in self.model.tokenize(word.replace(" ", "Ġ"))]).tobytes()

    def _learn(self, chunks: list[str]) -> None:
        known, plain, other = self.known, self.form and _PLAIN.fullmatch, []
        for c in chunks:
            head = c[:-1] if c[-1] in self.marks else c
            if not plain or not plain(head):
                other.append(c)
                continue
            if head not in known:
                known[head] = self._plain(head)
            if head is not c:
                known[c] = known[head] + self.marks[c[-1]]
        known.update(zip(other, self._whole(other)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by the end id, and the offsets of the texts in them."""
        words = scan(texts)
        if not len(words.data):
            return np.full(len(texts), self.end_id, np.uint32), np.arange(len(texts) + 1)
        gap = words.data[words.end[:-1]]
        single = np.flatnonzero((words.start[1:] - words.end[:-1] == 1) & ((gap == 32) | (gap == 10)))
        cut = np.zeros(len(words.data), bool)
        cut[words.end[single]] = cut[words.offsets[:-1][np.diff(words.offsets) > 0]] = True
        cuts = np.flatnonzero(cut)
        borders = np.append(cuts, len(words.data)).astype(np.int32)
        coded = pa.Array.from_buffers(pa.string(), len(cuts), [None, pa.py_buffer(borders), pa.py_buffer(words.data)]).dictionary_encode()
        chunks = pa.ListArray.from_arrays(pa.array([0, len(coded.dictionary)], pa.int32()), coded.dictionary)
        chunks = pc.binary_join(chunks, "\0\1\0")[0].as_py().split("\0\1\0")
        if len(chunks) != len(coded.dictionary):  # the texts hold the separator
            chunks = coded.dictionary.to_pylist()
        if len(self.known) + len(chunks) > self.most_chunks:
            self.known = {c: self.known[c] for c in chunks if c in self.known}
        known = self.known
        self._learn([c for c in chunks if c not in known])
        found = [known[c] for c in chunks]
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        at = np.cumsum(size) - size
        index = coded.indices.to_numpy()
        n = size[index]
        ends = np.concatenate(([0], np.cumsum(n)))
        ids = np.frombuffer(b"".join(found), np.uint32)[np.repeat(at[index] - ends[:-1], n) + np.arange(ends[-1])]
        offsets = ends[np.searchsorted(cuts, words.offsets)] + np.arange(len(texts) + 1)
        own = np.ones(len(ids) + len(texts), bool)
        own[offsets[1:] - 1] = False
        out = np.full(len(own), self.end_id, np.uint32)
        out[own] = ids
        return out, offsets


@lru_cache(maxsize=2)
def tokenizer(path: str, end_id: int, most_chunks: int = MOST_CHUNKS) -> WordCachingTokenizer:
    """One per worker process; its chunks stay known between tasks."""
    return WordCachingTokenizer(path, end_id, most_chunks)
