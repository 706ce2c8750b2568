"""Removes passages of ``WINDOW`` words or more that an earlier document also holds.

Windows of 50 consecutive words are compared across the corpus without sending
each one.  Consecutive windows that share a minimiser (the smallest hash of the
six-word runs inside them) form one packed run, a super-k-mer, which goes to the
minimiser's bucket.  Equal windows have equal minimisers, so they meet there:

* a run that an earlier document has in full is repeated as a whole;
* only where a bucket holds different runs from several documents are the runs'
  first copies unpacked, and their windows sorted and counted one by one.

Runs and windows are compared by 128-bit digests, made of two independent hashes of every word.  All grouping
is by aggregation, so a passage that a third of the corpus shares is combined
before it is sent and never gathered in one place.

Null and empty texts have no words.  Rows with one ``doc_id`` count as one document,
also when their texts differ: each text loses what documents with smaller ids hold.  Rows with
a null ``doc_id`` lose nothing and cause no removal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import workspace as W
from ledgerloom.llm.word_scan import Words, mix, scan, slices

WINDOW = 50
ANCHOR = 6
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def _digests(words: Words, start: np.ndarray, size: np.ndarray) -> list[np.ndarray]:
    """Two 64-bit digests of each run of ``size`` words from ``start``, the same wherever the run stands."""
    out = []
    for seed, base in enumerate(_BASES, 1):
        h = words.hashes(seed)
        inverse = pow(base, -1, 1 << 64)
        up, down = (np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(len(h), x, np.uint64)))) for x in (base, inverse))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(h ^ np.uint64(base)) * up[:-1])))
        out.append(mix((sums[start + size] - sums[start]) * down[start] + size.astype(np.uint64)).view(np.int64))
    return out


def _windows(words: Words) -> np.ndarray:
    """Indexes of words at which a window of one document starts."""
    at = np.arange(max(len(words.start) - WINDOW + 1, 0))
    doc = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    return at[doc[at] == doc[at + WINDOW - 1]]


def packed_runs(words: Words) -> tuple[np.ndarray, ...]:
    """``(bucket, a, b, doc, start, windows)`` of every super-k-mer; ``start`` counts words from the document's first."""
    h, at = words.hashes(), _windows(words)
    if not len(at):
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    anchor = h[: len(h) - ANCHOR + 1]
    for k in range(1, ANCHOR):
        anchor = anchor * np.uint64(_BASES[0]) + h[k : len(h) - ANCHOR + 1 + k]
    least, span, width = mix(anchor), 1, WINDOW - ANCHOR + 1
    while span < width:
        step = min(span, width - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    doc = np.searchsorted(words.first, at, side="right") - 1
    least = least[at]
    first = np.flatnonzero(np.concatenate(([True], (least[1:] != least[:-1]) | (doc[1:] != doc[:-1]))))
    windows = np.diff(np.concatenate((first, [len(at)])))
    a, b = _digests(words, at[first], windows + WINDOW - 1)
    return least[first].view(np.int64), a, b, doc[first], at[first] - words.first[doc[first]], windows


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, j in slices(batch["text"]):
            bucket, a, b, doc, start, windows = packed_runs(scan(batch["text"].slice(i, j - i)))
            yield pa.record_batch([pa.array(bucket), pa.array(a), pa.array(b), *(batch[k].take(pa.array(doc + i)) for k in ("doc_id", "part")),
                                   pa.array(start, pa.int32()), pa.array(windows, pa.int32())], names=["bucket", "a", "b", "doc_id", "part", "start", "windows"])


def _spans(value: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    """Starts and sizes of the spans listed for one document."""
    inner = value.values
    return inner.field("start").to_numpy(zero_copy_only=False).astype(np.int64), inner.field("windows").to_numpy(zero_copy_only=False).astype(np.int64)


def _expand(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All places covered by spans."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - size), size)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.filter(batch["spans"].is_valid())
        for i, j in slices(batch["text"]):
            words = scan(batch["text"].slice(i, j - i))
            places = [_expand(*_spans(s)) for s in batch["spans"].slice(i, j - i)]
            doc = np.repeat(np.arange(i, j), [len(p) for p in places])
            at = np.concatenate(places)
            a, b = _digests(words, at + words.first[doc - i], np.full(len(at), WINDOW))
            yield pa.record_batch([pa.array(a), pa.array(b), *(batch[k].take(pa.array(doc)) for k in ("doc_id", "part")), pa.array(at, pa.int32())],
                                  names=["a", "b", "doc_id", "part", "start"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, total, removed = [], [], []
        for text, spans in zip(batch["text"], batch["spans"]):
            words = (text.as_py() or "").encode().split()
            total.append(len(words))
            if spans.is_valid:
                start, size = _spans(spans)
                gone = np.zeros(len(words) + 1, np.int64)
                np.add.at(gone, start, 1)
                np.add.at(gone, start + size + WINDOW - 1, -1)
                words = [w for w, g in zip(words, np.cumsum(gone)) if not g]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.record_batch([batch["doc_id"], pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                              names=["doc_id", "kept", "n_words", "n_removed"])


def _with_parts(docs: DataFrame) -> DataFrame:
    """Adds ``part``, which tells different texts with one ``doc_id`` apart; 0 where there is one text only."""
    texts = docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("h")).groupBy("_id").agg(F.min("h").alias("a"), F.max("h").alias("b"))
    several = W.publish(texts.where("a <> b").select("_id"), W.new_run_folder(docs.sparkSession, "repeated-ids"))
    return (docs.join(several, F.col("doc_id") == F.col("_id"), "left")
            .select("doc_id", F.when(F.col("_id").isNull(), F.lit(0)).otherwise(F.xxhash64("text")).cast("long").alias("part"), "text"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, part, start, windows)``: the runs of windows that a smaller ``doc_id`` also has."""
    runs = docs.mapInArrow(_runs, "bucket long, a long, b long, doc_id long, part long, start int, windows int").where("doc_id IS NOT NULL")
    shared = runs.groupBy("bucket").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("bucket")
    runs = W.cut_lineage(runs.join(shared, "bucket"))
    first = runs.groupBy("bucket", "a", "b").agg(F.min("doc_id").alias("first"))
    mixed = runs.groupBy("bucket").agg(F.min("a").alias("a0"), F.max("a").alias("a1")).where("a0 < a1").select("bucket")
    known = runs.join(first, ["bucket", "a", "b"])
    whole = known.where("doc_id > first").select("doc_id", "part", "start", "windows")
    unsure = known.where("doc_id = first").join(mixed, "bucket", "left_semi")
    windows = _with_spans(docs, unsure).mapInArrow(_unpack, "a long, b long, doc_id long, part long, start int")
    earliest = windows.groupBy("a", "b").agg(F.min("doc_id").alias("first"))
    single = windows.join(earliest, ["a", "b"]).where("doc_id > first").select("doc_id", "part", "start", F.lit(1).alias("windows"))
    return whole.unionByName(single)


def _with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    listed = (spans.groupBy(F.col("doc_id").alias("_id"), F.col("part").alias("_part"))
              .agg(F.collect_list(F.struct("start", "windows")).alias("spans")))
    return docs.join(listed, (F.col("doc_id") == F.col("_id")) & (F.col("part") == F.col("_part")), "left").select("doc_id", "part", "text", "spans")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, kept, n_words, n_removed)``; ``kept`` joins the words left by single spaces."""
    docs = _with_parts(docs.select(F.col("doc_id").cast("long"), "text"))
    return _with_spans(docs, repeated_spans(docs)).mapInArrow(_cut, "doc_id long, kept string, n_words long, n_removed long")
