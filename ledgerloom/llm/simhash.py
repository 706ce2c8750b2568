"""SimHash near-duplicate detection over 64-bit fingerprints.

Two fingerprints that differ in at most ``bits`` bits share at least ``8 - bits``
of their eight bytes at the same positions.  The inverted index therefore has one
list per choice of that many positions and their byte values: its members share
the guaranteed number of positional bytes with each other, and no pair outside
a list can qualify.  Counting matches this way, in the key, spares tallying the
pairs of single-byte lists, whose number grows with the square of the corpus.

A list of distinct fingerprints holds at most ``256 ** bits``.  Its members are
verified by bit distance within one task and leave it as links to the first
member of their group, never as all pairs.  Links are then joined into classes.

Null and empty texts have fingerprint zero and link like any other; repeated
rows fall into one class.  Rows with a null ``doc_id`` get the class of their
fingerprint (null if all its rows have none).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import workspace as W
from ledgerloom.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority vote of the bits of all shingle hashes, as a signed 64-bit number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = list(accumulate((len(w) + 1 for w in words), initial=0))
    ends = starts[shingle_words:] or starts[-1:]
    hashed = xxhash.xxh64_intdigest
    votes = np.array([hashed(joined[a : b - 1], SEED) for a, b in zip(starts, ends)], "<u8")
    bits = np.unpackbits(votes.view(np.uint8).reshape(-1, 8), axis=1)
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(votes)).view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` with the fingerprint as a long."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle_words) for t in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array(values, pa.int64())], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(task, "doc_id long, fingerprint long")


def link_members(values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """For distinct 64-bit values, links ``(value, first of its group)`` that connect all values within ``bits`` bits."""
    values = np.sort(values.view(np.uint64))
    differing = np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(values ^ values[0]).reshape(1).view(np.uint8), bitorder="little")).astype(np.uint64)
    flips = np.array([sum(1 << int(b) for b in c) for n in range(1, bits + 1) for c in combinations(differing, n)], np.uint64)
    label = np.arange(len(values))
    links = []
    for flip in flips:
        other = values ^ flip
        at = np.minimum(np.searchsorted(values, other), len(values) - 1)
        near = np.flatnonzero(values[at] == other)
        links.append((near, at[near]))
    a, b = (np.concatenate(x) for x in zip(*links)) if links else (label[:0], label[:0])
    while len(a):
        low = np.minimum(label[a], label[b])
        if (low == label[a]).all() and (low == label[b]).all():
            break
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, a, low)
        label = label[label]
    linked = np.flatnonzero(label != np.arange(len(values)))
    return values[linked].view(np.int64), values[label[linked]].view(np.int64)


def links(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` between distinct ``fingerprint`` values that connect every pair within ``bits`` bits."""
    masks = []
    for out in combinations(range(8), bits):
        mask = sum(0xFF << 8 * p for p in range(8) if p not in out)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # each row becomes 28: few, small rows still ask for all cores
    posted = (prints.repartition(tasks, F.xxhash64("fingerprint")).select("fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in masks])).alias("bytes", "shared"))
              .groupBy("bytes", "shared").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [link_members(np.asarray(m.values), bits) for m in batch["members"]]
            if found:
                yield pa.record_batch([np.concatenate(x) for x in zip(*found)], names=["a", "b"])

    return posted.select("members").mapInArrow(task, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: the smallest ``doc_id`` reachable over links of at most ``bits`` bits."""
    prints = W.cut_lineage(fingerprints(docs, shingle_words))
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    classes = connected_components(links(nodes, bits).distinct())
    lowest = nodes.join(classes, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    named = lowest.join(lowest.groupBy("component").agg(F.min("first").alias("component_id")), "component")
    return prints.join(named.select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of every class: the one with the smallest ``doc_id``, a null one only if there is no other.

    Rows are told apart by a key of their own, written out with them so that it
    stays the same; ``doc_id`` may be null or repeated."""
    keyed = W.publish(docs.withColumn("_row", F.monotonically_increasing_id()), W.new_run_folder(docs.sparkSession, "near-duplicates"))
    classes = near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text"), shingle_words, bits).select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row")).alias("first")
    kept = keyed.select("_row", "doc_id").join(classes, "_row").groupBy("component_id").agg(first).select("first._row")
    return keyed.join(kept, "_row", "left_semi").drop("_row")
