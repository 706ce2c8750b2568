"""Writes tokenised documents as wavelet-matrix shards in ``doc_id`` order, and reads them.

A shard is one binary value: the length of its directory, the directory (an
Arrow stream with ``doc_id`` and number of ids of each document), and the wavelet
matrix of all its ids.  Shards are stored as rows of a Parquet table, so any
store that Spark writes to will do.  Documents are dealt to tasks by ranges of
``doc_id``; a shard closes after the document that fills it and names its range
and the ids before it there.  Readers only add up whole ranges, one row per task.

A null text is an empty document, which still has its end token.  Rows with a
null ``doc_id`` come first; repeated rows are documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm import wavelet
from ledgerloom.llm.tokens import tokenizer
from ledgerloom.llm.word_scan import slices

SHARD_IDS = 1 << 20


def to_shard(doc_ids: list[int | None], ids: list[np.ndarray]) -> bytes:
    sink = pa.BufferOutputStream()
    batch = pa.record_batch({"doc_id": pa.array(doc_ids, pa.int64()), "n": pa.array([len(x) for x in ids], pa.int64())})
    with pa.ipc.new_stream(sink, batch.schema) as out:
        out.write_batch(batch)
    directory = sink.getvalue().to_pybytes()
    return len(directory).to_bytes(8, "little") + directory + wavelet.build(np.concatenate(ids))


def from_shard(data: bytes) -> tuple[pa.Table, wavelet.WaveletMatrix]:
    """The directory of a shard and its ids."""
    end = 8 + int.from_bytes(data[:8], "little")
    return pa.ipc.open_stream(data[8:end]).read_all(), wavelet.WaveletMatrix(data[end:])


def write_shards(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 2, shard_ids: int = SHARD_IDS) -> None:
    """Writes ``range_no, start, n_ids, shard`` rows to a new folder."""
    schema = pa.schema([("range_no", pa.int64()), ("start", pa.int64()), ("n_ids", pa.int64()), ("shard", pa.binary())])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, names, parts, held, start = tokenizer(tokenizer_path, end_id), [], [], 0, 0

        def closed() -> pa.RecordBatch:
            return pa.record_batch([[TaskContext.get().partitionId()], [start], [held], [to_shard(names, parts)]], schema=schema)

        for batch in batches:
            for a, b in slices(batch["text"]):
                ids, offsets = encoder.encode(batch["text"].slice(a, b - a))
                for i, doc_id in enumerate(batch["doc_id"].slice(a, b - a).to_pylist()):
                    names.append(doc_id)
                    parts.append(ids[offsets[i] : offsets[i + 1]])
                    held += len(parts[-1])
                    if held >= shard_ids:
                        yield closed()
                        names, parts, held, start = [], [], 0, start + held
        if names:
            yield closed()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(task, "range_no long, start long, n_ids long, shard binary").write.parquet(folder))


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for base, shard in zip(batch["base"].to_pylist(), batch["shard"]):
                directory, matrix = from_shard(shard.as_py())
                size = directory["n"].to_numpy()
                ends, data = np.cumsum(size), pa.py_buffer(matrix.ids().tobytes())
                borders = pa.py_buffer(np.concatenate(([0], ends * 4)).astype(np.int32).tobytes())
                ids = pa.Array.from_buffers(pa.binary(), len(size), [None, borders, data])
                yield pa.record_batch([directory["doc_id"].combine_chunks(), pa.array(base + ends - size), pa.array(size), ids], schema=schema)

    table = spark.read.parquet(folder)
    before = Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    ranges = table.groupBy("range_no").agg(F.sum("n_ids").alias("n")).select("range_no", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    placed = table.join(F.broadcast(ranges), "range_no").withColumn("base", F.col("before") + F.col("start"))  # one row per writing task
    return placed.select("base", "shard").mapInArrow(task, "doc_id long, start long, n_tokens long, ids binary")
