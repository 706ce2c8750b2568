"""Token files: many shards in many ranges read back in the order of their documents."""

import os

import numpy as np
from tokenizers import Tokenizer

from ledgerloom.llm import token_shards


def test_documents_follow_each_other_across_shards_and_ranges(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(i * 7 % 500, f"text {i} " * (i % 9)) for i in range(500)] + [(None, None), (None, "no id"), (3, "again"), (900, "long word " * 30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # few rows, but one task for each range
    try:
        token_shards.write_shards(docs, str(tmp_path / "shards"), path, shard_ids=100)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert stored.select("range_no").distinct().count() > 1 and stored.count() > 20

    library, start = Tokenizer.from_file(path), 0
    got = sorted(token_shards.read_shards(spark, str(tmp_path / "shards")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((d for d, _ in rows), key=lambda d: (d is not None, d))
    texts = {}
    for r in got:
        assert r.start == start and r.n_tokens * 4 == len(r.ids)
        start += r.n_tokens
        texts.setdefault(r.doc_id, []).append(np.frombuffer(r.ids, "<u4").tolist())
    for doc_id in {d for d, _ in rows}:
        assert sorted(texts[doc_id]) == sorted(library.encode(t or "", add_special_tokens=False).ids + [2] for d, t in rows if d == doc_id)


def test_no_documents(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_shards.write_shards(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "shards"), path)
    assert token_shards.read_shards(spark, str(tmp_path / "shards")).count() == 0
