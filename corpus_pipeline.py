"""Prepares a corpus for training: quality rules, boilerplate lines, near duplicates, source mix, packing.

Each stage takes the documents that the one before kept and returns documents; the last returns packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerloom import workspace as W
from ledgerloom.llm import boilerplate, mixing, packing, quality, simhash


def drop_bad_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.keep_good(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.with_length(boilerplate.remove_boilerplate(docs)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash.keep_one(docs).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.take(mixing.mix(docs, [3, 1, 2])).select(docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
                        known_words=100_000, encoded_bytes=1 << 20)  # executors still hold memory of the stages before


STAGES = [
    ("quality rules", drop_bad_documents),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents``, each written and read again, and returns the packed pieces."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), W.new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = W.publish(stage(spark, docs, folder), f"{out}/{number}")
    return docs
