"""Jobs over a folder of Parquet tables: each applies one operator to the whole ``documents`` table."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import workspace as W
from ledgerloom.llm import boilerplate, fingerprints, licenses, mixing, packing, quality, repeated_passages, secret_ledger, simhash, surrogates, token_shards


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def syncmer_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every text, and how like they are to an edited text's and to the next document's.

    The edited text replaces the last half by the beginning of the next document in
    descending order of ``doc_id``."""
    docs = _documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = F.length("text")
    edited = F.concat(F.substring("text", F.lit(1), n - F.floor(n / 2).cast("int")), F.substring("next_text", F.lit(1), F.floor(n / 2).cast("int")))
    found = (fingerprints.with_previous(docs, "doc_id", "text").withColumn("edited", edited)
             .select("doc_id", n.cast("long").alias("n_chars"), F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
                     fingerprints.smallest(fingerprints.anchors(F.col("text"))).alias("own"),
                     fingerprints.smallest(fingerprints.anchors(F.col("edited"))).alias("other")))
    found = fingerprints.with_previous(found, "doc_id", "own")
    return found.select("doc_id", "n_chars", "edited_sha256", fingerprints.to_text(F.col("own")).alias("fingerprint"),
                        fingerprints.to_text(F.col("other")).alias("edited_fingerprint"),
                        fingerprints.likeness(F.col("own"), F.col("other")).alias("near_edited"),
                        fingerprints.likeness(F.col("own"), F.col("next_own")).alias("near_next"))


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document stands in training windows of up to 4096 tokens."""
    pieces = packing.pack(_documents(spark, folder), _tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of every document by a mix of one and a half times the corpus, sources weighing 3, 1, 2 in turn."""
    return mixing.mix(_documents(spark, folder).select("doc_id", "source", "text"), [3, 1, 2]).select(
        "doc_id", "size", "source", "source_size", "target", "taken", "pieces")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as wavelet-matrix shards and reports each document as read back from them."""
    out = W.new_run_folder(spark, "token-shards")
    token_shards.write_shards(_documents(spark, folder), out, _tokenizer("byte_bpe_50k.json"))
    return token_shards.read_shards(spark, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality.judge(_documents(spark, folder).select("doc_id", "text")).drop("text")


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that are left once passages of 50 words found in earlier documents are gone."""
    return repeated_passages.remove_repeated_passages(_documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return licenses.find_licenses(_documents(spark, folder))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate class of every document."""
    found = simhash.near_duplicates(_documents(spark, folder))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data and secrets replaced.

    The key is read from PSEUDONYM_KEY.  Where it is not set, a random one is used for this run alone, so
    its surrogates agree with no other run's."""
    return surrogates.pseudonymise(_documents(spark, folder), os.environ.get("PSEUDONYM_KEY", secrets.token_hex(32)).encode())


def boilerplate_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that ten or more sources share."""
    return boilerplate.remove_boilerplate(_documents(spark, folder)).select("doc_id", "source", "text", "n_removed")


def secret_findings(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document: counts and a digest of the three general kinds, and the spans of all kinds.

    ``ledger`` is the folder that remembers scanned contents; without one, everything is scanned."""
    docs = _documents(spark, folder).select("doc_id", "text")
    found = secret_ledger.find_secrets(docs, ledger or W.new_run_folder(spark, "secret-ledger"))
    general = ("assign", "access", "hex")

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in general],
        F.sha2(listed(of(*general)), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
