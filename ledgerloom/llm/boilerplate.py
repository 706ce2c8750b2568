"""Removes lines that many sites share (navigation, notices, banners).

The spread of a line is its number of distinct sites.  One aggregation merges a
small HyperLogLog sketch of the sites for every line; lines whose estimate is
far below the threshold are left alone, lines far above are boilerplate, and
those between get an exact distinct count.

A boilerplate line stays in the document with the smallest ``doc_id`` that holds
it, so no wording is lost from the corpus; all others lose it.  Lines of fewer
than ``min_words`` words also recur in ordinary prose and must stand on twice as many
sites.  Such lines without a letter or digit (rules, brackets) always stay.  Lines
are compared by 64-bit hash.
A null text stays null; rows with a null site count as no site; a document that
loses all its lines stays, with an empty text.  Rows with one ``doc_id`` count as one document.

A line may stand in a third of all documents.  Such lines, few by definition, are spread over ``SALTS`` tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import workspace as W
from ledgerloom.llm.columns import WORD

MIN_SITES = 10
MIN_WORDS = 3
#: How many times as many sites a line of fewer words must stand on.
SHORT_SPREAD = 2
SKETCH_ERROR = 0.15
#: Lines with more than this share of the rows of all shared lines are spread; there are at most 1 / HOT_SHARE.
HOT_SHARE = 0.001
SALTS = 64


def spread_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(line, sites, keeper, min_sites)`` of lines that may stand on enough sites, by estimate, and the very common ones among them."""
    found = W.cut_lineage(lines.groupBy("line").agg(
        F.approx_count_distinct("site", SKETCH_ERROR).alias("sites"), F.min("doc_id").alias("keeper"), F.max("min_sites").alias("min_sites"),
        F.count(F.lit(1)).alias("n")).where("sites * 2 >= min_sites"))
    rows = found.agg(F.sum("n")).first()[0] or 0
    return found.drop("n"), F.broadcast(found.where(F.col("n") > HOT_SHARE * rows).select("line", F.lit(True).alias("_hot")))


def _join(lines: DataFrame, found: DataFrame, hot: DataFrame, by: str) -> DataFrame:
    """``lines`` of ``found``; rows of very common lines are dealt to several tasks ``by`` a column."""
    salt = F.when(F.col("_hot"), F.pmod(F.xxhash64(by), F.lit(SALTS))).otherwise(0)
    salts = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0))).cast("array<bigint>")
    dealt = lines.join(hot, "line", "left").withColumn("_salt", salt).drop("_hot")
    return dealt.join(found.join(hot, "line", "left").withColumn("_salt", F.explode(salts)).drop("_hot"), ["line", "_salt"]).drop("_salt")


def shared_lines(lines: DataFrame, found: DataFrame, hot: DataFrame) -> DataFrame:
    """``(line, keeper)`` for the line hashes of ``lines(doc_id, site, line)`` on ``min_sites`` sites or more."""
    near = found.where("sites <= 2 * min_sites")
    pairs = _join(lines.select("line", "site"), near.select("line", "keeper", "min_sites"), hot, "site").where("site IS NOT NULL").distinct()
    exact = pairs.groupBy("line", "keeper").agg(F.count(F.lit(1)).alias("sites"), F.max("min_sites").alias("min_sites")).where("sites >= min_sites")
    return found.where("sites > 2 * min_sites").select("line", "keeper").unionByName(exact.select("line", "keeper"))


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``; adds ``n_removed`` (lines)."""
    long_enough = rf"^[\x20\x09-\x0D]*({WORD}[\x20\x09-\x0D]+){{{min_words - 1}}}{WORD}"
    lines = (docs.select("doc_id", F.col(site).alias("site"), F.explode(F.array_distinct(F.split("text", "\n"))).alias("line"))
             .withColumn("min_sites", F.when(F.col("line").rlike(long_enough), min_sites).otherwise(SHORT_SPREAD * min_sites))
             .where((F.col("min_sites") == min_sites) | F.col("line").rlike(r"[\p{L}\p{N}]"))
             .withColumn("line", F.xxhash64("line")))
    found, hot = spread_lines(lines)
    gone = (_join(lines.select("doc_id", "line"), shared_lines(lines, found, hot), hot, "doc_id")
            .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
            .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line").alias("_gone")))
    kept = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("_gone", F.xxhash64(line)))
    return (docs.join(gone, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
            .withColumn("_kept", F.when(F.col("_gone").isNotNull(), kept))
            .withColumn("n_removed", F.coalesce(F.size(F.split("text", "\n")) - F.size("_kept"), F.lit(0)))
            .withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join("_kept", "\n")))
            .drop("_id", "_gone", "_kept"))
