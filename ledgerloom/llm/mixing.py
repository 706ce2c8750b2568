"""Mixes sources to target weights by Sainte-Laguë apportionment of equal word blocks.

1. Every source gets a target: its weight's share of the wanted total, at most
   ``max_repeats`` times its own size; what that cuts off goes to the others.
2. The total is cut into blocks of ``block_words`` words.  Blocks go one by one
   to the source with the highest quotient ``target / (2 * blocks held + 1)``,
   which gives whole numbers of blocks near every target.
3. A source's documents are dealt into shards of about ``shard_words`` words, and
   its blocks are apportioned among its shards in the same way.
4. In each shard, documents stand in a seeded random order as a ring of words,
   and the shard's blocks are read off the ring from a seeded start.  So whole
   documents are taken but for the two at the ends, none more than one time
   oftener than another, and a rerun takes the same words.

A null text has no words; a null source is a source of its own, the last.
Repeated rows count as rows.  Columns named like the added ones are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.columns import words

BLOCK_WORDS = 64
SHARD_WORDS = 1 << 20


def targets(sizes: DataFrame, weights: list[int], share: float, max_repeats: int) -> DataFrame:
    """Adds ``target`` to ``sizes(source, source_size)``.

    Sources fill up in the order of ``cap / weight``.  With the sources before it
    full, each source gives a level at which the rest share by weight; the highest
    of these levels is the one that uses up the total.  One row per source."""
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    every = Window.partitionBy(F.lit(0))
    filling = every.orderBy(F.col("_cap") / F.col("_weight"), "_rank").rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("_rank") % len(weights) + 1).cast("int"))
    total = F.sum("source_size").over(every) * share
    left = F.col("_total") - F.coalesce(F.sum("_cap").over(filling), F.lit(0))
    rest = F.sum("_weight").over(every) - F.coalesce(F.sum("_weight").over(filling), F.lit(0))
    return (sizes.withColumn("_rank", F.row_number().over(order) - 1)
            .withColumns({"_weight": weight, "_cap": F.col("source_size") * max_repeats, "_total": total})
            .withColumn("_level", left / rest)
            .withColumn("_level", F.max("_level").over(every))
            .withColumn("target", F.least(F.col("_cap"), F.col("_level") * F.col("_weight")).cast("double"))
            .drop("_rank", "_weight", "_cap", "_total", "_level"))


def apportion(parties: DataFrame, by: list[Column], weight: str, seats: Column, tie: list[Column]) -> DataFrame:
    """Adds ``seats`` to each party: whole numbers by highest quotients ``weight / (2 * held + 1)``.

    Within each group of ``by`` they add up to the group's ``seats``.  A party's
    result lies near its exact share, so only the quotients about there compete
    for the last seats; the seats below are certain."""
    group = Window.partitionBy(*by)
    exact = F.coalesce(F.col("_wanted") * F.col(weight) / F.nullif(F.sum(weight).over(group), F.lit(0)), F.lit(0.0))
    reach = F.ceil(F.col("_exact") / F.greatest(F.col("_wanted"), F.lit(1)) * F.count(F.lit(1)).over(group) / 2) + 1
    ranked = (parties.withColumn("_wanted", seats.cast("long")).withColumn("_exact", exact).withColumn("_reach", reach)
              .withColumn("_sure", F.greatest(F.floor("_exact") - F.col("_reach"), F.lit(0)))
              .withColumn("_open", F.col("_wanted") - F.sum("_sure").over(group))
              .withColumn("_held", F.explode(F.sequence(F.lit(0), 2 * F.col("_reach") + 1)))
              .withColumn("_place", F.row_number().over(group.orderBy(
                  (F.col(weight) / (2 * (F.col("_sure") + F.col("_held")) + 1)).desc(), *tie, "_held"))))
    return (ranked.withColumn("_won", (F.col("_place") <= F.col("_open")).cast("long"))
            .groupBy(*parties.columns, "_sure").agg(F.sum("_won").alias("_won"))
            .withColumn("seats", F.when(F.col(weight) > 0, F.col("_sure") + F.col("_won")).otherwise(0)).drop("_sure", "_won"))


def mix(docs: DataFrame, weights: list[int], share: float = 1.5, max_repeats: int = 2, seed: int = 17,
        block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` (of the source), ``taken`` (words the
    mix takes, repeats counted) and ``pieces`` (array of ``first``, ``n``: the word runs taken)."""
    sized = docs.withColumn("size", F.size(words(F.col("text"))).cast("long"))
    sources = targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_repeats)
    sources = (apportion(sources, [F.lit(0)], "target", F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block_words), [F.col("source").asc_nulls_last()])
               .withColumnRenamed("seats", "_blocks").withColumn("_shards", F.ceil(F.col("source_size") / shard_words) + 1))

    def dealt(rows: DataFrame) -> DataFrame:
        s = sources.withColumnRenamed("source", "_source")
        return (rows.drop("source_size", "target", "taken", "pieces").join(s, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
                .withColumn("_shard", F.pmod(F.xxhash64(F.coalesce("doc_id", "size"), F.lit(seed)), F.col("_shards"))))

    shards = (dealt(sized.select("doc_id", "source", "size")).groupBy("source", "_shard", "_blocks").agg(F.sum("size").alias("_ring")))
    quotas = (apportion(shards, [F.col("source")], "_ring", F.col("_blocks"), [F.col("_shard")])
              .select(F.col("source").alias("_s"), F.col("_shard").alias("_k"), "_ring",
                      F.least(F.col("seats") * block_words, F.col("_ring") * max_repeats).alias("_take")))
    order = (Window.partitionBy("source", "_shard").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "size")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (dealt(sized).withColumn("_at", F.sum("size").over(order) - F.col("size"))
              .join(quotas, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_shard") == F.col("_k")), "left")
              .withColumn("_start", F.coalesce(F.pmod(F.xxhash64(F.lit(seed), "source", "_shard"), F.nullif("_ring", F.lit(0))), F.lit(0))))

    def piece(lap: int) -> Column:
        at = F.col("_at") + lap * F.col("_ring")
        first = F.greatest(F.col("_start") - at, F.lit(0))
        last = F.least(F.col("_start") + F.col("_take") - at, F.col("size"))
        return F.struct(first.alias("first"), F.greatest(last - first, F.lit(0)).alias("n"))

    laps = F.filter(F.array(*[piece(lap) for lap in range(max_repeats + 1)]), lambda p: p["n"] > 0)
    return (placed.withColumn("pieces", laps)
            .withColumn("taken", F.aggregate("pieces", F.lit(0).cast("long"), lambda a, p: a + p["n"]))
            .drop("_blocks", "_shards", "_shard", "_at", "_s", "_k", "_ring", "_take", "_start"))


def with_length(docs: DataFrame) -> DataFrame:
    """Sets ``n_chars`` to the length of ``text``."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def take(mixed: DataFrame) -> DataFrame:
    """The documents of a mix: one row per piece, with its text (white space inside kept) and ``n_chars``."""
    chunks = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    cut = F.array_join(F.slice(chunks, (F.col("_p.first") + 1).cast("int"), F.col("_p.n").cast("int")), "")
    text = F.when(F.col("_p.n") == F.col("size"), F.col("text")).otherwise(cut)
    return (with_length(mixed.withColumn("_p", F.explode("pieces")).withColumn("text", text))
            .drop("_p", "size", "source_size", "target", "taken", "pieces"))
