"""Iterative graph operators on DataFrames: path expansion and connected components.

Both run a driver-side loop whose body is a DataFrame join; the driver only
sees one row count per round.  Each round's frontier is checkpointed to the
shared checkpoint folder so lineage stays short and a lost executor costs one
round, not the whole computation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import workspace as W


def expand_paths(edges: DataFrame) -> DataFrame:
    """Expands every parent of ``edges(parent, child, qty)`` to the leaves it reaches.

    A child that is itself a parent is expanded; any other child is a leaf.  A
    child already on the current path ends the path as a leaf marked
    ``cycle``.  Returns one row per path: ``root, leaf, qty, depth, cycle``,
    where ``qty`` is the product along the path as a double (NULL if any factor is)."""
    parents = edges.select(F.col("parent").alias("_p")).distinct().withColumn("_expandable", F.lit(True))
    frontier = edges.select(F.col("parent").alias("root"), F.col("child").alias("node"),
                            F.col("qty").cast("double").alias("qty"), F.lit(1).alias("depth"),
                            F.array(F.col("parent")).alias("path"))
    leaves = []
    while True:
        marked = (frontier.join(parents, F.col("node") == F.col("_p"), "left")
                  .withColumn("cycle", F.coalesce(F.array_contains("path", F.col("node")), F.lit(False)))
                  .withColumn("expand", F.col("_expandable").isNotNull() & ~F.col("cycle")))
        marked = W.cut_lineage(marked.drop("_p", "_expandable"))
        leaves.append(marked.where(~F.col("expand")).select(
            "root", F.col("node").alias("leaf"), "qty", "depth", "cycle"))
        grow = marked.where("expand")
        if grow.limit(1).count() == 0:
            break
        step = edges.select(F.col("parent").alias("node"), F.col("child").alias("_next"), F.col("qty").alias("_q"))
        frontier = grow.join(step, "node").select(
            "root", F.col("_next").alias("node"), (F.col("qty") * F.col("_q").cast("double")).alias("qty"),
            (F.col("depth") + 1).alias("depth"), F.concat("path", F.array(F.col("node"))).alias("path"))
    out = leaves[0]
    for df in leaves[1:]:
        out = out.unionByName(df)
    return out


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` where ``component`` is the smallest node id reachable over ``edges(a, b)``.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest of them.  Chains halve in
    each round, so the number of rounds follows the logarithm of their length."""
    def settled(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())

    now = W.cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    mark = settled(now)
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("e"))
        now = W.cut_lineage(small.select("e.a", F.col("e.low").alias("b")).where("a <> b").distinct())
        before, mark = mark, settled(now)
        if mark == before:
            return (now.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
