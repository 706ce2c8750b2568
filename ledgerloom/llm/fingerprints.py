"""Document fingerprints from closed syncmers.

A text's words are hashed; a run of ``K`` words is an anchor when, of the pairs
of neighbouring words inside it, the one with the smallest hash is the first or
the last.  Whether a run is an anchor depends on its own words alone, so an
edit elsewhere never moves the anchors of untouched passages.

A fingerprint holds the ``KEPT`` anchors with the smallest hashes, each hash once
at its first position: 16 hex digits each, ten of the hash and six of the word
position.  Equal texts have equal
fingerprints.  A text without an anchor (null, empty or short) has one, of the
hash of the whole text at position 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.columns import let, words

K = 5
KEPT = 64
_POSITION = 0xFFFFFF
_NONE = (1 << 63) - 1


def anchors(text: Column) -> Column:
    """The anchors of a text, ascending: longs with the hash above the low 24 bits, which hold its first position."""
    def pick(h: Column, pairs: Column) -> Column:
        def anchor(first: Column, i: Column) -> Column:
            inner = [F.get(pairs, i + k) for k in range(1, K - 2)]
            closed = F.least(first, F.get(pairs, i + K - 2)) <= F.least(*inner)
            value = F.xxhash64(first, F.get(pairs, i + 2), F.get(h, i + K - 1))
            return F.when(closed, _pack(value, i)).otherwise(F.lit(_NONE))
        return F.filter(F.transform(F.slice(pairs, 1, F.greatest(F.size(h) - K + 1, F.lit(0))), anchor), lambda x: x != _NONE)

    found = let(F.transform(words(text), lambda w: F.xxhash64(w)),
                lambda h: let(F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + 1))), lambda pairs: pick(h, pairs)))
    whole = F.array(_pack(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(0)))
    first = lambda a: F.filter(a, lambda x, i: (i == 0) | (F.shiftright(x, 24) != F.shiftright(F.get(a, i - 1), 24)))
    return let(F.sort_array(found), lambda a: F.when(F.size(a) > 0, first(a)).otherwise(whole))


def _pack(value: Column, position: Column) -> Column:
    return value.bitwiseAND(F.lit(~_POSITION)).bitwiseOR(F.least(position, F.lit(_POSITION)).cast("long"))


def smallest(anchors: Column) -> Column:
    return F.slice(anchors, 1, KEPT)


def to_text(kept: Column) -> Column:
    """The fingerprint as a string."""
    return F.array_join(F.transform(kept, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of anchors that two fingerprints have in common in the same order, 0 to 1.

    Only hashes up to the smaller of the two largest are compared, as beyond it
    one of the fingerprints may have dropped anchors.  Words put in or left out
    move later anchors but keep their order."""
    value = lambda x: F.shiftright(x, 24)
    last = lambda x: F.when(F.size(x) < KEPT, F.lit(_NONE)).otherwise(value(F.element_at(x, -1)))

    def matched(a: Column, b: Column, hashes: Column) -> Column:
        both = F.transform(F.filter(a, lambda x: F.array_contains(hashes, value(x))),
                           lambda x: F.shiftleft(x.bitwiseAND(_POSITION), 24).bitwiseOR(
                               F.get(b, (F.array_position(hashes, value(x)) - 1).cast("int")).bitwiseAND(_POSITION)))
        return _longest_ascent(F.transform(F.sort_array(both), lambda x: x.bitwiseAND(_POSITION)))

    end = F.least(last(a), last(b))
    upto = lambda x: F.filter(x, lambda v: value(v) <= end)
    share = lambda a, b: 2 * let(F.transform(b, value), lambda h: matched(a, b, h)) / F.greatest(F.size(a) + F.size(b), F.lit(1))
    return F.least(let(upto(a), lambda x: let(upto(b), lambda y: share(x, y))), F.lit(1.0))


def _longest_ascent(numbers: Column) -> Column:
    """Length of the longest subsequence that never falls.

    Of the subsequences of each length the smallest last number is held; a number
    takes the place of the first that is larger."""
    def add(ends: Column, x: Column) -> Column:
        return let(F.filter(ends, lambda e: e <= x), lambda low: F.concat(low, F.array(x), F.slice(ends, F.size(low) + 2, F.size(ends))))
    return F.size(F.aggregate(numbers, F.array().cast("array<bigint>"), add))


def with_previous(docs: DataFrame, key: str, value: str, width: int = 64) -> DataFrame:
    """Adds ``next_<value>``: the value of the row with the next smaller key, or of the largest key for the smallest.

    Rows meet in blocks of ``width`` keys, so a value is shuffled once; the first
    row of a block looks to the last row of the block before it."""
    block = F.floor(F.col(key) / width)
    rows = docs.withColumn("_block", F.coalesce(block, F.lit(-(1 << 62)))).repartition("_block")
    inside = Window.partitionBy("_block").orderBy(key)
    ranked = rows.withColumns({"_prev": F.lag(F.struct(value)).over(inside), "_last": F.lead("_block").over(inside).isNull()})
    ends = ranked.where("_last").select("_block", F.col(value).alias("_end"))
    links = previous_key(docs.select(F.coalesce(block, F.lit(-(1 << 62))).alias("k")).distinct())
    heads = ends.join(links.withColumnRenamed("k", "_head"), F.col("_block") == F.col("previous")).select("_head", "_end")
    return (ranked.join(heads, (F.col("_block") == F.col("_head")) & F.col("_prev").isNull(), "left")
            .withColumn(f"next_{value}", F.when(F.col("_prev").isNull(), F.col("_end")).otherwise(F.col(f"_prev.{value}")))
            .drop("_block", "_prev", "_last", "_head", "_end"))


def previous_key(keys: DataFrame, width: int = 4096) -> DataFrame:
    """``(k, previous)``: for each distinct long ``k`` the next smaller one; for the smallest, the largest.

    Keys are ranked in blocks, and blocks in blocks of blocks, until one is left."""
    low, high = keys.agg(F.min("k"), F.max("k")).first()

    def link(level: DataFrame, spans: int) -> DataFrame:
        up = F.floor(F.col("k") / width)
        near = level.withColumns({"up": up, "previous": F.lag("k").over(Window.partitionBy(up).orderBy("k"))})
        if spans <= 0:
            return near.select("k", "previous")
        ends = near.groupBy("up").agg(F.max("k").alias("end"))
        over = link(ends.select(F.col("up").alias("k")), spans - 1)
        over = over.join(ends.withColumnRenamed("up", "previous"), "previous").select(F.col("k").alias("up"), "end")
        return (near.join(over, "up", "left")
                .select("k", F.coalesce("previous", "end").alias("previous")))

    depth = 0
    while low is not None and low // width ** (depth + 1) != high // width ** (depth + 1):
        depth += 1
    return link(keys, depth).select("k", F.coalesce("previous", F.lit(high)).alias("previous"))
