"""Finds secrets in every version of many files, scanning each distinct content once per rule version.

A *blob* is a content, addressed by the SHA-256 of its UTF-8 text.  The ledger is a Parquet
folder with one row per blob and scan: the rules applied (``kind@version``) and the spans
found.  A scan

1. addresses all given versions,
2. takes one text of each blob and drops blobs that have met all rules already,
3. applies to each blob only the rules that it has not met, and appends the result,
4. joins the spans of the current rules back to all versions, whatever run found them.

So a rerun reads texts but matches nothing, new files cost their own size, and a changed
rule (give it a new version) is the only one that old contents meet again.  One scan writes
to a ledger at a time; one that fails appends nothing.

A null text counts as empty.  Rows are kept as they are, repeated ones and null keys too.
Columns named like the added ones are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom import workspace as W
from ledgerloom.llm.columns import let

LEDGER = "blob string, rules array<string>, found array<struct<kind:string,start:bigint,end:bigint>>"
#: A blob held by more than this share of all rows is spread over ``SALTS`` join keys; there are at most 1 / HOT_SHARE such blobs.
HOT_SHARE = 0.001
SALTS = 64


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` (leftmost, not overlapping) whose ``group`` has ``min_chars`` characters or more."""
    kind: str
    version: int
    pattern: str
    min_chars: int
    group: int = 0

    @property
    def tag(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 20),
    Rule("hex", 1, r"[0-9a-f]{24,}", 24),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]{0,20}PRIVATE KEY-----", 64),
    Rule("bearer", 1, r"\beyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("service_key", 1, r"\b(?:gh[pousr]_|glpat-|sk_live_|rk_live_|xox[abprs]-|AIza)[A-Za-z0-9_-]+", 24),
    Rule("url_password", 1, r"\b[a-z][a-z0-9+.-]{1,15}://[^\s:/@]{1,64}:([^\s:/@]+)@", 6, 1),
)


def _matches(text: Column, rule: Rule) -> Column:
    """The matches of a rule in order: characters since the one before, own length, and whether it counts.

    ``split`` gives the text between matches, so lengths tell where each one stands."""
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    secret = (lambda m: m) if rule.group == 0 else (lambda m: F.regexp_extract(m, rule.pattern, rule.group))
    found = let(gaps, lambda g: F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda m, i: F.struct(
        F.lit(rule.kind).alias("kind"), g[i].alias("gap"), F.length(m).alias("length"), (F.length(secret(m)) >= rule.min_chars).alias("counts"))))
    return F.when(text.rlike(rule.pattern), found)


def _scan_blobs(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger rows for ``blobs(blob, text, met)``: the rules not among ``met`` are applied."""
    unmet = [F.when(~F.array_contains("met", r.tag), F.coalesce(_matches(F.col("text"), r), F.array())) for r in rules]
    tags = F.array_except(F.array(*[F.lit(r.tag) for r in rules]), "met")
    matches = blobs.select("blob", tags.alias("rules"), F.posexplode_outer(F.flatten(F.filter(F.array(*unmet), lambda a: a.isNotNull()))).alias("n", "m"))
    so_far = Window.partitionBy("blob", "m.kind").orderBy("n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("m.gap") + F.col("m.length")).over(so_far)
    placed = matches.select("blob", "rules", "m.counts", F.col("m.kind").alias("kind"), (end - F.col("m.length")).alias("start"), end.alias("end"))
    return placed.groupBy("blob").agg(F.first("rules").alias("rules"), F.collect_list(F.when(F.col("counts"), F.struct("kind", "start", "end"))).alias("found"))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``; an empty one before the first scan."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop):
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).parquet(path)


def _join_found(versions: DataFrame, found: DataFrame) -> DataFrame:
    """Left join on ``blob`` that deals the rows of very common blobs to several tasks."""
    copies = W.cut_lineage(versions.groupBy("blob").count())
    total = copies.agg(F.sum("count")).first()[0] or 0
    hot = F.broadcast(copies.where(F.col("count") > HOT_SHARE * total).select("blob", F.lit(True).alias("_hot")))
    rest = [c for c in versions.columns if c != "blob"]
    left = versions.join(hot, "blob", "left").withColumn("_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64(*rest), F.lit(SALTS))).otherwise(0))
    salts = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0))).cast("array<bigint>")
    right = found.join(hot, "blob", "left").withColumn("_salt", F.explode(salts))
    return left.drop("_hot").join(right.drop("_hot"), ["blob", "_salt"], "left").drop("_salt")


def find_secrets(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``versions`` with ``blob`` and ``found`` (array of ``kind``, ``start``, ``end`` in characters, by start,
    then in the order of ``rules``) in place of ``text``.  ``ledger`` is the folder that keeps what has been scanned."""
    spark = versions.sparkSession
    addressed = versions.drop("blob", "found").withColumn("text", F.coalesce("text", F.lit(""))).withColumn("blob", F.sha2("text", 256))
    met = read_ledger(spark, ledger).groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("met"))
    tags = [r.tag for r in rules]
    unseen = (addressed.groupBy("blob").agg(F.first("text").alias("text")).join(met, "blob", "left")
              .withColumn("met", F.coalesce("met", F.array().cast("array<string>")))
              .where(F.size(F.array_except(F.array(*[F.lit(t) for t in tags]), "met")) > 0))
    _scan_blobs(unseen, rules).write.mode("append").parquet(ledger)

    order = F.array(*[F.lit(r.kind) for r in rules])
    applied = F.exists("rules", lambda t: t.isin(tags))
    spans = (read_ledger(spark, ledger).where(applied & (F.size("found") > 0)).select("blob", F.filter(
        "found", lambda s: F.exists("rules", lambda t: t.isin(tags) & (F.substring_index(t, "@", 1) == s["kind"]))).alias("found"))
        .groupBy("blob").agg(F.flatten(F.collect_list("found")).alias("found")))
    by_place = F.array_sort(F.transform("found", lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    spans = spans.select("blob", F.transform(by_place, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("found"))
    joined = _join_found(W.cut_lineage(addressed.drop("text")), spans)
    return joined.withColumn("found", F.coalesce("found", F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")))
