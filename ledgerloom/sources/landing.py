"""Landed API data: sync runs, per-record feeds and catalog response pages.

Everything here is lazy DataFrame code.  The landing folder holds one Parquet
dataset per table (``<folder>/<table>.parquet``); callers pass the folder.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions import json_values as J
from ledgerloom.plans.specs import DOCUMENT_FEED, EntitySpec

# Arrival order of landed rows: the last row by these columns is the newest state.
ARRIVAL_ORDER = ("received_at", "batch_id", "position")
CORRUPT = "_corrupt"


_FEED = ("batch_id bigint, run_id bigint, page_no int, position int, received_at timestamp, record string")

# Layout of the landed tables.  Reading with a known schema skips footer
# sampling at planning time; any other table is read with its own schema.
LANDING_SCHEMAS = {
    "sync_runs": "run_id bigint, endpoint string, mode string, started_at timestamp, finished_at timestamp, "
                 "status string, source_total bigint",
    "catalog_pages": "batch_id bigint, run_id bigint, endpoint string, page_no int, received_at timestamp, "
                     "body string",
    "feed_documents": "batch_id bigint, run_id bigint, endpoint string, page_no int, position int, "
                      "received_at timestamp, record string",
    **{f: _FEED for f in ("feed_contacts", "feed_products", "feed_invoices", "feed_estimates", "feed_bills",
                          "feed_payments")},
}


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A landed table; a landing table that was never written reads as empty
    (with its known schema), so an endpoint with nothing landed yields empty
    typed tables downstream instead of a failure."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if name in LANDING_SCHEMAS:
        if not _exists(spark, path):
            return spark.createDataFrame([], LANDING_SCHEMAS[name])
        return spark.read.schema(LANDING_SCHEMAS[name]).parquet(path)
    return spark.read.parquet(path)


def configure(spark: SparkSession) -> None:
    """Session settings the typing rules rely on: UTC calendar days, the last
    of duplicated JSON keys wins (as in the source's JSON library), adaptive
    execution with skew handling."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.json.enablePartialResults", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")


# ------------------------------------------------------------------ parsing

def record_schema(spec: EntitySpec, extra_paths: tuple[str, ...] = ()) -> T.StructType:
    """One ``from_json`` schema for every column of a spec.

    A top-level key read only as text or JSON text is a ``string`` leaf, which
    keeps the value as sent.  A key read through a nested path or whose JSON
    kind matters is a ``variant`` leaf."""
    as_variant: dict[str, bool] = {}

    def want(top: str, variant: bool) -> None:
        as_variant[top] = as_variant.get(top, False) or variant

    want(spec.key_path, False)
    for c in spec.columns:
        want(c.top, c.nested or c.kind in ("numeric", "number", "boolean"))
    for p in extra_paths:
        want(p.split(".", 1)[0], "." in p)
    fields = [T.StructField(k, T.VariantType() if v else T.StringType()) for k, v in as_variant.items()]
    return T.StructType(fields)


def parse_records(df: DataFrame, schema: T.StructType, record_col: str = "record") -> DataFrame:
    """Adds ``_r`` (the parsed record) and ``parsable`` (the text is a JSON object).

    The parse is produced by a one-element ``inline`` so that filters on its
    fields stay above it: the optimizer would otherwise push them below the
    projection and copy the ``from_json`` call into every predicate, parsing
    each record several times.  The record is parsed as the member of an object,
    so that text after its end makes it invalid."""
    whole = T.StructType([T.StructField("r", schema), T.StructField(CORRUPT, T.StringType())])
    parsed = F.from_json(F.concat(F.lit('{"r":'), F.col(record_col), F.lit("}")), whole,
                         {"columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    out = df.select("*", F.inline(F.array(F.struct(parsed.alias("_w")))))
    return out.withColumns({"_r": F.col("_w.r"), "parsable": F.col("_w.r").isNotNull() & F.col(f"_w.{CORRUPT}").isNull()}).drop("_w")


def field_value(spec_schema: T.StructType, path: str, kind: str, base: str = "_r",
                record_col: str = "record") -> str:
    """SQL for the typed value of a JSON path of a parsed record (kinds as in ``specs``)."""
    top, _, rest = path.partition(".")
    leaf = f"{base}.{J.ident(top)}"
    if isinstance(spec_schema[top].dataType, T.VariantType):
        v = J.variant_at(leaf, "$." + rest) if rest else leaf
        typed = {"text": J.variant_text, "numeric": J.variant_numeric, "number": J.variant_number,
                 "boolean": J.variant_boolean, "json": J.variant_json}
        if kind in typed:
            return typed[kind](v)
        if kind == "date":
            return J.text_date(J.variant_text(v))
        if kind == "timestamp":
            return J.text_timestamp(J.variant_text(v))
        raise ValueError(kind)
    again = f"from_json({record_col}, {J.lit(J.ident(top) + ' variant')}).{J.ident(top)}"
    if kind == "text":
        return J.plain_text(leaf, again)
    if kind == "json":
        return J.json_text(leaf, again, J.holds_json_string(record_col, top))
    if kind == "date":
        return J.text_date(leaf)
    if kind == "timestamp":
        return J.text_timestamp(leaf)
    raise ValueError(f"{kind} needs a variant leaf")


def key_value(spec: EntitySpec, schema: T.StructType) -> str:
    """SQL for the record key as text: ``id`` (``code`` for currencies), ``'1'`` for the singleton."""
    if spec.singleton:
        return "'1'"
    return field_value(schema, spec.key_path, "text")


def typed_columns(spec: EntitySpec, schema: T.StructType) -> list[str]:
    return [f"{field_value(schema, c.path, c.kind)} AS {J.ident(c.name)}" for c in spec.columns]


# ------------------------------------------------------------------ runs

def sync_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sync_runs")


def ok_run_ids(runs: DataFrame) -> DataFrame:
    """Run ids whose status is exactly ``ok``.  The table has one row per sync
    run, so it stays small whatever the data volume; Spark's size estimate
    decides whether the semi-join below is broadcast."""
    return runs.where(F.col("status") == "ok").select("run_id")


# ------------------------------------------------------------------ feeds

def feed_rows(spark: SparkSession, folder: str, spec: EntitySpec) -> DataFrame:
    """Every landed row of a document endpoint, whatever its run."""
    df = read_table(spark, folder, spec.feed)
    if spec.feed == DOCUMENT_FEED:
        df = df.where(F.col("endpoint") == spec.endpoint)
    return df.select("batch_id", "run_id", "page_no", "position", "received_at", "record")


@dataclass(frozen=True)
class RowScope:
    """Which landed rows count: runs passing ``run_filter`` (over sync_runs) and
    rows passing ``row_filter`` (over the feed).  Only ok runs ever count."""
    run_filter: Column | None = None
    row_filter: Column | None = None


def scoped_runs(runs: DataFrame, scope: RowScope | None) -> DataFrame:
    runs = runs.where(F.col("status") == "ok")
    if scope is not None and scope.run_filter is not None:
        runs = runs.where(scope.run_filter)
    return runs.select("run_id")


def valid_records(spark: SparkSession, folder: str, spec: EntitySpec,
                  scope: RowScope | None = None, runs: DataFrame | None = None,
                  rows: DataFrame | None = None,
                  extra_paths: tuple[str, ...] = (), dealt: bool = False) -> tuple[DataFrame, T.StructType]:
    """Landed rows of ok runs that parse as JSON objects with a non-null key,
    with the parsed record in ``_r`` and the key in ``id``.

    ``dealt`` is for loads of whole feeds: rows are dealt out to partitions of bounded size before they are parsed.
    A task reads a row group at least, which may hold a whole feed, and typing and sorting its records takes
    far more time and memory than moving their text."""
    runs = sync_runs(spark, folder) if runs is None else runs
    rows = feed_rows(spark, folder, spec) if rows is None else rows
    if scope is not None and scope.row_filter is not None:
        rows = rows.where(scope.row_filter)
    rows = rows.join(scoped_runs(runs, scope), "run_id", "left_semi")
    if dealt:
        rows = rows.hint("rebalance", "batch_id", "position")
    schema = record_schema(spec, extra_paths)
    parsed = parse_records(rows, schema).where("parsable")
    keyed = parsed.withColumn("id", F.expr(key_value(spec, schema))).where(F.col("id").isNotNull())
    return keyed, schema


def rows_of_keys(rows: DataFrame, spec: EntitySpec, keys: DataFrame) -> DataFrame:
    """Landed rows whose record key is among the ``id`` of ``keys``.  Only the key is read from the other records."""
    schema = T.StructType([record_schema(spec)[spec.key_path]])
    keyed = parse_records(rows, schema).withColumn("id", F.expr(key_value(spec, schema)))
    return keyed.join(keys, "id", "left_semi").select(*rows.columns)


def latest_per_key(df: DataFrame, keys: list[str] | tuple[str, ...],
                   order: tuple[str, ...] = ARRIVAL_ORDER) -> DataFrame:
    """Keeps the last row per key by ``order``.  ``row_number() = 1`` lets
    Spark insert a partial group limit before the shuffle, so repeated states
    of one key are thinned map-side."""
    from pyspark.sql.window import Window

    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_records(spark: SparkSession, folder: str, spec: EntitySpec,
                    scope: RowScope | None = None, **kw) -> tuple[DataFrame, T.StructType]:
    df, schema = valid_records(spark, folder, spec, scope, **kw)
    return latest_per_key(df, ["id"]), schema


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
