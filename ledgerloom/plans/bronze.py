"""Typed bronze tables: one row per record key, the latest received state.

Each table has the key ``id`` (text), the spec's typed columns, the raw record
text ``datos_originales`` and the landing time ``sincronizado_en``.  A record
is parsed once; the typed projection, the key and the ordering columns all
come from that one parse, then one shuffle on ``id`` keeps the newest state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.plans.specs import BY_TABLE, CATALOGS, EntitySpec
from ledgerloom.sources import landing as L
from ledgerloom.sources import pages as P


def landed_rows(spark: SparkSession, folder: str, spec: EntitySpec,
                pages: DataFrame | None = None) -> DataFrame:
    """Landed rows of one endpoint in feed shape (catalog pages unwrapped)."""
    if spec.catalog:
        return P.catalog_rows(spark, folder, spec, pages)
    return L.feed_rows(spark, folder, spec)


def bronze_columns(spec: EntitySpec, schema: T.StructType) -> list[str]:
    """SQL of the bronze projection: key, typed columns, raw record, landing time."""
    return ["id"] + L.typed_columns(spec, schema) + ["record AS datos_originales", "received_at AS sincronizado_en"]


def bronze_table(spark: SparkSession, folder: str, spec: EntitySpec | str,
                 scope: L.RowScope | None = None, rows: DataFrame | None = None,
                 runs: DataFrame | None = None, arrival: bool = False, keys: DataFrame | None = None,
                 dealt: bool = False) -> DataFrame:
    """Current typed bronze rows of one entity; with ``arrival`` also where each row landed (``ARRIVED``),
    with ``keys`` only those whose ``id`` is among them.  ``dealt`` is as in ``landing.valid_records``."""
    spec = BY_TABLE[spec] if isinstance(spec, str) else spec
    rows = landed_rows(spark, folder, spec) if rows is None else rows
    if keys is not None:
        rows = L.rows_of_keys(rows, spec, keys)
    recs, schema = L.valid_records(spark, folder, spec, scope, rows=rows, runs=runs, dealt=dealt)
    recs = L.latest_per_key(recs, ["id"])
    return recs.selectExpr(*bronze_columns(spec, schema), *(ARRIVED[1:] if arrival else ()))


#: Columns by which stored rows are ordered in time.
ARRIVED = ("sincronizado_en", "batch_id", "position")


# ---------------------------------------------------------------- catalog view

_CATALOG_VIEW = T.StructType([T.StructField(k, T.StringType()) for k in ("id", "code", "name", "status")])


def catalog_bronze_rows(spark: SparkSession, folder: str, scope: L.RowScope | None = None) -> DataFrame:
    """All 14 catalog endpoints as ``endpoint, id, nombre, estado, registro,
    sincronizado_en``: one row per endpoint and key, the newest record."""
    pages = P.catalog_pages(spark, folder)
    pages = pages.join(L.scoped_runs(L.sync_runs(spark, folder), scope), "run_id", "left_semi")
    recs = L.parse_records(P.page_records(pages), _CATALOG_VIEW).where("parsable")
    key = (F.when(F.col("endpoint").isin(*P.SINGLETON_ENDPOINTS), F.lit("1"))
           .when(F.col("endpoint") == BY_TABLE["monedas"].endpoint, F.col("_r.code"))
           .otherwise(F.col("_r.id")))
    keyed = recs.withColumn("id", key).where(F.col("id").isNotNull())
    latest = L.latest_per_key(keyed, ["endpoint", "id"])
    return latest.select("endpoint", "id", F.col("_r.name").alias("nombre"), F.col("_r.status").alias("estado"),
                         F.col("record").alias("registro"), F.col("received_at").alias("sincronizado_en"))


CATALOG_TABLES = tuple(s.table for s in CATALOGS)
