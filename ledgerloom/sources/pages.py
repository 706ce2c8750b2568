"""Catalog endpoints land as whole API response pages; this turns pages into records.

A page body is a bare array of records, ``{"data": [...]}`` (``data`` wins
when ``results`` is also present), ``{"results": [...]}``, an error object, or
for the singleton ``/company`` endpoint the record itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.plans.specs import CATALOGS, EntitySpec
from ledgerloom.sources import landing as L

SINGLETON_ENDPOINTS = tuple(s.endpoint for s in CATALOGS if s.singleton)

_ENVELOPE = T.StructType([T.StructField("data", T.ArrayType(T.StringType())),
                          T.StructField("results", T.ArrayType(T.StringType()))])


def _shape(body: Column) -> tuple[Column, Column, Column, Column, Column]:
    """(parsed variant, is array, is object, has data key, has results key)."""
    v = F.try_parse_json(body)
    starts = F.substring(F.ltrim(body), 1, 1)
    is_array = v.isNotNull() & (starts == "[")
    is_object = v.isNotNull() & (starts == "{")
    has_data = is_object & F.try_variant_get(v, "$.data", "variant").isNotNull()
    has_results = is_object & F.try_variant_get(v, "$.results", "variant").isNotNull()
    return v, is_array, is_object, has_data, has_results


def unwrap_pages(pages: DataFrame) -> DataFrame:
    """One row per record of each page: ``batch_id, endpoint, position, record``.

    ``record`` is the element's JSON text (key order is Spark's); elements
    that are not objects are kept.  A chosen value that is not an array, a
    NULL or unparsable body gives no rows."""
    v, is_array, is_object, has_data, has_results = _shape(F.col("body"))
    singleton = F.col("endpoint").isin(*SINGLETON_ENDPOINTS)

    def as_list(path: str) -> Column:
        return F.try_variant_get(v, path, "array<variant>")

    chosen = (F.when(singleton, F.when(is_object, F.array(v)))
              .when(is_array, as_list("$"))
              .when(has_data, as_list("$.data"))
              .when(has_results, as_list("$.results")))
    return (pages.select("batch_id", "endpoint", F.posexplode(chosen).alias("position", "elem"))
                 .select("batch_id", "endpoint", F.col("position").cast("int").alias("position"),
                         F.to_json("elem").alias("record")))


def page_records(pages: DataFrame) -> DataFrame:
    """Like ``unwrap_pages`` but each record is the exact text sent (Jackson
    copy, key order and number spelling kept), with the page's run and time."""
    body = F.col("body")
    _, is_array, is_object, has_data, has_results = _shape(body)
    singleton = F.col("endpoint").isin(*SINGLETON_ENDPOINTS)
    env = F.from_json(body, _ENVELOPE)
    chosen = (F.when(singleton, F.when(is_object, F.array(body)))
              .when(is_array, F.from_json(body, T.ArrayType(T.StringType())))
              .when(has_data, env["data"])
              .when(has_results, env["results"]))
    return pages.select("batch_id", "run_id", "endpoint", "page_no", "received_at",
                        F.posexplode(chosen).alias("position", "record")) \
                .withColumn("position", F.col("position").cast("int"))


def catalog_pages(spark: SparkSession, folder: str) -> DataFrame:
    return L.read_table(spark, folder, "catalog_pages")


def unparsable_pages(pages: DataFrame) -> DataFrame:
    """Pages whose body is NULL or not valid JSON."""
    return pages.where(F.try_parse_json(F.col("body")).isNull())


def catalog_rows(spark: SparkSession, folder: str, spec: EntitySpec,
                 pages: DataFrame | None = None) -> DataFrame:
    """Records of one catalog endpoint in the shape of a document feed."""
    pages = catalog_pages(spark, folder) if pages is None else pages
    pages = pages.where(F.col("endpoint") == spec.endpoint)
    return page_records(pages).select("batch_id", "run_id", "page_no", "position", "received_at", "record")
