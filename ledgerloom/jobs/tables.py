"""Table jobs: each takes ``(spark, landing_folder)`` and returns one table.

Bronze jobs type the landed records of one endpoint; silver jobs clean,
flatten and type them further.  All are lazy: the caller decides whether to
collect, count or write the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans import bronze as B
from ledgerloom.plans.lake import Lake
from ledgerloom.plans.specs import BY_ENDPOINT, Column, EntitySpec
from ledgerloom.sources import landing as L
from ledgerloom.sources import pages as P


def _bronze(table: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return Lake(spark, folder).bronze(table)
    job.__name__ = f"bronze_{table}"
    job.__doc__ = f"Typed bronze table ``{table}``: one row per key, the latest received state."
    return job


bronze_contactos = _bronze("contactos")
bronze_productos = _bronze("productos")
bronze_facturas_venta = _bronze("facturas_venta")
bronze_cotizaciones = _bronze("cotizaciones")
bronze_facturas_compra = _bronze("facturas_compra")
bronze_pagos = _bronze("pagos")
bronze_notas_credito = _bronze("notas_credito")
bronze_notas_debito = _bronze("notas_debito")
bronze_ordenes_compra = _bronze("ordenes_compra")


# Endpoints without a silver layer, shown in one shape: the JSON path of each column.
OTHER_DOCUMENTS = {
    "/remissions": {"fecha": "date", "cliente_id": "client.id", "total": "total", "detalle": "items"},
    "/inventory-adjustments": {"fecha": "date", "cliente_id": None, "total": "totalCostOnlyAdjustment",
                               "detalle": "items"},
    "/recurring-payments": {"fecha": "startDate", "cliente_id": "client.id", "total": "amount",
                            "detalle": "repeatEvery"},
    "/journals": {"fecha": "date", "cliente_id": "client.id", "total": "total", "detalle": "entries"},
}


def other_document_spec(endpoint: str) -> EntitySpec:
    paths = OTHER_DOCUMENTS[endpoint]
    cols = [Column("fecha", paths["fecha"], "date")]
    if paths["cliente_id"]:
        cols.append(Column("cliente_id", paths["cliente_id"]))
    cols += [Column("total", paths["total"], "numeric"), Column("estado", "status"),
             Column("detalle", paths["detalle"], "json")]
    return EntitySpec(f"other{endpoint}", endpoint, tuple(cols), feed=BY_ENDPOINT[endpoint].feed)


def bronze_other_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Remissions, inventory adjustments, recurring payments and journals in
    one shape: ``endpoint, id, fecha, cliente_id, total, estado, detalle``."""
    L.configure(spark)
    runs = L.sync_runs(spark, folder)
    parts = []
    for endpoint in OTHER_DOCUMENTS:
        spec = other_document_spec(endpoint)
        b = B.bronze_table(spark, folder, spec, runs=runs)
        if "cliente_id" not in b.columns:
            b = b.withColumn("cliente_id", F.lit(None).cast("string"))
        parts.append(b.select(F.lit(endpoint).alias("endpoint"), "id", "fecha", "cliente_id", "total", "estado",
                              "detalle", "datos_originales", "sincronizado_en"))
    return L.union_all(parts)


def bronze_catalogs(spark: SparkSession, folder: str) -> DataFrame:
    """Newest record of every catalog key from landed response pages."""
    L.configure(spark)
    return B.catalog_bronze_rows(spark, folder)


def unwrap_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalog response page, whatever its run, as one row per record."""
    L.configure(spark)
    return P.unwrap_pages(P.catalog_pages(spark, folder))


def _silver(table: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return Lake(spark, folder).silver(table)
    job.__name__ = table
    job.__doc__ = f"Silver table ``{table}`` built from bronze."
    return job


silver_contactos = _silver("contactos")
silver_productos = _silver("productos")
silver_facturas_venta = _silver("facturas_venta")
silver_usuarios = _silver("usuarios")
silver_cotizaciones = _silver("cotizaciones")
silver_pagos = _silver("pagos")
silver_facturas_compra = _silver("facturas_compra")
silver_ordenes_compra = _silver("ordenes_compra")
silver_notas_credito = _silver("notas_credito")
silver_notas_debito = _silver("notas_debito")
silver_categorias_productos = _silver("categorias_productos")
silver_bodegas = _silver("bodegas")
silver_centros_costo = _silver("centros_costo")
silver_impuestos = _silver("impuestos")
silver_terminos_pago = _silver("terminos_pago")
silver_retenciones = _silver("retenciones")
silver_cuentas_bancarias = _silver("cuentas_bancarias")

facturas_venta_items = _silver("facturas_venta_items")
facturas_venta_pagos_aplicados = _silver("facturas_venta_pagos_aplicados")
cotizaciones_items = _silver("cotizaciones_items")
notas_credito_items = _silver("notas_credito_items")
notas_credito_facturas_relacionadas = _silver("notas_credito_facturas_relacionadas")
facturas_compra_compras = _silver("facturas_compra_compras")
facturas_compra_pagos_aplicados = _silver("facturas_compra_pagos_aplicados")
ordenes_compra_compras = _silver("ordenes_compra_compras")
pagos_facturas_aplicadas = _silver("pagos_facturas_aplicadas")
productos_impuestos = _silver("productos_impuestos")
productos_subitems = _silver("productos_subitems")

facturas_venta_items_impuestos = _silver("facturas_venta_items_impuestos")
cotizaciones_items_impuestos = _silver("cotizaciones_items_impuestos")
notas_credito_items_impuestos = _silver("notas_credito_items_impuestos")
facturas_compra_compras_impuestos = _silver("facturas_compra_compras_impuestos")
ordenes_compra_compras_impuestos = _silver("ordenes_compra_compras_impuestos")
