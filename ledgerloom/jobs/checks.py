"""Integrity and report jobs over the silver layer: ``(spark, landing_folder) -> DataFrame``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import integrity as I
from ledgerloom.plans import reports as R
from ledgerloom.plans import silver_children as SC
from ledgerloom.plans.lake import HEADER_TABLES, Lake
from ledgerloom.sources.landing import union_all


def _needed(relations=I.REFERENCES) -> list[str]:
    return sorted({r.child for r in relations} | {r.parent for r in relations})


def reference_columns(relations=I.REFERENCES) -> dict[str, list[str]]:
    """Columns of each table that the declared references read."""
    cols: dict[str, list[str]] = {}
    for r in relations:
        cols.setdefault(r.child, []).append(r.column)
        cols.setdefault(r.parent, []).append(r.parent_column)
    return cols


def orphan_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per declared reference whose non-NULL key has no parent row."""
    lake = Lake(spark, folder)
    return I.orphan_audit(spark, lake.narrow(reference_columns()))


def silver_keys() -> dict[str, list[str]]:
    """Primary key columns of the 33 silver tables."""
    keys = {t: ["api_id"] for t in HEADER_TABLES}
    for c in SC.CHILDREN:
        keys[c.table] = [c.parent_key, "linea"]
    for t in SC.TAXES:
        keys[t.table] = [SC.CHILD_BY_TABLE[t.lines].parent_key, "item_linea", "impuesto_linea"]
    return keys


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """NULL or duplicated keys in every silver table (empty on a correct build)."""
    lake = Lake(spark, folder)
    return I.primary_key_violations(lake.narrow(silver_keys()), silver_keys())


def structural_links() -> list[I.Link]:
    """Child-to-header and tax-to-line links of the flattened tables."""
    links = []
    for c in SC.CHILDREN:
        links.append(I.Link(f"{c.table}.{c.parent_key}→{c.header}", c.table, (c.parent_key,), c.header, ("api_id",)))
    for t in SC.TAXES:
        p = SC.CHILD_BY_TABLE[t.lines].parent_key
        links.append(I.Link(f"{t.table}.{p}→{t.lines}", t.table, (p, "item_linea"), t.lines, (p, "linea")))
    return links


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Each orphan key value per reference, child-to-header and tax-to-line link."""
    lake = Lake(spark, folder)
    links = [I.Link(r.label, r.child, (r.column,), r.parent, (r.parent_column,)) for r in I.REFERENCES]
    links += structural_links()
    cols: dict[str, list[str]] = {}
    for ln in links:
        cols.setdefault(ln.child, []).extend(ln.child_cols)
        cols.setdefault(ln.parent, []).extend(ln.parent_cols)
    return I.foreign_key_violations(lake.narrow(cols), links)


# ------------------------------------------------------------------ reports

def contact_profile(spark: SparkSession, folder: str) -> DataFrame:
    return R.contact_profile(Lake(spark, folder).silver("contactos"))


def quotes_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return R.quotes_by_status(Lake(spark, folder).silver("cotizaciones"))


def payments_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return R.payments_by_type(Lake(spark, folder).silver("pagos"))


def invoices_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return R.invoices_by_status(Lake(spark, folder).silver("facturas_venta"))


def business_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return R.business_kpis(Lake(spark, folder).silver_tables(
        ["contactos", "productos", "facturas_venta", "cotizaciones", "pagos", "facturas_compra", "ordenes_compra"]))


def data_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    lake = Lake(spark, folder)
    cols = reference_columns()
    cols["contactos"] = cols["contactos"] + ["rnc", "telefono"]
    return R.data_quality_summary(spark, lake.narrow(cols), lake.bronze("contactos"))


def invoice_line_consistency(spark: SparkSession, folder: str) -> DataFrame:
    lake = Lake(spark, folder)
    return R.invoice_line_consistency(lake.silver("facturas_venta"), lake.silver("facturas_venta_items"),
                                      lake.silver("facturas_venta_items_impuestos"))


def invoice_payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    lake = Lake(spark, folder)
    return R.invoice_payment_reconciliation(lake.silver("facturas_venta"),
                                            lake.silver("facturas_venta_pagos_aplicados"), lake.silver("pagos"))


def bill_payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    lake = Lake(spark, folder)
    return R.bill_payment_reconciliation(lake.silver("facturas_compra"), lake.silver("facturas_compra_pagos_aplicados"),
                                         lake.silver("pagos"))


def payment_application_check(spark: SparkSession, folder: str) -> DataFrame:
    """Outgoing payments whose amount differs from the bills they settle, or that settle unknown bills."""
    lake = Lake(spark, folder)
    return R.payment_application_check(lake.silver("pagos"), lake.silver("pagos_facturas_aplicadas"), lake.silver("facturas_compra"))


def receivables_aging(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    lake = Lake(spark, folder)
    out = R.aging(lake.silver("facturas_venta"), "cliente_api_id", lake.silver("contactos"), as_of, "invoices")
    return out


def payables_aging(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    lake = Lake(spark, folder)
    return R.aging(lake.silver("facturas_compra"), "proveedor_api_id", lake.silver("contactos"), as_of, "bills")


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return R.monthly_sales(Lake(spark, folder).silver("facturas_venta"))


def top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    lake = Lake(spark, folder)
    return R.top_products_by_revenue(lake.silver("facturas_venta"), lake.silver("facturas_venta_items"),
                                     lake.silver("productos"))


def bank_account_flows(spark: SparkSession, folder: str) -> DataFrame:
    lake = Lake(spark, folder)
    return R.bank_account_flows(lake.silver("pagos"), lake.silver("cuentas_bancarias"))


def quote_conversion_by_seller(spark: SparkSession, folder: str) -> DataFrame:
    lake = Lake(spark, folder)
    return R.quote_conversion_by_seller(lake.silver("cotizaciones"), lake.silver("usuarios"))


def sales_by_seller(spark: SparkSession, folder: str) -> DataFrame:
    lake = Lake(spark, folder)
    return R.sales_by_seller(lake.silver("facturas_venta"), lake.silver("usuarios"), lake.silver("contactos"))


def itbis_monthly_position(spark: SparkSession, folder: str) -> DataFrame:
    lake = Lake(spark, folder)
    return R.itbis_monthly_position(lake.silver("facturas_venta"), lake.silver("facturas_venta_items_impuestos"),
                                    lake.silver("facturas_compra"), lake.silver("facturas_compra_compras_impuestos"))


def credit_note_applications(spark: SparkSession, folder: str) -> DataFrame:
    lake = Lake(spark, folder)
    return R.credit_note_applications(lake.silver("notas_credito_facturas_relacionadas"),
                                      lake.silver("facturas_venta"))


def client_statement(spark: SparkSession, folder: str) -> DataFrame:
    lake = Lake(spark, folder)
    return R.client_statement(lake.silver("contactos"), lake.silver("facturas_venta"), lake.silver("notas_credito"),
                              lake.silver("pagos"))

