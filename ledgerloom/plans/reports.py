"""Business and data-quality reports over silver tables.

Every report aggregates before it joins: fact tables are reduced per key with
map-side partial aggregation, and only the reduced rows meet dimension
tables.  That keeps hot keys (the walk-in customer, the best-selling
products) from becoming skewed join partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.cleanse import PLACEHOLDER_TAX_ID
from ledgerloom.operators import integrity as I
from ledgerloom.sources.landing import union_all

SUM = "decimal(28,6)"
VOID = "void"


def _sum0(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0)).cast(SUM)


def not_void(estado: str = "estado") -> Column:
    """'Not void': estado is not exactly 'void'; a NULL estado counts as not void."""
    return F.coalesce(F.col(estado) != VOID, F.lit(True))


def month_of(c: str) -> Column:
    return F.trunc(F.col(c), "month")


def repaired_key(facts: DataFrame, column: str, parent: DataFrame, parent_col: str = "api_id",
                 extra: list[Column] | None = None) -> DataFrame:
    """Joins reduced facts to their parent on ``column``; keys with no parent
    become NULL (the effect of orphan repair), parent columns ``extra`` ride along."""
    p = parent.select(F.col(parent_col).alias("_pk"), *(extra or []))
    joined = facts.join(p, F.col(column) == F.col("_pk"), "left")
    return joined.withColumn(column, F.when(F.col("_pk").isNotNull(), F.col(column))).drop("_pk")


# ------------------------------------------------------------------ profiles

def contact_profile(contactos: DataFrame) -> DataFrame:
    return contactos.agg(
        F.count_if(F.col("es_cliente")).alias("clientes"),
        F.count_if(F.col("es_proveedor")).alias("proveedores"),
        F.count_if(F.col("rnc") == PLACEHOLDER_TAX_ID).alias("sin_rnc"),
        F.count("dir_municipio").alias("con_municipio"),
        F.count("limite_credito").alias("con_credito"))


def quotes_by_status(cotizaciones: DataFrame) -> DataFrame:
    return (cotizaciones.groupBy("estado").agg(F.count(F.lit(1)).alias("n"), _sum0("total").alias("total"))
            .orderBy(F.desc("n"), F.asc_nulls_last("estado")))


def payments_by_type(pagos: DataFrame) -> DataFrame:
    return (pagos.groupBy("tipo").agg(F.count(F.lit(1)).alias("n"), _sum0("monto").alias("monto"))
            .orderBy(F.asc_nulls_last("tipo")))


def invoices_by_status(facturas: DataFrame) -> DataFrame:
    """Per status plus a grand total (``is_total``), in one rollup pass."""
    return (facturas.rollup("estado").agg(F.count(F.lit(1)).alias("n"), _sum0("total").alias("total"),
                                          F.grouping("estado").alias("_g"))
            .select("estado", (F.col("_g") == 1).alias("is_total"), "n", "total"))


def business_kpis(t: dict[str, DataFrame]) -> DataFrame:
    """Ten headline figures as ``(kpi, value)`` rows; one aggregate per table."""
    count = F.count(F.lit(1)).cast(SUM)
    parts = [
        t["contactos"].agg(count.alias("contactos"), F.count_if(F.col("es_cliente")).cast(SUM).alias("clientes"),
                           F.count_if(F.col("es_proveedor")).cast(SUM).alias("proveedores")),
        t["productos"].agg(count.alias("productos")),
        t["facturas_venta"].agg(count.alias("facturas_emitidas"), _sum0("total").alias("monto_facturado")),
        t["cotizaciones"].agg(_sum0("total").alias("monto_cotizado")),
        t["pagos"].agg(_sum0("monto").alias("flujo_pagos")),
        t["facturas_compra"].agg(count.alias("facturas_compra")),
        t["ordenes_compra"].agg(count.alias("ordenes_compra")),
    ]
    return union_all([p.unpivot([], p.columns, "kpi", "value") for p in parts]).select(
        "kpi", F.col("value").cast(SUM).alias("value"))


def data_quality_summary(spark: SparkSession, t: dict[str, DataFrame], bronze_contactos: DataFrame) -> DataFrame:
    """Placeholder tax ids, orphan references per relation, unusable phones."""
    rows = {name: t[name].agg(F.count(F.lit(1)).alias("table_rows")).withColumn("table_name", F.lit(name))
            for name in {r.child for r in I.REFERENCES} | {"contactos"}}
    sizes = union_all(list(rows.values()))
    rnc = t["contactos"].agg(F.count_if(F.col("rnc") == PLACEHOLDER_TAX_ID).alias("rows")).select(
        F.lit("rnc_placeholder").alias("issue"), F.lit("contactos").alias("table_name"), "rows")
    first_phone = F.coalesce(F.col("telefono_principal"), F.col("celular"))
    silver_phone = t["contactos"].select(F.col("api_id").alias("id"), "telefono")
    phones = (bronze_contactos.select("id", first_phone.alias("raw")).join(silver_phone, "id")
              .agg(F.count_if(F.col("raw").isNotNull() & F.col("telefono").isNull()).alias("rows"))
              .select(F.lit("telefono_invalido").alias("issue"), F.lit("contactos").alias("table_name"), "rows"))
    orphans = I.orphan_audit(spark, t).select(
        F.concat(F.lit("orphan:"), F.col("child_table"), F.lit("."), F.col("column_name")).alias("issue"),
        F.col("child_table").alias("table_name"), F.col("orphans").alias("rows"))
    issues = union_all([rnc, orphans, phones])
    return (issues.join(sizes, "table_name", "left")
            .select("issue", "table_name", F.col("rows").cast("long").alias("rows"),
                    F.when(F.col("table_rows") > 0, F.col("rows") / F.col("table_rows")).cast("double")
                    .alias("share")))


# ------------------------------------------------------------------ invoices

def invoice_line_consistency(facturas: DataFrame, items: DataFrame, item_taxes: DataFrame) -> DataFrame:
    lines = items.groupBy("factura_api_id").agg(F.count(F.lit(1)).alias("lines"), _sum0("total").alias("lines_total"))
    taxes = item_taxes.groupBy("factura_api_id").agg(_sum0("monto").alias("lines_tax"))
    h = facturas.select("api_id", "num_items", F.col("total").alias("header_total"),
                        F.col("impuesto_monto").alias("header_tax"))
    j = (h.join(lines, h.api_id == lines.factura_api_id, "left").drop("factura_api_id")
          .join(taxes, h.api_id == taxes.factura_api_id, "left").drop("factura_api_id"))
    lines_n = F.coalesce(F.col("lines"), F.lit(0)).cast("long")
    lt = F.coalesce(F.col("lines_total"), F.lit(0)).cast(SUM)
    tx = F.coalesce(F.col("lines_tax"), F.lit(0)).cast(SUM)
    return j.select(
        "api_id", "num_items", lines_n.alias("lines"), lt.alias("lines_total"), "header_total",
        tx.alias("lines_tax"), "header_tax", (lines_n == F.col("num_items")).alias("count_ok"),
        (F.col("header_total").isNotNull() & (F.abs(F.col("header_total") - lt) <= 0.01)).alias("total_ok"),
        (F.col("header_tax").isNotNull() & (F.abs(F.col("header_tax") - tx) <= 0.01)).alias("tax_ok"))


def against_applied(docs: DataFrame, paid: str, applied: DataFrame, parent: str, other_id: str, amount: str,
                    others: DataFrame, names: tuple[str, str]) -> DataFrame:
    """Per document: its ``paid`` amount against the sum of its ``applied`` rows.

    ``names`` are the columns for the number of applied rows and for those whose
    ``other_id`` is missing from ``others``.  Documents without applied rows stay."""
    n, unknown = names
    known = others.select(F.col("api_id").alias("_id")).distinct().withColumn("_known", F.lit(True))
    per = (applied.join(known, F.col(other_id).cast("string") == F.col("_id"), "left").groupBy(F.col(parent).alias("_parent"))
           .agg(F.count(F.lit(1)).alias(n), _sum0(amount).alias("applied_amount"), F.count_if(F.col("_known").isNull()).alias(unknown)))
    total = F.coalesce(F.col("applied_amount"), F.lit(0)).cast(SUM)
    return docs.select("api_id", paid).join(per, F.col("api_id") == F.col("_parent"), "left").select(
        "api_id", paid, F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n), total.alias("applied_amount"),
        (F.col(paid) - total).cast(SUM).alias("difference"), F.coalesce(F.col(unknown), F.lit(0)).cast("long").alias(unknown))


def invoice_payment_reconciliation(facturas: DataFrame, applied: DataFrame, pagos: DataFrame) -> DataFrame:
    return against_applied(facturas, "total_pagado", applied, "factura_api_id", "pago_id", "monto", pagos,
                           ("applied_n", "unknown_payments"))


def bill_payment_reconciliation(bills: DataFrame, applied: DataFrame, pagos: DataFrame) -> DataFrame:
    return against_applied(bills, "total_pagado", applied, "factura_compra_api_id", "pago_id", "monto", pagos,
                           ("applied_n", "unknown_payments"))


def payment_application_check(pagos: DataFrame, applied: DataFrame, bills: DataFrame) -> DataFrame:
    """Outgoing payments against the purchase bills they settle."""
    return against_applied(pagos.where(F.col("tipo") == "out"), "monto", applied, "pago_api_id", "factura_id",
                           "monto_aplicado", bills, ("bills_n", "unknown_bills"))


AGING_BUCKETS = ("corriente", "d1_30", "d31_60", "d61_90", "d90_plus", "no_date")


def aging(docs: DataFrame, party_col: str, contactos: DataFrame, as_of: dt.date, count_name: str) -> DataFrame:
    """Open balances (estado exactly 'open', saldo > 0) per party in overdue buckets."""
    open_docs = docs.where((F.col("estado") == "open") & (F.col("saldo") > 0))
    due = F.coalesce(F.col("fecha_vencimiento"), F.col("fecha"))
    days = F.datediff(F.lit(as_of), due)
    bucket = (F.when(due.isNull(), "no_date").when(days <= 0, "corriente").when(days <= 30, "d1_30")
              .when(days <= 60, "d31_60").when(days <= 90, "d61_90").otherwise("d90_plus"))
    per_party = (open_docs.groupBy(party_col)
                 .agg(*[F.sum(F.when(bucket == b, F.col("saldo"))).alias(b) for b in AGING_BUCKETS],
                      F.count(F.lit(1)).alias(count_name)))
    named = repaired_key(per_party, party_col, contactos, extra=[F.col("nombre")])
    out = named.groupBy(party_col).agg(F.first("nombre", ignorenulls=True).alias("nombre"),
                                       *[_sum0(b).alias(b) for b in AGING_BUCKETS],
                                       F.sum(count_name).cast("long").alias(count_name))
    total = sum((F.col(b) for b in AGING_BUCKETS[1:]), F.col(AGING_BUCKETS[0]))
    return out.select(party_col, F.when(F.col(party_col).isNotNull(), F.col("nombre")).alias("nombre"),
                      *AGING_BUCKETS, total.cast(SUM).alias("total"), count_name)


# ------------------------------------------------------------------ sales

def monthly_sales(facturas: DataFrame) -> DataFrame:
    nv = not_void()
    return facturas.groupBy(month_of("fecha").alias("month")).agg(
        F.count_if(nv).alias("invoices"),
        _sum0(F.when(nv, F.col("subtotal"))).alias("subtotal"),
        _sum0(F.when(nv, F.col("impuesto_monto"))).alias("impuesto"),
        _sum0(F.when(nv, F.col("total"))).alias("total"),
        F.count_if(F.col("estado") == VOID).alias("void_invoices"))


def top_products_by_revenue(facturas: DataFrame, items: DataFrame, productos: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` products by line revenue on non-void invoices (a top-k report)."""
    live = facturas.where(not_void()).select(F.col("api_id").alias("factura_api_id"))
    lines = items.where(F.col("item_id").isNotNull()).join(live, "factura_api_id", "left_semi")
    per = lines.groupBy("item_id").agg(F.sum("total").cast(SUM).alias("revenue"),
                                       F.sum("cantidad").cast(SUM).alias("quantity"),
                                       F.count(F.lit(1)).alias("lines"))
    top = per.orderBy(F.desc_nulls_last("revenue"), F.asc("item_id")).limit(k)
    names = productos.select(F.col("api_id").alias("_pid"), "nombre")
    from pyspark.sql.window import Window
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc_nulls_last("revenue"), F.asc("item_id"))).cast("int"))
    return (ranked.join(names, F.col("item_id").cast("string") == F.col("_pid"), "left")
            .select("rank", "item_id", "nombre", "revenue", "quantity", "lines"))


def bank_account_flows(pagos: DataFrame, cuentas: DataFrame) -> DataFrame:
    live = pagos.where(not_void())
    per = live.groupBy("cuenta_bancaria_id").agg(
        F.sum(F.when(F.col("tipo") == "in", F.col("monto"))).alias("inflow"),
        F.sum(F.when(F.col("tipo") == "out", F.col("monto"))).alias("outflow"),
        F.count(F.lit(1)).alias("payments"))
    named = repaired_key(per, "cuenta_bancaria_id", cuentas, extra=[F.col("nombre"), F.col("saldo_inicial")])
    out = named.groupBy("cuenta_bancaria_id").agg(
        F.first("nombre", ignorenulls=True).alias("nombre"), F.first("saldo_inicial", ignorenulls=True).alias("saldo_inicial"),
        _sum0("inflow").alias("inflow"), _sum0("outflow").alias("outflow"), F.sum("payments").cast("long").alias("payments"))
    return out.select("cuenta_bancaria_id", "nombre", "saldo_inicial", "inflow", "outflow",
                      (F.coalesce(F.col("saldo_inicial"), F.lit(0)) + F.col("inflow") - F.col("outflow"))
                      .cast(SUM).alias("saldo_final"), "payments")


def quote_conversion_by_seller(cotizaciones: DataFrame, usuarios: DataFrame) -> DataFrame:
    per = cotizaciones.groupBy("vendedor_api_id").agg(F.count(F.lit(1)).alias("quotes"),
                                                      F.count_if(F.col("estado") == "billed").alias("billed"))
    named = repaired_key(per, "vendedor_api_id", usuarios, extra=[F.col("nombre_completo")])
    out = named.groupBy("vendedor_api_id").agg(F.first("nombre_completo", ignorenulls=True).alias("nombre_completo"),
                                               F.sum("quotes").cast("long").alias("quotes"),
                                               F.sum("billed").cast("long").alias("billed"))
    return out.select("vendedor_api_id", "nombre_completo", "quotes", "billed",
                      (F.col("billed") / F.col("quotes")).cast("double").alias("rate"))


def sales_by_seller(facturas: DataFrame, usuarios: DataFrame, contactos: DataFrame) -> DataFrame:
    per = (facturas.where(not_void()).groupBy("vendedor_api_id", "cliente_api_id")
           .agg(F.count(F.lit(1)).alias("invoices"), F.sum("total").alias("total")))
    per = repaired_key(per, "cliente_api_id", contactos)
    named = repaired_key(per, "vendedor_api_id", usuarios, extra=[F.col("nombre_completo")])
    return named.groupBy("vendedor_api_id").agg(
        F.first("nombre_completo", ignorenulls=True).alias("nombre_completo"),
        F.sum("invoices").cast("long").alias("invoices"), _sum0("total").alias("total"),
        F.countDistinct("cliente_api_id").alias("clients"))


def itbis_monthly_position(facturas: DataFrame, sale_taxes: DataFrame, bills: DataFrame,
                           bill_taxes: DataFrame) -> DataFrame:
    def side(headers: DataFrame, taxes: DataFrame, parent: str, name: str) -> DataFrame:
        per = (taxes.where(F.col("tipo") == "ITBIS").groupBy(parent).agg(F.sum("monto").alias("m")))
        h = headers.where(not_void()).select(F.col("api_id").alias(parent), month_of("fecha").alias("month"))
        return per.join(h, parent).groupBy("month").agg(_sum0("m").alias(name))
    v = side(facturas, sale_taxes, "factura_api_id", "itbis_ventas")
    c = side(bills, bill_taxes, "factura_compra_api_id", "itbis_compras")
    j = v.join(c, v["month"].eqNullSafe(c["month"]), "full")
    ventas = F.coalesce(v["itbis_ventas"], F.lit(0)).cast(SUM)
    compras = F.coalesce(c["itbis_compras"], F.lit(0)).cast(SUM)
    return j.select(F.coalesce(v["month"], c["month"]).alias("month"), ventas.alias("itbis_ventas"),
                    compras.alias("itbis_compras"), (ventas - compras).cast(SUM).alias("itbis_neto"))


def credit_note_applications(related: DataFrame, facturas: DataFrame) -> DataFrame:
    per = (related.where(F.col("factura_id").isNotNull()).groupBy("factura_id")
           .agg(F.countDistinct("nota_credito_api_id").alias("notes"), F.sum("monto_aplicado").cast(SUM).alias("applied")))
    inv = facturas.select(F.col("api_id").alias("_fid"), F.col("total").alias("invoice_total"), "saldo")
    j = per.join(inv, F.col("factura_id").cast("string") == F.col("_fid"), "left")
    found = F.col("_fid").isNotNull()
    return j.select("factura_id", "notes", "applied", found.alias("found"), "invoice_total", "saldo",
                    (found & (F.col("applied") > F.col("invoice_total"))).alias("over_credited"))


def client_statement(contactos: DataFrame, facturas: DataFrame, notas: DataFrame, pagos: DataFrame) -> DataFrame:
    inv = facturas.groupBy(F.col("cliente_api_id").alias("k")).agg(
        F.sum(F.when(not_void(), F.col("total"))).alias("invoiced"),
        F.sum(F.when(F.col("estado") == "open", F.col("saldo"))).alias("open_balance"))
    cred = notas.groupBy(F.col("cliente_api_id").alias("k")).agg(F.sum("total").alias("credited"))
    rec = (pagos.where(not_void() & (F.col("tipo") == "in")).groupBy(F.col("contacto_api_id").alias("k"))
           .agg(F.sum("monto").alias("received")))
    base = contactos.select("api_id", "nombre")
    for part in (inv, cred, rec):
        base = base.join(part, base.api_id == part.k, "left").drop("k")

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast(SUM).alias(c)

    return base.select("api_id", "nombre", z("invoiced"), z("credited"), z("received"), z("open_balance"))


def products_bought_together(facturas: DataFrame, items: DataFrame, productos: DataFrame, min_invoices: int) -> DataFrame:
    """Pairs of products on at least ``min_invoices`` live invoices, and how much more often than chance they meet.

    Products on fewer invoices are left before pairs are formed; pairs form within an invoice and are
    counted where they arise."""
    live = facturas.where(not_void()).select(F.col("api_id").alias("factura_api_id"))
    bought = items.where("item_id IS NOT NULL").join(live, "factura_api_id", "left_semi").select("factura_api_id", "item_id").distinct()
    per_item = bought.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    common = per_item.where(F.col("n") >= min_invoices)
    baskets = (bought.join(common, "item_id", "left_semi").groupBy("factura_api_id").agg(F.sort_array(F.collect_list("item_id")).alias("basket"))
               .select(F.posexplode("basket").alias("at", "item_a"), "basket"))
    pairs = (baskets.select("item_a", F.explode(F.slice("basket", F.col("at") + 2, F.greatest(F.size("basket") - F.col("at") - 1, F.lit(0)))).alias("item_b"))
             .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("together")).where(F.col("together") >= min_invoices))
    named = common.join(productos.select(F.col("api_id").alias("_id"), "nombre"), F.col("item_id").cast("string") == F.col("_id"), "left")
    for side in ("a", "b"):
        pairs = pairs.join(named.select(F.col("item_id").alias(f"item_{side}"), F.col("nombre").alias(f"nombre_{side}"), F.col("n").alias(f"invoices_{side}")), f"item_{side}")
    total = bought.agg(F.countDistinct("factura_api_id").alias("_all"))
    lift = F.col("together") * F.col("_all") / (F.col("invoices_a").cast("double") * F.col("invoices_b"))
    return pairs.join(F.broadcast(total)).select("item_a", "item_b", "nombre_a", "nombre_b", "together", "invoices_a", "invoices_b", lift.alias("lift"))
