"""First-level child tables (arrays inside headers) and second-level tax tables.

Child tables read the **bronze** header (its JSON text columns), not silver.
Each line keeps its tax array as raw JSON text in ``impuestos`` so the tax
tables are built from the line tables alone; the published line tables leave
that column out.  Nothing here shuffles: ``posexplode`` numbers the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.flatten import Field, explode_json_array, object_member_json

TAX_TEXT = "impuestos"


def _f(*items: tuple) -> tuple[Field, ...]:
    return tuple(Field(*it) for it in items)


@dataclass(frozen=True)
class ChildSpec:
    table: str
    header: str          # bronze header table
    parent_key: str      # output name of the header key
    array_column: str    # bronze JSON column holding the array
    fields: tuple[Field, ...]
    member: str | None = None   # array inside an object column (purchases.categories)
    has_taxes: bool = False     # line carries a tax array for a tax table


_LINE_TAX = Field(TAX_TEXT, "tax", "json")

_APPLIED_PAYMENT = _f(("pago_id", "id", "int"), ("numero_pago", "number"), ("prefijo", "prefix"),
                      ("fecha", "date"), ("estado", "status"), ("monto", "amount", "num"),
                      ("metodo_pago", "paymentMethod"), ("anotacion", "anotation"),
                      ("observaciones", "observations"))

CHILDREN: tuple[ChildSpec, ...] = (
    ChildSpec("facturas_venta_items", "facturas_venta", "factura_api_id", "items", _f(
        ("item_id", "id", "int"), ("nombre", "name"), ("unidad", "unit"), ("referencia", "reference"),
        ("tipo_item", "itemType"), ("descripcion", "description"), ("cantidad", "quantity", "num"),
        ("precio_unitario", "price", "num"), ("descuento_porcentaje", "discount", "disc_pct_sales"),
        ("descuento_monto", "discount", "disc_amount"), ("total", "total", "num"),
        ("tipo_descuento", "discountType"), ("id_item_remission", "idItemRemission")) + (_LINE_TAX,),
        has_taxes=True),
    ChildSpec("facturas_venta_pagos_aplicados", "facturas_venta", "factura_api_id", "pagos_aplicados",
              _APPLIED_PAYMENT),
    ChildSpec("cotizaciones_items", "cotizaciones", "cotizacion_api_id", "items", _f(
        ("item_id", "id", "int"), ("nombre", "name"), ("referencia", "reference"),
        ("descripcion", "description"), ("cantidad", "quantity", "num"), ("precio_unitario", "price", "num"),
        ("descuento_porcentaje", "discount", "disc_pct_sales"), ("total", "total", "num")) + (_LINE_TAX,),
        has_taxes=True),
    ChildSpec("notas_credito_items", "notas_credito", "nota_credito_api_id", "items", _f(
        ("item_id", "id", "int"), ("nombre", "name"), ("referencia", "reference"),
        ("descripcion", "description"), ("cantidad", "quantity", "num"), ("precio_unitario", "price", "num"),
        ("descuento_porcentaje", "discount", "disc_pct_sales"), ("subtotal", "subtotal", "num"),
        ("total", "total", "num")) + (_LINE_TAX,), has_taxes=True),
    ChildSpec("notas_credito_facturas_relacionadas", "notas_credito", "nota_credito_api_id",
              "facturas_relacionadas", _f(
        ("factura_id", "id", "int"), ("numero_factura", "number"), ("prefijo", "prefix"),
        ("numero_completo", "fullNumber"), ("fecha", "date"), ("fecha_vencimiento", "dueDate"),
        ("total_factura", "total", "num"), ("monto_aplicado", "amount", "num"), ("saldo", "balance", "num"))),
    ChildSpec("facturas_compra_compras", "facturas_compra", "factura_compra_api_id", "compras", _f(
        ("item_id", "id", "int"), ("nombre", "name"), ("cantidad", "quantity", "num"),
        ("precio_unitario", "price", "num"), ("descuento", "discount", "disc_pct_purchase"),
        ("subtotal", "subtotal", "num"), ("monto_impuesto", "taxAmount", "num"), ("total", "total", "num"),
        ("observaciones", "observations")) + (_LINE_TAX,), member="categories", has_taxes=True),
    ChildSpec("facturas_compra_pagos_aplicados", "facturas_compra", "factura_compra_api_id", "pagos_aplicados",
              _APPLIED_PAYMENT),
    ChildSpec("ordenes_compra_compras", "ordenes_compra", "orden_compra_api_id", "compras", _f(
        ("item_id", "id", "int"), ("nombre", "name"), ("cantidad", "quantity", "num"),
        ("precio_unitario", "price", "num"), ("descuento", "discount", "disc_pct_purchase"),
        ("total", "total", "num"), ("observaciones", "observations")) + (_LINE_TAX,),
        member="categories", has_taxes=True),
    ChildSpec("pagos_facturas_aplicadas", "pagos", "pago_api_id", "facturas_compra_aplicadas", _f(
        ("factura_id", "id", "int"), ("numero_factura", "number"), ("fecha", "date"),
        ("fecha_vencimiento", "dueDate"), ("total_factura", "total", "num"), ("monto_aplicado", "amount", "num"))),
    ChildSpec("productos_impuestos", "productos", "producto_api_id", "impuestos", _f(
        ("impuesto_id", "id", "raw"), ("nombre", "name"), ("tipo", "type"), ("porcentaje", "percentage"),
        ("estado", "status"), ("deducible", "deductible"), ("descripcion", "description"))),
    ChildSpec("productos_subitems", "productos", "producto_api_id", "subitems", _f(
        ("cantidad", "quantity", "num"), ("precio", "price", "num"), ("subitem_id", "item.id", "raw"),
        ("nombre", "item.name"), ("tipo", "item.type"), ("estado", "item.status"),
        ("referencia", "item.reference"), ("descripcion", "item.description"),
        ("stock_disponible", "item.inventory.availableQuantity", "num"), ("unidad", "item.inventory.unit"),
        ("costo_unitario", "item.inventory.unitCost", "num"))),
)
CHILD_BY_TABLE = {c.table: c for c in CHILDREN}


def lines_json(spec: ChildSpec) -> Column:
    """The array of a bronze header that holds the lines, as JSON text."""
    source = F.col(spec.array_column)
    return object_member_json(source, spec.member) if spec.member else source


def child_lines(bronze_header: DataFrame, spec: ChildSpec | str) -> DataFrame:
    """Child rows of a bronze header, including the internal tax text column."""
    spec = CHILD_BY_TABLE[spec] if isinstance(spec, str) else spec
    return explode_json_array(bronze_header, [F.col("id").alias(spec.parent_key)], lines_json(spec), spec.fields)


def child_table(bronze_header: DataFrame, spec: ChildSpec | str) -> DataFrame:
    """The published child table (no JSON columns)."""
    df = child_lines(bronze_header, spec)
    return df.drop(TAX_TEXT) if TAX_TEXT in df.columns else df


# ------------------------------------------------------------------ taxes

@dataclass(frozen=True)
class TaxSpec:
    table: str
    lines: str           # child table whose lines carry the taxes
    deductible: bool


TAXES: tuple[TaxSpec, ...] = (
    TaxSpec("facturas_venta_items_impuestos", "facturas_venta_items", False),
    TaxSpec("cotizaciones_items_impuestos", "cotizaciones_items", True),
    TaxSpec("notas_credito_items_impuestos", "notas_credito_items", False),
    TaxSpec("facturas_compra_compras_impuestos", "facturas_compra_compras", True),
    TaxSpec("ordenes_compra_compras_impuestos", "ordenes_compra_compras", True),
)
TAX_BY_TABLE = {t.table: t for t in TAXES}


def tax_fields(deductible: bool) -> tuple[Field, ...]:
    head = _f(("impuesto_id", "id", "raw"), ("nombre", "name"), ("tipo", "type"), ("monto", "amount", "num"),
              ("porcentaje", "percentage"), ("estado", "status"))
    tail = _f(("descripcion", "description"))
    return head + (_f(("deducible", "deductible", "strict_bool")) if deductible else ()) + tail


def tax_table(lines: DataFrame, spec: TaxSpec | str) -> DataFrame:
    """Second-level rows: one per tax of each line, keyed by (parent, item_linea, impuesto_linea)."""
    spec = TAX_BY_TABLE[spec] if isinstance(spec, str) else spec
    parent = CHILD_BY_TABLE[spec.lines].parent_key
    return explode_json_array(lines, [F.col(parent), F.col("linea").alias("item_linea")], F.col(TAX_TEXT),
                              tax_fields(spec.deductible), position_name="impuesto_linea")
