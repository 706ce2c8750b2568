"""Silver header and catalog tables: one cleaned row per bronze row.

Every builder is a pure ``bronze DataFrame -> silver DataFrame`` projection:
no joins, no shuffles, no row filters.  ``id`` becomes ``api_id`` and
``sincronizado_en`` becomes ``api_sync_at``.  Catalog tables are typed from
catalog records first (see ``plans.bronze``), so every builder reads a typed
bronze table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerloom.functions import cleanse as C
from ledgerloom.functions import json_values as J

KEY = "id AS api_id"
SYNC = "sincronizado_en AS api_sync_at"


def _as(expr: str, name: str) -> str:
    return f"{expr} AS {name}"


def contactos(b: DataFrame) -> DataFrame:
    ident = ("number", "type")
    addr = ("description", "municipality", "province", "country")
    return b.selectExpr(
        KEY, _as(C.trim_spaces("nombre"), "nombre"),
        _as(C.default_tax_id(C.json_field("identificacion", "number", ident)), "rnc"),
        _as(C.json_field("identificacion", "type", ident), "tipo_identificacion"),
        _as(C.role_flag("tipo", "client"), "es_cliente"), _as(C.role_flag("tipo", "provider"), "es_proveedor"),
        "correo AS email", _as(C.normalize_phone("telefono_principal", "celular"), "telefono"),
        _as(C.trimmed_or_null(C.json_field("direccion", "description", addr)), "dir_descripcion"),
        _as(C.trimmed_or_null(C.json_field("direccion", "municipality", addr)), "dir_municipio"),
        _as(C.trimmed_or_null(C.json_field("direccion", "province", addr)), "dir_provincia"),
        _as(C.trimmed_or_null(C.json_field("direccion", "country", addr)), "dir_pais"),
        "limite_credito", "lista_precio_id", "vendedor_id", "termino_pago_id", "uuid",
        "fecha_creacion", "fecha_actualizacion", "estado", SYNC)


def productos(b: DataFrame) -> DataFrame:
    inv = ("unitCost", "availableQuantity", "unit")
    is_list = "startswith(ltrim(precio), '[')"
    zero = f"CAST(0 AS {J.DECIMAL})"
    return b.selectExpr(
        KEY, _as(f"substring({C.trim_spaces('nombre')}, 1, 80)", "nombre"), "descripcion", "tipo", "tipo_item",
        "estado", _as(C.trimmed_or_null(C.json_field("referencia", "reference", ("reference",))), "referencia"),
        _as(f"coalesce(CASE WHEN {is_list} THEN {C.first_price('precio', 'true')} END, {zero})", "precio_1"),
        _as(f"CASE WHEN {is_list} THEN {C.first_price('precio', 'false')} END", "precio_2"),
        _as(f"coalesce({J.text_numeric(C.json_field('inventario', 'unitCost', inv))}, {zero})", "costo"),
        _as(J.text_numeric(C.json_field("inventario", "availableQuantity", inv)), "stock_disponible"),
        _as(C.trimmed_or_null(C.json_field("inventario", "unit", inv)), "unidad"),
        _as(C.any_tax_of_type("impuestos", "ITBIS"), "tiene_itbis"), "categoria_id", SYNC)


def facturas_venta(b: DataFrame) -> DataFrame:
    return b.selectExpr(
        KEY, "numero AS ncf", "cliente_id AS cliente_api_id", "vendedor_id AS vendedor_api_id", "fecha",
        "fecha_vencimiento", "estado", "subtotal", "subtotal_con_descuento",
        _as(J.json_number_or_null("descuento"), "descuento_monto"),
        _as(J.json_number_or_null("impuesto"), "impuesto_monto"), "total", "total_pagado", "saldo",
        "metodo_pago", "tipo_pago", "tipo_ingreso", "bodega_id", "centro_costo_id", "lista_precio_id",
        "termino_pago_id", "plantilla_numeracion_id", "observaciones",
        _as(J.json_array_length_or_zero("items"), "num_items"), SYNC)


def usuarios(b: DataFrame) -> DataFrame:
    return b.selectExpr(
        KEY, _as(C.trim_spaces("nombre"), "nombre"), _as(C.trim_spaces("apellido"), "apellido"),
        _as(C.full_name("nombre", "apellido"), "nombre_completo"), "correo AS email", "nombre_usuario",
        _as(C.object_name_or_json("rol"), "rol"), "cargo", _as(C.digits_only(C.trim_spaces("telefono")), "telefono"),
        _as(C.trimmed_or_null("codigo_telefono"), "codigo_telefono"), "idioma", "estado", SYNC)


def cotizaciones(b: DataFrame) -> DataFrame:
    cur = ("code", "symbol", "exchangeRate")
    return b.selectExpr(
        KEY, "numero", "cliente_id AS cliente_api_id", "vendedor_id AS vendedor_api_id", "fecha",
        "fecha_vencimiento", "estado", _as(C.json_field("moneda", "code", cur), "moneda_codigo"),
        _as(C.json_field("moneda", "symbol", cur), "moneda_simbolo"),
        _as(f"coalesce({J.text_numeric(C.json_field('moneda', 'exchangeRate', cur))}, CAST(1 AS {J.DECIMAL}))",
            "tasa_cambio"),
        "total", "bodega_id", "centro_costo_id", "lista_precio_id", "plantilla_numeracion_id", "observaciones",
        _as(J.json_array_length_or_zero("items"), "num_items"), SYNC)


def pagos(b: DataFrame) -> DataFrame:
    return b.selectExpr(
        KEY, "numero", "tipo", "fecha", "monto", "estado", "metodo_pago", "cliente_id AS contacto_api_id",
        "cuenta_bancaria_id", "centro_costo_id", "plantilla_numeracion_id", "observaciones", SYNC)


def facturas_compra(b: DataFrame) -> DataFrame:
    return b.selectExpr(
        KEY, "proveedor_id AS proveedor_api_id", "fecha", "fecha_vencimiento", "estado", "total", "total_pagado",
        "saldo", "bodega_id", "centro_costo_id", "sujeta_proporcionalidad", "observaciones",
        _as(J.json_array_length_or_zero("compras"), "num_items"), SYNC)


def ordenes_compra(b: DataFrame) -> DataFrame:
    return b.selectExpr(
        KEY, "proveedor_id AS proveedor_api_id", "fecha", "fecha_entrega", "estado", "subtotal", "total",
        "bodega_id", "centro_costo_id", "observaciones", _as(J.json_array_length_or_zero("compras"), "num_items"),
        SYNC)


def notas_credito(b: DataFrame) -> DataFrame:
    return b.selectExpr(
        KEY, "cliente_id AS cliente_api_id", "fecha", "estado", "subtotal",
        _as(J.json_number_or_null("descuento"), "descuento_monto"),
        _as(J.json_number_or_null("impuesto"), "impuesto_monto"), "total", "total_aplicado", "bodega_id",
        "centro_costo_id", "observaciones", SYNC)


def notas_debito(b: DataFrame) -> DataFrame:
    return b.selectExpr(
        KEY, "cliente_id AS cliente_api_id", "fecha", "tipo", "estado_emision AS estado", "total", "saldo",
        "total_aplicado", "bodega_id", "centro_costo_id", "observaciones", SYNC)


def categorias_productos(b: DataFrame) -> DataFrame:
    return b.selectExpr(KEY, _as(C.trim_spaces("nombre"), "nombre"), "descripcion", "estado", SYNC)


def bodegas(b: DataFrame) -> DataFrame:
    return b.selectExpr(KEY, _as(C.trim_spaces("nombre"), "nombre"), "es_principal", "centro_costo_id", "estado",
                        SYNC)


def centros_costo(b: DataFrame) -> DataFrame:
    return b.selectExpr(KEY, "codigo", _as(C.trim_spaces("nombre"), "nombre"), "descripcion", "estado", SYNC)


def impuestos(b: DataFrame) -> DataFrame:
    return b.selectExpr(KEY, _as(C.trim_spaces("nombre"), "nombre"), "porcentaje", "tipo", "estado", SYNC)


def terminos_pago(b: DataFrame) -> DataFrame:
    return b.selectExpr(KEY, _as(C.trim_spaces("nombre"), "nombre"), "dias", "estado", SYNC)


def retenciones(b: DataFrame) -> DataFrame:
    return b.selectExpr(KEY, _as(C.trim_spaces("nombre"), "nombre"), "porcentaje", "tipo", "tipo_retencion_606",
                        "calculado_por", "descripcion", "estado", SYNC)


def cuentas_bancarias(b: DataFrame) -> DataFrame:
    return b.selectExpr(KEY, _as(C.trim_spaces("nombre"), "nombre"), "numero", "tipo", "descripcion",
                        "saldo_inicial", "fecha_saldo_inicial", "estado", SYNC)


# Silver header tables in build order, each with its bronze source table.
HEADERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "contactos": contactos,
    "productos": productos,
    "facturas_venta": facturas_venta,
    "usuarios": usuarios,
    "cotizaciones": cotizaciones,
    "pagos": pagos,
    "facturas_compra": facturas_compra,
    "ordenes_compra": ordenes_compra,
    "notas_credito": notas_credito,
    "notas_debito": notas_debito,
    "categorias_productos": categorias_productos,
    "bodegas": bodegas,
    "centros_costo": centros_costo,
    "impuestos": impuestos,
    "terminos_pago": terminos_pago,
    "retenciones": retenciones,
    "cuentas_bancarias": cuentas_bancarias,
}
