"""Headers, child tables and tax tables from bronze rows made up for the tests."""

import json
from decimal import Decimal

import pytest

from ledgerloom.plans import silver_children as SC
from ledgerloom.plans import silver_headers as SH
from ledgerloom.plans.specs import BY_TABLE

TYPES = {"numeric": "decimal(18,6)", "number": "decimal(18,6)", "boolean": "boolean", "date": "date", "timestamp": "timestamp"}


def bronze(spark, name, **values):
    """One bronze row of key ``h``; columns not given are NULL."""
    columns = BY_TABLE[name].columns
    schema = ", ".join(["id string", *(f"{c.name} {TYPES.get(c.kind, 'string')}" for c in columns), "sincronizado_en timestamp"])
    return spark.createDataFrame([("h", *(values.get(c.name) for c in columns), None)], schema)


@pytest.mark.parametrize("name, given, expected", [
    ("cotizaciones", {"moneda": '{"code":"USD","symbol":"$","exchangeRate":"58.5"}', "items": "[1,2]", "cliente_id": "7"},
     {"moneda_codigo": "USD", "moneda_simbolo": "$", "tasa_cambio": Decimal("58.5"), "num_items": 2, "cliente_api_id": "7"}),
    ("cotizaciones", {}, {"tasa_cambio": 1, "num_items": 0}),
    ("facturas_compra", {"proveedor_id": "3", "compras": '{"categories":[1]}', "total": Decimal(5)}, {"proveedor_api_id": "3", "num_items": 0, "total": 5}),
    ("ordenes_compra", {"proveedor_id": "3", "compras": "[1,2,3]"}, {"proveedor_api_id": "3", "num_items": 3}),
    ("notas_credito", {"descuento": '"5"', "impuesto": "12345678.9"}, {"impuesto_monto": Decimal("12345678.9")}),
    ("notas_debito", {"estado_emision": "open", "cliente_id": "4", "tipo": "t"}, {"estado": "open", "cliente_api_id": "4", "tipo": "t"}),
    ("categorias_productos", {"nombre": "  Sillas ", "estado": "active"}, {"nombre": "Sillas", "estado": "active"}),
    ("centros_costo", {"nombre": " Norte ", "codigo": " 1 "}, {"nombre": "Norte", "codigo": " 1 "}),
    ("terminos_pago", {"nombre": "30 ", "dias": Decimal(30)}, {"nombre": "30", "dias": 30}),
    ("retenciones", {"nombre": " R", "porcentaje": Decimal("2.5"), "tipo_retencion_606": "01"}, {"nombre": "R", "porcentaje": Decimal("2.5"), "tipo_retencion_606": "01"}),
    ("cuentas_bancarias", {"nombre": " Caja", "saldo_inicial": Decimal(-4)}, {"nombre": "Caja", "saldo_inicial": -4}),
])
def test_header_rows(spark, name, given, expected):
    [row] = SH.HEADERS[name](bronze(spark, name, **given)).collect()
    got = {k: v for k, v in row.asDict().items() if v is not None}
    assert got == {"api_id": "h"} | expected


PAYMENT = {"id": "5", "number": "P-1", "prefix": "", "date": "2026-01-02", "status": "open", "amount": 12.5, "paymentMethod": "cash",
           "anotation": "a", "observations": ""}
LINE = {"id": "7", "name": "Silla", "reference": "R", "description": "", "quantity": 2, "price": "10.50", "discount": {"percentage": 5},
        "subtotal": 21, "total": 19.95, "tax": [{"id": "1"}]}
INVOICE = {"id": 3, "number": "12", "prefix": "B", "fullNumber": "B12", "date": "2026-01-02", "dueDate": "", "total": 100, "amount": "40", "balance": 60}


@pytest.mark.parametrize("name, elements, expected", [
    ("facturas_compra_pagos_aplicados", [PAYMENT], [(5, "P-1", None, "2026-01-02", "open", Decimal("12.5"), "cash", "a", None)]),
    ("cotizaciones_items", [LINE, None], [(7, "Silla", "R", None, 2, Decimal("10.5"), 5, Decimal("19.95")), (None,) * 8]),
    ("notas_credito_items", [LINE | {"id": "x", "discount": 3}], [(None, "Silla", "R", None, 2, Decimal("10.5"), 3, 21, Decimal("19.95"))]),
    ("notas_credito_facturas_relacionadas", [INVOICE], [(3, "12", "B", "B12", "2026-01-02", None, 100, 40, 60)]),
    ("pagos_facturas_aplicadas", [INVOICE, INVOICE], [(3, "12", "2026-01-02", None, 100, 40)] * 2),
    ("productos_impuestos", [{"id": "", "name": "ITBIS", "percentage": "18.00", "deductible": "true"}],
     [("", "ITBIS", None, "18.00", None, "true", None)]),
    ("ordenes_compra_compras", {"categories": [LINE | {"discount": "10", "observations": "o"}]},
     [(7, "Silla", 2, Decimal("10.5"), 10, Decimal("19.95"), "o")]),
])
def test_child_rows(spark, name, elements, expected):
    spec = SC.CHILD_BY_TABLE[name]
    got = SC.child_table(bronze(spark, spec.header, **{spec.array_column: json.dumps(elements)}), spec).orderBy("linea").collect()
    assert [tuple(r) for r in got] == [("h", i, *r) for i, r in enumerate(expected, 1)]


@pytest.mark.parametrize("name", SC.TAX_BY_TABLE)
def test_tax_rows(spark, name):
    spec = SC.TAX_BY_TABLE[name]
    tax = {"id": "1", "name": "ITBIS", "type": "ITBIS", "amount": 18, "percentage": "18", "status": "active", "deductible": "true", "description": ""}
    lines = spark.createDataFrame([("h", 3, json.dumps([tax])), ("h", 4, "[]"), ("h", 5, None)],
                                  f"{SC.CHILD_BY_TABLE[spec.lines].parent_key} string, linea long, impuestos string")
    deductible = (True,) if spec.deductible else ()
    assert [tuple(r) for r in SC.tax_table(lines, spec).collect()] == [("h", 3, 1, "1", "ITBIS", "ITBIS", 18, "18", "active", *deductible, None)]
