"""Reports and key checks on small tables made up for the tests, with answers worked out by hand."""

import datetime as dt
from decimal import Decimal

from ledgerloom.jobs import checks
from ledgerloom.operators import integrity as I
from ledgerloom.plans import reports as R

NUM = "decimal(18,6)"


def table(spark, schema, *rows):
    """A table whose numbers in decimal columns may be given as whole numbers."""
    kinds = [c.strip().split(" ", 1)[1] for c in schema.replace(NUM, "decimal").split(", ")]
    typed = [tuple(Decimal(v) if k == "decimal" and v is not None else v for k, v in zip(kinds, r)) for r in rows]
    return spark.createDataFrame(typed, schema)


def rows(df):
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_applied_payments_of_invoices(spark):
    invoices = table(spark, f"api_id string, total_pagado {NUM}", ("F1", 100), ("F2", 50), ("F3", None))
    applied = table(spark, f"factura_api_id string, pago_id int, monto {NUM}",
                    ("F1", 1, 60), ("F1", 9, 30), ("F1", None, 5), ("F2", 1, 50))
    payments = table(spark, "api_id string", ("1",), ("2",))
    assert rows(R.invoice_payment_reconciliation(invoices, applied, payments)) == {
        ("F1", 100, 3, 95, 5, 2), ("F2", 50, 1, 50, 0, 0), ("F3", None, 0, 0, None, 0)}


def test_bills_settled_by_outgoing_payments(spark):
    payments = table(spark, f"api_id string, tipo string, monto {NUM}",
                     ("1", "out", 100), ("2", "out", 40), ("3", "in", 10), ("4", "OUT", 1), ("5", None, 1), ("6", "out", None))
    applied = table(spark, f"pago_api_id string, factura_id int, monto_aplicado {NUM}",
                    ("1", 7, 60), ("1", 7, 20), ("1", 8, 10), ("1", None, None), ("3", 7, 10), ("6", 7, 5))
    bills = table(spark, "api_id string", ("7",))
    assert rows(R.payment_application_check(payments, applied, bills)) == {
        ("1", 100, 4, 90, 10, 2), ("2", 40, 0, 0, 40, 0), ("6", None, 1, 5, None, 0)}


def test_open_balances_by_days_overdue(spark):
    day = dt.date
    docs = table(spark, f"cliente_api_id string, estado string, saldo {NUM}, fecha_vencimiento date, fecha date",
                 ("c1", "open", 10, day(2026, 6, 30), None), ("c1", "open", 20, None, day(2026, 6, 29)),
                 ("c1", "open", 5, day(2026, 5, 31), None), ("c1", "open", 7, day(2026, 5, 30), None),
                 ("c1", "open", 8, day(2026, 5, 1), None), ("c1", "open", 9, day(2026, 4, 30), None),
                 ("c1", "open", 1, day(2026, 4, 1), None), ("c1", "open", 2, day(2026, 3, 31), None),
                 ("gone", "open", 3, None, None), ("c1", "void", 99, None, None), ("c1", "open", 0, None, None),
                 ("c1", None, 4, None, None))
    contacts = table(spark, "api_id string, nombre string", ("c1", "Ana"))
    assert rows(R.aging(docs, "cliente_api_id", contacts, day(2026, 6, 30), "invoices")) == {
        ("c1", "Ana", 10, 25, 15, 10, 2, 0, 62, 8), (None, None, 0, 0, 0, 0, 0, 3, 3, 1)}


def test_top_products_leave_out_void_invoices_and_break_ties_by_id(spark):
    invoices = table(spark, "api_id string, estado string", ("F1", "open"), ("F2", "void"), ("F3", None))
    lines = table(spark, f"factura_api_id string, item_id int, total {NUM}, cantidad {NUM}",
                  ("F1", 1, 10, 1), ("F3", 1, 5, 2), ("F2", 1, 100, 9), ("F1", 2, 15, 1), ("F1", None, 50, 1), ("F1", 3, None, 1))
    products = table(spark, "api_id string, nombre string", ("1", "Uno"), ("2", "Dos"))
    assert rows(R.top_products_by_revenue(invoices, lines, products)) == {
        (1, 1, "Uno", 15, 3, 2), (2, 2, "Dos", 15, 1, 1), (3, 3, None, None, 1, 1)}
    assert {r[1] for r in rows(R.top_products_by_revenue(invoices, lines, products, k=1))} == {1}


def test_bank_account_flows(spark):
    payments = table(spark, f"cuenta_bancaria_id string, tipo string, monto {NUM}, estado string",
                     ("b1", "in", 100, "open"), ("b1", "out", 30, None), ("b1", "in", 5, "void"), ("zz", "out", 7, "open"),
                     (None, "in", 1, "open"))
    accounts = table(spark, f"api_id string, nombre string, saldo_inicial {NUM}", ("b1", "Caja", 50))
    assert rows(R.bank_account_flows(payments, accounts)) == {
        ("b1", "Caja", 50, 100, 30, 120, 2), (None, None, None, 1, 7, -6, 2)}


def test_quote_conversion(spark):
    quotes = table(spark, "vendedor_api_id string, estado string",
                   ("v1", "billed"), ("v1", "unbilled"), ("v1", None), ("v1", "void"), ("x", "billed"))
    users = table(spark, "api_id string, nombre_completo string", ("v1", "Ana Paz"))
    assert rows(R.quote_conversion_by_seller(quotes, users)) == {("v1", "Ana Paz", 4, 1, 0.25), (None, None, 1, 1, 1.0)}


def test_monthly_vat_position(spark):
    head, tax = "api_id string, estado string, fecha date", f"string, tipo string, monto {NUM}"
    sales = table(spark, head, ("F1", "open", dt.date(2026, 1, 5)), ("F2", "void", dt.date(2026, 1, 6)), ("F3", None, None))
    sale_taxes = table(spark, f"factura_api_id {tax}", ("F1", "ITBIS", 18), ("F1", "ISC", 5), ("F2", "ITBIS", 9), ("F3", "ITBIS", 4))
    bills = table(spark, head, ("B1", "open", dt.date(2026, 2, 10)), ("B2", "open", None))
    bill_taxes = table(spark, f"factura_compra_api_id {tax}", ("B1", "ITBIS", 7), ("B2", "ITBIS", 1))
    assert rows(R.itbis_monthly_position(sales, sale_taxes, bills, bill_taxes)) == {
        (dt.date(2026, 1, 1), 18, 0, 18), (dt.date(2026, 2, 1), 0, 7, -7), (None, 4, 1, 3)}


def test_credit_notes_applied_to_invoices(spark):
    related = table(spark, f"nota_credito_api_id string, factura_id int, monto_aplicado {NUM}",
                    ("n1", 1, 60), ("n1", 1, 10), ("n2", 1, 50), ("n2", 9, 5), ("n3", None, 5))
    invoices = table(spark, f"api_id string, total {NUM}, saldo {NUM}", ("1", 100, 0))
    assert rows(R.credit_note_applications(related, invoices)) == {
        (1, 2, 120, True, 100, 0, True), (9, 1, 5, False, None, None, False)}


def test_client_statement(spark):
    contacts = table(spark, "api_id string, nombre string", ("c1", "Ana"), ("c2", "Luis"))
    invoices = table(spark, f"cliente_api_id string, estado string, total {NUM}, saldo {NUM}",
                     ("c1", "open", 100, 40), ("c1", "void", 50, 50), ("c1", None, 10, 10), ("x", "open", 1, 1))
    notes = table(spark, f"cliente_api_id string, total {NUM}", ("c1", 5))
    payments = table(spark, f"contacto_api_id string, tipo string, monto {NUM}, estado string",
                     ("c1", "in", 60, "open"), ("c1", "out", 9, "open"), ("c1", "in", 9, "void"))
    assert rows(R.client_statement(contacts, invoices, notes, payments)) == {("c1", "Ana", 110, 5, 60, 40), ("c2", "Luis", 0, 0, 0, 0)}


def test_contact_profile_and_headline_figures(spark):
    contacts = table(spark, f"es_cliente boolean, es_proveedor boolean, rnc string, dir_municipio string, limite_credito {NUM}",
                     (True, False, "0000000", "SD", None), (True, True, "123", None, 5), (None, None, "0000000", None, None))
    assert rows(R.contact_profile(contacts)) == {(2, 1, 2, 1, 1)}
    total = f"total {NUM}"
    tables = {"contactos": contacts, "productos": spark.range(2), "facturas_venta": table(spark, total, (100,), (None,)),
              "cotizaciones": table(spark, total, (7,)), "pagos": table(spark, f"monto {NUM}", (3,), (4,)),
              "facturas_compra": spark.range(1), "ordenes_compra": spark.range(0)}
    assert dict(rows(R.business_kpis(tables))) == {
        "contactos": 3, "clientes": 2, "proveedores": 1, "productos": 2, "facturas_emitidas": 2, "monto_facturado": 100,
        "monto_cotizado": 7, "flujo_pagos": 7, "facturas_compra": 1, "ordenes_compra": 0}


def test_data_quality_summary(spark):
    tables = {}
    for name, columns in checks.reference_columns().items():
        values = {c: "1" for c in columns}
        if name == "facturas_venta":
            values["cliente_api_id"] = "9"
        if name == "contactos":
            values |= {"rnc": "0000000", "telefono": None}
        tables[name] = table(spark, ", ".join(f"{c} string" for c in ["api_id", *(c for c in values if c != "api_id")]),
                             ("1", *(v for c, v in values.items() if c != "api_id")))
    landed = table(spark, "id string, telefono_principal string, celular string", ("1", "12", None))
    found = {(issue, name): (n, share) for issue, name, n, share in rows(R.data_quality_summary(spark, tables, landed))}
    assert len(found) == len(I.REFERENCES) + 2
    assert {k: v for k, v in found.items() if v[0]} == {
        ("rnc_placeholder", "contactos"): (1, 1.0), ("telefono_invalido", "contactos"): (1, 1.0),
        ("orphan:facturas_venta.cliente_api_id", "facturas_venta"): (1, 1.0)}


def test_missing_and_repeated_keys_are_found(spark):
    tables = {"t": table(spark, "api_id string", ("1",), ("1",), (None,), ("2",)),
              "u": table(spark, "p string, linea int", ("a", 1), ("a", 1), ("a", None), ("b", 1))}
    assert rows(I.primary_key_violations(tables, {"t": ["api_id"], "u": ["p", "linea"]})) == {
        ("t", "1", 2), ("t", "", 1), ("u", "a|1", 2), ("u", "a|", 1)}


def test_keys_without_a_parent_are_found(spark):
    tables = {"f": table(spark, "c string", ("1",), ("9",), ("9",), (None,)), "p": table(spark, "api_id string", ("1",)),
              "tax": table(spark, "p string, item int", ("a", 1), ("a", 2), ("a", None)), "line": table(spark, "p string, linea int", ("a", 1))}
    links = [I.Link("f to p", "f", ("c",), "p", ("api_id",)), I.Link("tax to line", "tax", ("p", "item"), "line", ("p", "linea"))]
    assert rows(I.foreign_key_violations(tables, links)) == {("f to p", "9", 2), ("tax to line", "a|2", 1)}


def test_keys_of_all_links_are_counted_without_sorting_or_joining_them(spark):
    tables = {"f": table(spark, "c string, d string", ("1", "8"), ("9", "8")), "p": table(spark, "api_id string", ("1",))}
    found = I.foreign_key_violations(tables, [I.Link(f"f.{c} to p", "f", (c,), "p", ("api_id",)) for c in ("c", "d")])
    assert rows(found) == {("f.c to p", "9", 1), ("f.d to p", "8", 2)}
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan and "Sort" not in plan
