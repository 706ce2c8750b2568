"""Flattening, page unwrapping, keyed upsert and orphan repair on hand-made rows.

All records are made up for the tests."""

import json
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.jobs import pipeline
from ledgerloom.operators import integrity as I
from ledgerloom.operators.upsert import upsert_by_key
from ledgerloom.plans import silver_children as SC
from ledgerloom.plans import silver_headers as H
from ledgerloom.plans.specs import BY_ENDPOINT
from ledgerloom.sources import landing as L
from ledgerloom.sources import pages as P
from ledgerloom.warehouse import Warehouse
from tests import landing

# A representative sales invoice: two lines, one line tax, one applied payment.
INVOICE = {
    "id": "101", "date": "2026-01-15", "dueDate": "2026-02-14", "status": "open",
    "numberTemplate": {"id": "1", "fullNumber": "B0100000101"}, "client": {"id": "7"},
    "subtotal": 250, "discount": 20, "tax": 32.4, "total": 262.4, "totalPaid": 100, "balance": 162.4,
    "items": [
        {"id": "11", "name": "Widget", "quantity": 2, "price": "100", "total": 212.4,
         "discount": {"percentage": "10", "value": "20"},
         "tax": [{"id": "1", "type": "ITBIS", "percentage": "18.00", "amount": 32.4}]},
        {"id": "x-2", "name": "", "quantity": 1, "price": 50, "discount": 0, "total": 50, "tax": []}],
    "payments": [{"id": "900", "date": "2026-01-20", "amount": 100, "paymentMethod": "cash"}],
}


def bronze_invoice(spark, record):
    from ledgerloom.plans.bronze import bronze_columns
    from ledgerloom.plans.specs import BY_TABLE

    L.configure(spark)
    spec = BY_TABLE["facturas_venta"]
    schema = L.record_schema(spec)
    df = spark.createDataFrame([(json.dumps(record), 0, 0, 0)], "record string, batch_id long, position int, x int")
    df = df.selectExpr("record", "batch_id", "position", "current_timestamp() AS received_at")
    parsed = L.parse_records(df, schema).selectExpr("*", f"{L.key_value(spec, schema)} AS id")
    return parsed.selectExpr(*bronze_columns(spec, schema))


def test_representative_invoice(spark):
    b = bronze_invoice(spark, INVOICE)
    header = H.facturas_venta(b).collect()[0]
    assert header.num_items == 2 and header.descuento_monto == Decimal(20) and header.ncf == "B0100000101"
    lines = SC.child_table(b, "facturas_venta_items").orderBy("linea").collect()
    assert [(r.linea, r.item_id, r.nombre) for r in lines] == [(1, 11, "Widget"), (2, None, None)]
    assert lines[0].descuento_porcentaje == Decimal(10) and lines[0].descuento_monto == Decimal(20)
    assert lines[0].precio_unitario == Decimal(100)
    taxes = SC.tax_table(SC.child_lines(b, "facturas_venta_items"), "facturas_venta_items_impuestos").collect()
    assert [(t.factura_api_id, t.item_linea, t.impuesto_linea, t.porcentaje) for t in taxes] == [("101", 1, 1, "18.00")]
    paid = SC.child_table(b, "facturas_venta_pagos_aplicados").collect()
    assert [(p.pago_id, p.fecha, p.monto) for p in paid] == [(900, "2026-01-20", Decimal(100))]


def test_discount_rules_sales_and_purchases(spark):
    items = [{"discount": 10}, {"discount": "10"}, {"discount": {"percentage": "5"}, "discountAmount": 3},
             {"discount": None, "discountAmount": 3}]
    b = bronze_invoice(spark, {**INVOICE, "items": items})
    got = [(r.descuento_porcentaje, r.descuento_monto)
           for r in SC.child_table(b, "facturas_venta_items").orderBy("linea").collect()]
    assert got == [(Decimal(10), None), (None, None), (Decimal(5), None), (None, Decimal(3))]
    bills = spark.createDataFrame(
        [("1", json.dumps({"categories": [{"discount": 10}, {"discount": "10"}, {"discount": {"percentage": 5}},
                                          {"discount": ""}]}))], "id string, compras string")
    got = [r.descuento for r in SC.child_table(bills, "facturas_compra_compras").orderBy("linea").collect()]
    assert got == [Decimal(10), Decimal(10), Decimal(5), None]


def test_purchase_lines_need_an_object_with_categories(spark):
    rows = [("a", "[]"), ("b", '{"items":[{}]}'), ("c", '{"categories":[null]}'), ("d", '[{"id":"1"}]'),
            ("e", '{"categories":{"id":"1"}}'), ("f", '{"categories":[5, {"id":"7"}]}')]
    bills = spark.createDataFrame(rows, "id string, compras string")
    got = [(r.factura_compra_api_id, r.linea, r.item_id)
           for r in SC.child_table(bills, "facturas_compra_compras").orderBy("factura_compra_api_id", "linea").collect()]
    assert got == [("c", 1, None), ("f", 1, None), ("f", 2, 7)]


def test_tax_rows_only_for_non_empty_arrays_and_strict_deductible(spark):
    items = [{"tax": [{"id": "", "deductible": True}, None, {"deductible": "TRUE", "percentage": 18.0}]},
             {"tax": {"id": "1"}}, {"tax": []}, {"tax": None}]
    quotes = spark.createDataFrame([("q", json.dumps(items))], "id string, items string")
    lines = SC.child_lines(quotes, "cotizaciones_items")
    got = [(r.item_linea, r.impuesto_linea, r.impuesto_id, r.deducible, r.porcentaje)
           for r in SC.tax_table(lines, "cotizaciones_items_impuestos").orderBy("impuesto_linea").collect()]
    assert got == [(1, 1, "", True, None), (1, 2, None, None, None), (1, 3, None, None, "18.0")]


def test_unwrap_pages_shapes(spark):
    rows = [(1, "/taxes", '{"data":[{"id":"a"}],"results":[{"id":"b"}]}'), (2, "/taxes", '{"x":1}'),
            (3, "/company", '[{"id":1}]'), (4, "/company", '{"id":1,"name":"Co"}'), (5, "/taxes", '[{"id":"c"}, 5]'),
            (6, "/taxes", '{"data":null,"results":[{"id":"d"}]}'), (7, "/taxes", '{"data": [1'), (8, "/taxes", None),
            (9, "/taxes", '{"results":[{"id":"e"}]}')]
    pages = spark.createDataFrame(rows, "batch_id long, endpoint string, body string")
    got = sorted((r.batch_id, r.position, json.loads(r.record)) for r in P.unwrap_pages(pages).collect())
    assert [(b, p) for b, p, _ in got] == [(1, 0), (4, 0), (5, 0), (5, 1), (9, 0)]
    assert got[0][2] == {"id": "a"} and got[1][2] == {"id": 1, "name": "Co"} and got[3][2] == 5


def test_upsert_replaces_whole_rows(spark):
    stored = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    batch = spark.createDataFrame([(1, None), (3, "c")], "k int, v string")
    got = sorted(tuple(r) for r in upsert_by_key(stored, batch, ["k"]).collect())
    assert got == [(1, None), (2, "b"), (3, "c")]


def test_orphan_count_and_repair(spark):
    child = spark.createDataFrame([("r1", "1"), ("r2", "9"), ("r3", "9"), ("r4", None)], "api_id string, fk string")
    parent = spark.createDataFrame([("1",)], "api_id string")
    rel = (I.Relation("child", "fk", "parent"),)
    tables = {"child": child, "parent": parent}
    audit = I.orphan_audit(spark, tables, rel).collect()
    assert [(r.child_table, r.orphans) for r in audit] == [("child", 2)]
    repaired, report = I.nullify_orphans(spark, tables, rel)
    assert sorted((r.api_id, r.fk) for r in repaired["child"].collect()) == [
        ("r1", "1"), ("r2", None), ("r3", None), ("r4", None)]
    assert [(r.repaired, r.skipped) for r in report.collect()] == [(2, False)]
    again, report2 = I.nullify_orphans(spark, {"child": repaired["child"], "parent": parent}, rel)
    assert [r.repaired for r in report2.collect()] == [0]
    assert I.orphan_audit(spark, {"child": repaired["child"], "parent": parent}, rel).collect()[0].orphans == 0


def test_missing_feed_gives_empty_typed_tables(spark, data_dir, tmp_path):
    import shutil

    from ledgerloom.plans.lake import Lake

    # a landing folder where only the sync log and the contact feed exist
    src = data_dir + "/sf0.001"
    for name in ("sync_runs", "feed_contacts"):
        shutil.copy(f"{src}/{name}.parquet", tmp_path / f"{name}.parquet")
    lake = Lake(spark, str(tmp_path))
    assert lake.silver("facturas_venta").count() == 0
    assert lake.silver("facturas_venta_items_impuestos").count() == 0
    assert lake.silver("usuarios").count() == 0
    assert lake.silver("contactos").count() > 0


def test_orphans_are_counted_without_sorting_or_joining_all_keys(spark):
    child = spark.createDataFrame([("1", ""), ("9", "1"), ("9", None)], "a string, b string")
    parent = spark.createDataFrame([("1",), (None,)], "api_id string")
    found = I.orphan_keys({"child": child, "parent": parent}, (I.Relation("child", "a", "parent"), I.Relation("child", "b", "parent")))
    assert sorted(map(tuple, found.collect())) == [("child", "a", "parent", "9", 2), ("child", "b", "parent", "", 1)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan and "Sort" not in plan


def invoices_in_one_row_group(spark, tmp_path) -> str:
    folder = landing.write(spark, tmp_path, {"feed_products": []})
    rows = spark.createDataFrame([(n, 1, 1, 0, landing.day(0), json.dumps({"id": str(n)})) for n in range(100)],
                                 L.LANDING_SCHEMAS["feed_invoices"])
    rows.coalesce(1).write.parquet(f"{folder}/feed_invoices.parquet")
    return folder


def test_records_of_one_row_group_are_parsed_by_several_tasks(spark, tmp_path):
    folder = invoices_in_one_row_group(spark, tmp_path)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        records, _ = L.valid_records(spark, folder, BY_ENDPOINT["/invoices"], dealt=True)
        per_task = [r["count"] for r in records.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(per_task) == 100 and len(per_task) > 1


def test_a_load_sorts_records_of_one_row_group_in_several_tasks(spark, tmp_path, monkeypatch):
    folder, latest, tasks = invoices_in_one_row_group(spark, tmp_path), L.latest_per_key, []

    def noted(records, *args):
        tasks.append(records.select(F.spark_partition_id()).distinct().count())
        return latest(records, *args)

    monkeypatch.setattr(L, "latest_per_key", noted)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stored = pipeline.load_bronze(spark, folder, Warehouse(spark), (BY_ENDPOINT["/invoices"],))
        assert stored["facturas_venta"].count() == 100 and tasks[0] > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
