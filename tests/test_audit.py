"""Edits, field profiles, lost values and undone runs, each against a plain version in Python."""

import collections
import datetime as dt
import json
import os
from decimal import Decimal

import pytest

from ledgerloom.jobs import pipeline, undo
from ledgerloom.plans import losses
from ledgerloom.plans.lake import Lake
from ledgerloom.plans.specs import ALL_SPECS, DOCUMENTS
from ledgerloom.sources import landing as L
from ledgerloom.warehouse import Warehouse
from tests import landing
from tests.helpers import rows_of_spark, same_bag

#: Made-up states of one invoice and one credit note.
STATES = {
    "feed_invoices": [
        (0, '{"id": "1", "total": 100, "client": {"id": "7", "name": "A"}, "items": [1, 2], "note": "x"}'),
        (1, '{"client": {"name": "A", "id": "7"}, "id": "1", "total": 1e2, "items": [1, 2.0], "note": "x", "extra": null}'),
        (2, '{"id": "1", "total": "100", "client": {"id": "7", "name": "A"}, "items": [2, 1], "note": "x"}'),
        (3, '{"id": "1", "total": 12345678.5, "client": {"id": "7"}, "items": [2, 1]}'),
        (4, '{"id": "1", "total": 12345678.5, "client": {"id": "7"}, "items": [2, 1]}'),
        (5, '{"id": "1", "total": 12345678.50, "client": {"id": "7"}, "items": [2, 1], "a.b": [{"c": [true, null, {}]}, []]}'),
        (6, '{"total": 5}'), (7, '{"id": "1", "total": 5')],
    "feed_documents": [(0, {"id": 3, "total": 1}, "/credit-notes"), (1, {"id": 3, "total": 2}, "/credit-notes"),
                       (2, {"id": 3, "total": 9}, "/credit-notes", False)]}


def received(spark, folder):
    """``(endpoint, arrival, record)`` of the landed rows of good runs, each once."""
    good = {r.run_id for r in L.sync_runs(spark, folder).where("status = 'ok'").collect()}
    for spec in DOCUMENTS:
        rows = {(r.received_at, r.batch_id, r.position): r for r in L.feed_rows(spark, folder, spec).collect() if r.run_id in good}
        for at in sorted(rows):
            try:
                record = json.loads(rows[at].record, parse_float=Decimal, parse_int=Decimal)
            except ValueError:
                continue
            if isinstance(record, dict):
                yield spec.endpoint, at, record


def same(a, b) -> bool:
    """Equal JSON values; unlike ``==`` it tells booleans from numbers."""
    if type(a) is not type(b):
        return False
    if isinstance(a, dict):
        return a.keys() == b.keys() and all(same(a[k], b[k]) for k in a)
    if isinstance(a, list):
        return len(a) == len(b) and all(map(same, a, b))
    return a == b


def plain_changes(rows):
    before, out = {}, set()
    for endpoint, (_, batch_id, position), record in rows:
        if record.get("id") is None:
            continue
        key = endpoint, str(record["id"])
        if key in before:
            out |= {(*key, batch_id, position, f) for f in {*before[key], *record} if not same(before[key].get(f), record.get(f))}
        before[key] = record
    return out


def values(value, path=""):
    kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
    if path:
        yield path, kind
    for k, v in value.items() if kind == "object" else ():
        yield from values(v, f"{path}.{k}" if path else k)
    for v in value if kind == "array" else ():
        yield from values(v, path + "[]")


@pytest.fixture(scope="module", params=["made up", "tables"])
def folder(request, spark, data_dir, tmp_path_factory):
    return os.path.join(data_dir, "sf0.001") if request.param == "tables" else landing.write(spark, tmp_path_factory.mktemp("audit"), STATES)


# ------------------------------------------------------------------ lost values

#: Made-up records with values that typing cannot keep.
BAD = {
    "feed_invoices": [
        (0, {"id": "1", "date": "2025-02-30", "total": "1,250.00", "tax": "?", "balance": "", "subtotal": None, "items": [
            {"id": "99999999999", "quantity": "two", "total": 3, "tax": [{"amount": 1}, {"amount": "n/a"}]}, None, {"id": "x-7", "quantity": ""}], "payments": {"id": 1}}),
        (1, {"id": "2", "total": 1e15, "items": "none", "payments": None})],
    "feed_bills": [(0, {"id": "5", "purchases": {"categories": [{"subtotal": [1]}]}}), (0, {"id": "6", "purchases": [1]})],
    "feed_products": [(0, {"id": "8", "subitems": [{"item": {"id": 1, "inventory": {"unitCost": "free"}}}]})]}
LOST = [("facturas_venta", "1", None, None, "fecha", "2025-02-30"), ("facturas_venta", "1", None, None, "total", "1,250.00"),
        ("facturas_venta", "2", None, None, "total", "1000000000000000.0"),
        ("facturas_venta_items", "1", 1, None, "item_id", "99999999999"), ("facturas_venta_items", "1", 1, None, "cantidad", "two"),
        ("facturas_venta_items_impuestos", "1", 1, 2, "monto", "n/a"), ("facturas_venta_pagos_aplicados", "1", None, None, "pagos_aplicados", '{"id": 1}'),
        ("facturas_venta_items", "2", None, None, "items", "none"), ("facturas_compra_compras", "5", 1, None, "subtotal", "[1]"),
        ("productos_subitems", "8", 1, None, "costo_unitario", "free")]


def test_lost_values_are_listed(spark, tmp_path):
    folder = landing.write(spark, tmp_path / "bad", BAD)
    got = {tuple(r)[:5]: r.value for r in pipeline.typing_losses(spark, folder).collect()}
    assert got.keys() == {r[:5] for r in LOST}
    assert {k: v for k, v in got.items() if k[4] != "total"} == {r[:5]: r[5].replace(" ", "") for r in LOST if r[4] != "total"}


def test_a_strict_build_stops_and_replaces_nothing(spark, tmp_path):
    good = landing.write(spark, tmp_path / "good", {"feed_invoices": [(0, {"id": "1", "total": 5})]})
    bad = landing.write(spark, tmp_path / "bad", BAD)
    store = Warehouse(spark)
    pipeline.full_refresh(spark, good, store.database, strict=True)
    before = store.properties("silver_facturas_venta")["version"]
    for job in (pipeline.full_refresh, pipeline.bronze_full_load):
        with pytest.raises(losses.LostValues, match="facturas_venta 1 fecha = '2025-02-30'"):
            job(spark, bad, store.database, strict=True)
    assert store.properties("silver_facturas_venta")["version"] == before
    assert [r.total for r in store.read("bronze_facturas_venta").collect()] == [5]
    pipeline.full_refresh(spark, bad, store.database)
    with pytest.raises(losses.LostValues):
        pipeline.silver_full_build(spark, bad, store.database, strict=True)


# ------------------------------------------------------------------ undone runs

def test_undone_runs_leave_the_tables_as_if_they_had_never_landed(spark, data_dir, tmp_path):
    folder, day = os.path.join(data_dir, "sf0.001"), dt.date(2026, 6, 21)
    store, never = Warehouse(spark), tmp_path / "never"
    pipeline.bronze_full_load(spark, folder, store.database)
    had = {s.endpoint: store.read(f"bronze_{s.table}").count() for s in ALL_SPECS}
    report = undo.undo_sync_runs(spark, folder, day, store.database).collect()
    assert {r.endpoint: r.rows_after + r.removed for r in report} == {r.endpoint: had.get(r.endpoint, 0) for r in report}
    assert sum(r.restored for r in report) > 0 and sum(r.removed for r in report) > 0

    never.mkdir()
    for name in L.LANDING_SCHEMAS:
        if name != "sync_runs":
            os.symlink(f"{folder}/{name}.parquet", never / f"{name}.parquet")
    undone = pipeline.day_runs(L.sync_runs(spark, folder), day).select("run_id")
    L.sync_runs(spark, folder).join(undone, "run_id", "left_anti").write.parquet(str(never / "sync_runs.parquet"))

    def check(specs):
        for s in specs:
            want = Lake(spark, str(never)).bronze(s.table).select("id", "datos_originales", "sincronizado_en")
            ok, why = same_bag(rows_of_spark(store.read(f"bronze_{s.table}").select(want.columns)), rows_of_spark(want))
            assert ok, f"{s.table}: {why}"

    check(ALL_SPECS)
    pipeline.load_bronze(spark, folder, store)  # skips the undone runs
    again = undo.undo_sync_runs(spark, folder, day, store.database).collect()
    assert all(r.restored == r.removed == 0 for r in again)
    check([s for s in ALL_SPECS if s.endpoint in ("/contacts", "/estimates", "/terms")])
