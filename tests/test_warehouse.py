"""Stored tables: rebuilds show whole, changes stay in their slices, and jobs go on from what others stored."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerloom import workspace as W
from ledgerloom.jobs import pipeline
from ledgerloom.operators import integrity as I
from ledgerloom.plans.lake import HEADER_TABLES, Lake
from ledgerloom.sources import landing as L
from ledgerloom.warehouse import SLICE, Warehouse
from tests.helpers import rows_of_spark, same_bag


def new_database() -> str:
    return f"test_{uuid.uuid4().hex[:8]}"


@pytest.fixture(scope="module", autouse=True)
def warehouse_folder(spark, tmp_path_factory):
    """Databases made by name lie in the warehouse folder; here, in a scratch one."""
    create = Warehouse.__init__

    def init(self, spark, database=None, **options):
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{tmp_path_factory.getbasetemp()}/{database}'")
        create(self, spark, database, **options)

    Warehouse.__init__ = init
    yield
    Warehouse.__init__ = create


@pytest.fixture(scope="module")
def loaded(spark, data_dir):
    """A database with all bronze tables, and the report of their load."""
    database, folder = new_database(), os.path.join(data_dir, "sf0.001")
    return database, folder, pipeline.bronze_full_load(spark, folder, database).collect()


def files(df) -> dict[int, set[str]]:
    found = df.select(SLICE, F.input_file_name().alias("f")).distinct().collect()
    return {r[0]: {x.f for x in found if x[0] == r[0]} for r in found}


def test_a_change_rewrites_only_its_slices(spark):
    store = Warehouse(spark, slice_keys=100)
    store.upsert("t", spark.range(1000).selectExpr("cast(id AS string) AS id", "'old' AS v"), "id")
    store.set_properties("t", cursor="monday")
    version = f"{store.database}.{store.properties('t')['version']}"
    before = files(spark.table(version))
    gone = spark.createDataFrame([("7",), ("5000",), ("8",), ("x",)], "id string")
    store.change("t", gone, spark.createDataFrame([("7", "new"), ("5000", "new"), ("x", "new")], "id string, v string"))
    after = files(spark.table(version))
    assert {s for s in after if after[s] != before.get(s)} - {0, 50} == {s for s in after if s < 0} != set()
    rows = {r.id: r.v for r in store.read("t").collect()}
    assert len(rows) == 1001 and rows["7"] == rows["5000"] == rows["x"] == "new" and "8" not in rows and rows["9"] == "old"
    store.change("t", spark.range(200, 300).selectExpr("cast(id AS string) AS id"), store.read("t").limit(0))  # empties a slice
    assert store.read("t").count() == 901 and store.properties("t")["cursor"] == "monday"


def test_tables_that_fail_their_check_never_show(spark):
    def refuse(tables):
        raise ValueError("made to fail")

    store = Warehouse(spark)
    store.replace_all({"a": spark.range(3), "b": spark.range(0)}, {"a": "id", "b": "id"})
    with pytest.raises(ValueError):
        store.replace_all({"a": spark.range(9), "c": spark.range(9)}, {"a": "id", "c": "id"}, refuse)
    assert store.read("a").count() == 3 and store.read("b").count() == 0 and "c" not in store


def test_duplicated_keys_fail_the_build(spark):
    with pytest.raises(ValueError, match="usuarios"):
        pipeline.verified_counts({"usuarios": spark.createDataFrame([("1",), ("1",)], "api_id string")})


def test_silver_is_built_from_stored_bronze(spark, loaded, tmp_path):
    database, folder, report = loaded
    assert {r.endpoint: r.rows for r in pipeline.bronze_full_load(spark, folder, database).collect()} == {r.endpoint: r.rows for r in report}
    rows = {r.table_name: r.rows for r in pipeline.silver_header_build(spark, str(tmp_path), database).collect()}  # nothing landed here
    assert rows["contactos"] == Lake(spark, folder).silver("contactos").count() > 0


def test_count_comparison_sees_a_lost_row(spark, loaded):
    database, folder, _ = loaded
    assert {r.status for r in pipeline.reconcile_counts(spark, folder, database).collect()} == {"OK"}
    store = Warehouse(spark, database)
    lost = store.read("silver_usuarios").select("api_id").limit(1)
    store.change("silver_usuarios", lost, store.read("silver_usuarios").limit(0))
    got = {r.table_name: r.status for r in pipeline.reconcile_counts(spark, folder, database).collect()}
    assert {t for t, s in got.items() if s == "REVISAR"} == {"usuarios"} and len(got) == len(HEADER_TABLES)


def test_deletes_change_the_stored_tables(spark, loaded):
    database, folder, _ = loaded
    store = Warehouse(spark, database)
    contacts = Lake(spark, folder).silver("contactos").where("estado = 'inactive'").select("api_id")
    quotes = Lake(spark, folder).silver("cotizaciones")
    report = {r.child_table: r for r in pipeline.set_null_on_delete(spark, folder, database).collect()}
    assert len(report) == 7 and report["pagos"].contactos_after == store.read("silver_contactos").count()
    assert store.read("silver_contactos").where("estado = 'inactive'").count() == 0
    hit = quotes.join(contacts, quotes.cliente_api_id == contacts.api_id, "left_semi").count()
    assert report["cotizaciones"].cleared == hit
    now = store.read("silver_cotizaciones")
    assert now.count() == quotes.count() and now.where("cliente_api_id IS NULL").count() == quotes.where("cliente_api_id IS NULL").count() + hit
    pipeline.cascade_delete(spark, folder, database)
    assert store.read("silver_facturas_venta").where("estado = 'void'").count() == 0
    lines = store.read("silver_facturas_venta_items")
    assert lines.count() > 0
    assert lines.join(store.read("silver_facturas_venta"), F.col("factura_api_id") == F.col("api_id"), "left_anti").count() == 0


def test_declared_references_hold_for_later_changes(spark, loaded):
    database, folder, _ = loaded
    store = Warehouse(spark, database)
    pipeline.silver_fk_repair(spark, folder, database)
    row = store.read("silver_facturas_venta").limit(1)
    orphan = row.withColumn("cliente_api_id", F.lit("no such contact"))
    assert pipeline.keep_references(spark, store, "facturas_venta", orphan).first().cliente_api_id is None
    tables = {t: store.read(f"silver_{t}") for t in {r.child for r in I.REFERENCES} | {r.parent for r in I.REFERENCES}}
    assert I.orphan_audit(spark, tables).where("orphans > 0").count() == 0


def test_a_day_is_applied_to_stored_tables(spark, data_dir):
    folder, database = os.path.join(data_dir, "sf0.01"), new_database()
    day = dt.date(2026, 6, 14)  # a day on which invoice states landed
    for _ in range(2):  # a repeated refresh changes nothing
        report = pipeline.silver_incremental_refresh(spark, folder, day, database).collect()
        assert report[0].changed_keys > 0
    end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
    full = Lake(spark, folder, L.RowScope(run_filter=F.col("started_at") < F.lit(end)))
    for name in pipeline.REFRESHED:
        df = Warehouse(spark, database).read(f"silver_{name}")
        ok, diff = same_bag(rows_of_spark(df), rows_of_spark(full.silver(name).select(*df.columns)))
        assert ok, (name, diff)


def test_the_noted_day_leads_to_the_next(spark, data_dir):
    folder, database = os.path.join(data_dir, "sf0.01"), new_database()
    first = {r.endpoint: r for r in pipeline.bronze_incremental_load(spark, folder, dt.date(2026, 6, 14), database).collect()}
    second = {r.endpoint: r for r in pipeline.bronze_incremental_load(spark, folder, None, database).collect()}
    store = Warehouse(spark, database)
    assert store.properties("bronze_facturas_venta")["synced_day"] == "2026-06-15"
    assert all(second[e].stored_before == r.rows_after for e, r in first.items() if e in second)
    assert store.read("bronze_facturas_venta").count() == second["/invoices"].rows_after


def test_catching_up_in_any_steps_gives_the_same_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    one, many = Warehouse(spark, new_database()), Warehouse(spark, new_database())
    report = {r.endpoint: r for r in pipeline.sync_catch_up(spark, folder, database=one.database).collect()}
    for limit in (dt.datetime(2025, 3, 1), dt.datetime(2026, 6, 1, 12), None):
        last = pipeline.sync_to(spark, folder, many, limit)
    again = {r.endpoint: r for r in pipeline.sync_to(spark, folder, many).collect()}
    assert len(report) == 27 and report["/payments"].runs_applied > 0
    assert all(r.rows_before + r.inserted == r.rows_after for r in report.values())
    cursors = {r.endpoint: r.cursor_after for r in last.collect()}
    assert cursors == {e: r.cursor_after for e, r in report.items()} == {e: r.cursor_before for e, r in again.items()}
    assert all((r.runs_applied, r.inserted, r.replaced) == (0, 0, 0) for r in again.values())
    full = Lake(spark, folder)
    for table in ("pagos", "contactos", "monedas"):
        want = rows_of_spark(full.bronze(table))
        for store in (one, many):
            ok, diff = same_bag(rows_of_spark(store.read(f"bronze_{table}").select(full.bronze(table).columns)), want)
            assert ok, (table, diff)


def test_a_failed_table_keeps_its_cursor(spark, data_dir, monkeypatch):
    folder, store = os.path.join(data_dir, "sf0.001"), Warehouse(spark, new_database())
    upsert = Warehouse.upsert

    def broken(self, table, rows, key):
        if table == "bronze_pagos":
            raise OSError("made to fail")
        upsert(self, table, rows, key)

    monkeypatch.setattr(Warehouse, "upsert", broken)
    with pytest.raises(OSError):
        pipeline.sync_to(spark, folder, store)
    assert "cursor" in store.properties("bronze_contactos") and "bronze_pagos" not in store
    monkeypatch.setattr(Warehouse, "upsert", upsert)
    late = {r.endpoint: r for r in pipeline.sync_to(spark, folder, store).collect()}
    assert late["/payments"].inserted > 0 and late["/contacts"].runs_applied == 0


def test_a_table_is_not_shuffled_for_a_few_checkpointed_keys(spark):
    table, keys = spark.range(10_000), W.cut_lineage(spark.range(10_000_000).where("id < 3"))

    def joined(n: int):
        return table.join(W.sent_if_few(keys, n), "id", "left_anti")

    assert joined(3).count() == joined(W.FEW_KEYS + 1).count() == 9_997
    assert "BroadcastHashJoin" in joined(3)._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" not in joined(W.FEW_KEYS + 1)._jdf.queryExecution().sparkPlan().toString()
