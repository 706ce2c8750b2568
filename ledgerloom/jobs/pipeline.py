"""Load and build jobs that store tables: full and incremental bronze loads,
the silver build steps, orphan repair and the daily full refresh.

Tables go to a :class:`~ledgerloom.warehouse.Warehouse`, as ``bronze_<table>`` and
``silver_<table>``.  Give jobs the same ``database`` to have each go on from what the
others stored; without one, a run has a database of its own.  Each job returns its
report as a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom import workspace as W
from ledgerloom.functions import json_values as J
from ledgerloom.jobs.checks import silver_keys, structural_links
from ledgerloom.operators import integrity as I
from ledgerloom.operators.upsert import upsert_by_key
from ledgerloom.plans import bronze as B
from ledgerloom.plans import losses
from ledgerloom.plans import silver_children as SC
from ledgerloom.plans.lake import CHILD_TABLES, HEADER_TABLES, SILVER_TABLES, TAX_TABLES, Lake
from ledgerloom.plans.specs import ALL_SPECS, BY_ENDPOINT, BY_TABLE, DOCUMENTS, FEEDS, EntitySpec
from ledgerloom.sources import landing as L
from ledgerloom.sources import pages as P
from ledgerloom.warehouse import Warehouse

REPORT_COUNT = "table_name string, rows bigint"
#: Tables that follow single invoices, children first.
REFRESHED = ("facturas_venta_items_impuestos", "facturas_venta_items", "facturas_venta")


def _report(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# ------------------------------------------------------------------ bronze

def unparsable_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per endpoint: landed rows of ok runs whose text is not a JSON object
    (for catalogs: whole pages whose body does not parse)."""
    runs = L.ok_run_ids(L.sync_runs(spark, folder))
    probe = T.StructType([T.StructField("id", T.StringType())])
    parts = []
    for feed in FEEDS:
        df = L.read_table(spark, folder, feed).join(runs, "run_id", "left_semi")
        endpoint = F.col("endpoint") if "endpoint" in df.columns else F.lit(
            next(s.endpoint for s in DOCUMENTS if s.feed == feed))
        bad = L.parse_records(df, probe).where(~F.col("parsable"))
        parts.append(bad.groupBy(endpoint.alias("endpoint")).agg(F.count(F.lit(1)).alias("unparsable")))
    pages = P.catalog_pages(spark, folder).join(runs, "run_id", "left_semi")
    parts.append(P.unparsable_pages(pages).groupBy("endpoint").agg(F.count(F.lit(1)).alias("unparsable")))
    return L.union_all(parts)


def arrived_later(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``landed`` that are new or arrived after the stored row of their id."""
    def when(side: str) -> Column:
        return F.struct(*[F.col(f"{side}.{c}") for c in B.ARRIVED])

    both = landed.alias("l").join(stored.select("id", *B.ARRIVED).alias("s"), "id", "left")
    return both.where(F.col("s.batch_id").isNull() | (when("l") > when("s"))).select("id", *[f"l.{c}" for c in landed.columns if c != "id"])


def undone_runs(store: Warehouse, *specs: EntitySpec) -> list[int]:
    """Runs that were taken back in the bronze tables of ``specs``."""
    noted = (store.properties(f"bronze_{s.table}").get("undone_runs", "") for s in specs)
    return [int(i) for ids in noted for i in ids.split(",") if i]


def runs_in_use(spark: SparkSession, folder: str, store: Warehouse, specs: tuple[EntitySpec, ...] = ALL_SPECS) -> DataFrame:
    """The sync log without undone runs."""
    undone = undone_runs(store, *specs)
    runs = L.sync_runs(spark, folder)
    return runs.where(~F.col("run_id").isin(undone)) if undone else runs


def load_bronze(spark: SparkSession, folder: str, store: Warehouse, specs: tuple[EntitySpec, ...] = ALL_SPECS,
                scope: L.RowScope | None = None) -> dict[str, DataFrame]:
    """Upserts every bronze table (concurrently, each shown once written) and returns them as stored.

    Stored keys that are no longer landed stay, and rows that are stored already are not written again."""
    L.configure(spark)
    runs = runs_in_use(spark, folder, store, specs)

    def load(spec: EntitySpec) -> DataFrame:
        name, landed = f"bronze_{spec.table}", B.bronze_table(spark, folder, spec, scope, runs=runs, arrival=True, dealt=not spec.catalog)
        store.upsert(name, arrived_later(landed, store.read(name)) if name in store else landed, "id")
        return store.read(name)

    return W.run_concurrently((spec.table, lambda s=spec: load(s)) for spec in specs)


def bronze_full_load(spark: SparkSession, folder: str, database: str | None = None, strict: bool = False) -> DataFrame:
    """Lands every endpoint into keyed bronze tables and reports, per endpoint
    of the sync log, the keys stored and the unparsable rows seen.

    With ``strict`` nothing is stored when typing loses a value."""
    L.configure(spark)
    if strict:
        losses.fail_on_losses(Lake(spark, folder))
    counts = W.row_counts(load_bronze(spark, folder, Warehouse(spark, database)))
    stored = _report(spark, [(s.endpoint, counts[s.table]) for s in ALL_SPECS], "endpoint string, rows bigint")
    endpoints = L.sync_runs(spark, folder).select("endpoint").distinct()
    return (endpoints.join(stored, "endpoint", "left").join(unparsable_counts(spark, folder), "endpoint", "left")
            .select("endpoint", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    F.coalesce("unparsable", F.lit(0)).cast("long").alias("unparsable")))


# ------------------------------------------------------------------ silver

def stored_lake(spark: SparkSession, folder: str, store: Warehouse, tables) -> Lake:
    """A lake over the stored bronze tables; those not stored yet are loaded first."""
    tables = sorted(set(tables))
    load_bronze(spark, folder, store, tuple(BY_TABLE[t] for t in tables if f"bronze_{t}" not in store))
    return Lake(spark, folder, bronze={t: store.read(f"bronze_{t}") for t in tables})


def silver_key(table: str) -> str:
    """The column by whose values rows of a silver table are changed: its own id or its header's."""
    return silver_keys()[table][0]


def _unprefixed(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {t.removeprefix("silver_"): df for t, df in tables.items()}


def save_silver(store: Warehouse, tables: dict[str, DataFrame], parents: dict[str, DataFrame] | None = None) -> dict[str, int]:
    """Stores whole silver tables and returns their row counts.

    They show together, once none has a NULL or duplicated primary key and, with ``parents`` (tables
    beside the new ones), every child row has its header and every tax row its line."""
    counts: dict[str, int] = {}

    def check(written: dict[str, DataFrame]) -> None:
        counts.update(verified_counts(_unprefixed(written)))
        if parents is not None:
            verify_links({**parents, **_unprefixed(written)}, tables)

    store.replace_all({f"silver_{t}": df for t, df in tables.items()}, {f"silver_{t}": silver_key(t) for t in tables}, check)
    return counts


def verified_counts(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Rows of each table, from the same pass that fails on a NULL or duplicated primary key."""
    def count(name: str) -> int:
        keys = silver_keys()[name]
        a_null = F.exists(F.array(*[F.col(k).isNull() for k in keys]), lambda n: n)
        n, bad = tables[name].groupBy(*keys).count().agg(
            F.coalesce(F.sum("count"), F.lit(0)), F.first(F.when(a_null | (F.col("count") > 1), I.key_text(keys)), ignorenulls=True)).first()
        if bad is not None:
            raise ValueError(f"NULL or duplicated primary key in {name}: {bad}")
        return n

    return W.run_concurrently((t, lambda t=t: count(t)) for t in tables)


def verify_links(tables: dict[str, DataFrame], names) -> None:
    """Fails when a child row has no header or a tax row has no line."""
    links = [ln for ln in structural_links() if ln.child in names]
    bad = I.foreign_key_violations(tables, links).limit(5).collect()
    if bad:
        raise ValueError(f"rows without parent: {bad}")


def _with_total(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    rows = counts + [(None, sum(n for _, n in counts))]
    return _report(spark, rows, REPORT_COUNT)


def silver_header_build(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Builds the 17 silver header and catalog tables and reports their rows."""
    store = Warehouse(spark, database)
    counts = save_silver(store, stored_lake(spark, folder, store, HEADER_TABLES).silver_tables(HEADER_TABLES))
    return _report(spark, [(t, counts[t]) for t in HEADER_TABLES], REPORT_COUNT)


def silver_child_build(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Builds the 11 child tables from bronze arrays, checks keys and parents."""
    store = Warehouse(spark, database)
    headers = {c.header for c in SC.CHILDREN}
    lake = stored_lake(spark, folder, store, headers)
    counts = save_silver(store, lake.silver_tables(CHILD_TABLES), lake.silver_tables(headers))
    return _with_total(spark, [(t, counts[t]) for t in CHILD_TABLES])


def silver_tax_build(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Builds the 5 tax tables from the taxes of the lines, checks keys and parents."""
    store = Warehouse(spark, database)
    lake = stored_lake(spark, folder, store, [SC.CHILD_BY_TABLE[t.lines].header for t in SC.TAXES])
    counts = save_silver(store, lake.silver_tables(TAX_TABLES), lake.silver_tables([t.lines for t in SC.TAXES]))
    return _with_total(spark, [(t, counts[t]) for t in TAX_TABLES])


def silver_fk_repair(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Nulls orphan references in silver tables, declares the references and reports per relation.

    Each repaired table is stored by itself, so one that fails leaves the others repaired.  Declared
    references hold from then on: jobs that change single records clear orphans among them."""
    store = Warehouse(spark, database)
    tables = stored_silver(spark, folder, store, sorted({r.child for r in I.REFERENCES} | {r.parent for r in I.REFERENCES}))
    repaired, report = I.nullify_orphans(spark, tables)

    def save(table: str) -> None:
        save_silver(store, {table: repaired[table]})
        store.set_properties(f"silver_{table}", references=",".join(r.column for r in I.REFERENCES if r.child == table))

    W.run_concurrently((t, lambda t=t: save(t)) for t in sorted({r.child for r in I.REFERENCES}))
    save_silver(store, {t: tables[t] for t in sorted({r.parent for r in I.REFERENCES}) if f"silver_{t}" not in store})
    return report


def keep_references(spark: SparkSession, store: Warehouse, table: str, rows: DataFrame) -> DataFrame:
    """``rows`` of a silver table with orphans of its declared references set to NULL."""
    columns = store.properties(f"silver_{table}").get("references", "").split(",")
    declared = [r for r in I.REFERENCES if r.child == table and r.column in columns]
    if not declared:
        return rows
    parents = {r.parent: store.read(f"silver_{r.parent}") for r in declared}
    return I.nullify_orphans(spark, {**parents, table: rows}, declared)[0][table]


def stored_silver(spark: SparkSession, folder: str, store: Warehouse, names) -> dict[str, DataFrame]:
    """Silver tables as stored; those not stored yet are derived from bronze."""
    missing = [n for n in names if f"silver_{n}" not in store]
    sources = {n: n if n in HEADER_TABLES else SC.CHILD_BY_TABLE[SC.TAX_BY_TABLE[n].lines if n in SC.TAX_BY_TABLE else n].header
               for n in missing}
    derived = stored_lake(spark, folder, store, sources.values()).silver_tables(missing) if missing else {}
    return {n: derived[n] if n in derived else store.read(f"silver_{n}") for n in names}


def build_silver(spark: SparkSession, lake: Lake, store: Warehouse) -> dict[str, int]:
    """Headers with orphan references repaired, child tables and tax tables: all 33
    tables are written concurrently and shown together, unless they break a
    primary key or hold a row without its parent."""
    repaired, _ = I.nullify_orphans(spark, lake.silver_tables(HEADER_TABLES))
    return save_silver(store, {**repaired, **lake.silver_tables(CHILD_TABLES + TAX_TABLES)}, {})


def typing_losses(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Every source value that is NULL, or gives no rows, in the stored tables though the record holds it."""
    tables = {*losses.TYPED, *(c.header for c in SC.CHILDREN)}
    return losses.typing_losses(stored_lake(spark, folder, Warehouse(spark, database), tables))


def silver_full_build(spark: SparkSession, folder: str, database: str | None = None, strict: bool = False) -> DataFrame:
    """Whole silver dataflow with a census of the 33 tables and their JSON columns left.

    With ``strict`` no silver table is replaced when typing loses a value."""
    store = Warehouse(spark, database)
    lake = stored_lake(spark, folder, store, HEADER_TABLES)
    if strict:
        losses.fail_on_losses(lake)
    counts = build_silver(spark, lake, store)
    rows = []
    for t in SILVER_TABLES:
        left = [f for f in store.read(f"silver_{t}").schema.fields if isinstance(f.dataType, T.VariantType) or f.name == SC.TAX_TEXT]
        rows.append((t, counts[t], len(left)))
    return _report(spark, rows, "table_name string, rows bigint, json_columns int")


def full_refresh(spark: SparkSession, folder: str, database: str | None = None, strict: bool = False) -> DataFrame:
    """Daily full run: bronze load, then silver built from the stored bronze.

    With ``strict`` no table is replaced when typing loses a value."""
    store = Warehouse(spark, database)
    if strict:
        losses.fail_on_losses(Lake(spark, folder))
    bronze = load_bronze(spark, folder, store)
    s_counts, b_counts = build_silver(spark, Lake(spark, folder, bronze=bronze), store), W.row_counts(bronze)
    rows = [("bronze", s.endpoint, b_counts[s.table]) for s in ALL_SPECS]
    rows += [("silver", t, s_counts[t]) for t in SILVER_TABLES]
    return _report(spark, rows, "layer string, table_name string, rows bigint")


def reconcile_counts(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Rows of the 17 header and catalog tables as stored in bronze and in silver.

    Tables that are not stored yet are built first, so on a new database this checks the build."""
    store = Warehouse(spark, database)
    lake = stored_lake(spark, folder, store, HEADER_TABLES)
    save_silver(store, lake.silver_tables([t for t in HEADER_TABLES if f"silver_{t}" not in store]))
    counts = W.row_counts({f"{layer}_{t}": store.read(f"{layer}_{t}") for layer in ("bronze", "silver") for t in HEADER_TABLES})
    rows = [(t, counts[f"bronze_{t}"], counts[f"silver_{t}"]) for t in HEADER_TABLES]
    return _report(spark, [(*r, "OK" if r[1] == r[2] else "REVISAR") for r in rows],
                   "table_name string, bronze_n bigint, silver_n bigint, status string")


def saved_silver(spark: SparkSession, folder: str, store: Warehouse, names) -> dict[str, DataFrame]:
    """Silver tables as stored, built and stored first where missing."""
    save_silver(store, stored_silver(spark, folder, store, [n for n in names if f"silver_{n}" not in store]))
    return {n: store.read(f"silver_{n}") for n in names}


def cascade_delete(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Deletes void sales invoices with their taxes, lines and applied payments, children first.

    Rewrites only the slices of the deleted invoices."""
    store = Warehouse(spark, database)
    names = ["facturas_venta", "facturas_venta_items", "facturas_venta_pagos_aplicados", "facturas_venta_items_impuestos"]
    before = saved_silver(spark, folder, store, names)
    had = W.row_counts(before)
    gone = W.cut_lineage(before["facturas_venta"].where("estado = 'void'").select("api_id"))
    for t in reversed(names):
        store.change(f"silver_{t}", gone.select(F.col("api_id").alias(silver_key(t))), before[t].limit(0))
    left = W.row_counts({t: store.read(f"silver_{t}") for t in names})
    return _report(spark, [(t, had[t], left[t]) for t in names], "table_name string, rows_before bigint, rows_after bigint")


def set_null_on_delete(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Deletes inactive contacts after clearing the references to them.

    Rewrites only the slices of the rows that change."""
    store = Warehouse(spark, database)
    relations = [r for r in I.REFERENCES if r.parent == "contactos"]
    before = saved_silver(spark, folder, store, ["contactos", *(r.child for r in relations)])
    gone = W.cut_lineage(before["contactos"].where("estado = 'inactive'").select(F.col("api_id").alias("_gone")))

    def clear(r: I.Relation) -> int:
        df = before[r.child]
        hit = df.join(gone, F.col(r.column).cast("string") == F.col("_gone"), "left_semi")
        cleared = W.cut_lineage(hit.withColumn(r.column, F.lit(None).cast(df.schema[r.column].dataType)))
        store.change(f"silver_{r.child}", cleared.select("api_id"), cleared)
        return cleared.count()

    cleared = W.run_concurrently((r.label, lambda r=r: clear(r)) for r in relations)
    store.change("silver_contactos", gone.select(F.col("_gone").alias("api_id")), before["contactos"].limit(0))
    left = store.read("silver_contactos").count()
    return _report(spark, [(r.child, r.column, cleared[r.label], left) for r in relations],
                   "child_table string, column_name string, cleared bigint, contactos_after bigint")


# ------------------------------------------------------------------ upserts

def keyed_upsert(spark: SparkSession, folder: str, cut: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    """Merges payments landed by runs started on or after ``cut`` into the
    table stored from earlier runs; publishes the result as a new snapshot."""
    L.configure(spark)
    spec = BY_ENDPOINT["/payments"]
    started = F.col("started_at")
    before = L.RowScope(run_filter=started < F.lit(cut))
    after = L.RowScope(run_filter=started >= F.lit(cut))
    cols = ["id", "record", "received_at"]
    stored, _ = L.current_records(spark, folder, spec, before)
    batch, _ = L.current_records(spark, folder, spec, after)
    merged = upsert_by_key(stored.select(*cols), batch.select(*cols), ["id"], origin="origen")
    return W.publish(merged, W.new_run_folder(spark, "payments-upsert"))


INCREMENTAL = tuple(s for s in DOCUMENTS if s.incremental)


def _created_date(spec: EntitySpec, schema: T.StructType) -> Column:
    if spec.created_path is None:
        return F.lit(None).cast("date")
    text = L.field_value(schema, spec.created_path, "text")
    if spec.created_path == "created_at":
        return F.expr(f"to_date({J.text_timestamp(text)})")
    return F.expr(J.text_date(text))


def sync_cursor(runs: DataFrame, now: dt.datetime) -> dt.date:
    """Day an incremental sync loads from: the last finished incremental run,
    else the last full run, else eight hours before ``now``; cut to its UTC
    date (the last incremental run wins even when a full run is newer)."""
    ok = runs.where((F.col("status") == "ok") & (F.col("finished_at") < F.lit(now)))
    last = ok.agg(F.max(F.when(F.col("mode") == "incremental", F.col("finished_at"))).alias("inc"),
                  F.max(F.when(F.col("mode") == "full", F.col("finished_at"))).alias("full"))
    fallback = F.lit(now) - F.expr("INTERVAL 8 HOURS")
    return last.select(F.to_date(F.coalesce("inc", "full", fallback)).alias("d")).first()["d"]


def incremental_slice(spark: SparkSession, folder: str,
                      now: dt.datetime = dt.datetime(2026, 6, 15, 12, 0)) -> DataFrame:
    """Current records an incremental sync at ``now`` would load: created on
    or after the cursor day (products have no date and always load).  With no
    current invoice at all, everything loads."""
    L.configure(spark)
    runs = L.sync_runs(spark, folder)
    cursor = sync_cursor(runs, now)
    scope = L.RowScope(row_filter=F.col("received_at") < F.lit(now))
    parts = []
    for spec in INCREMENTAL:
        paths = (spec.created_path,) if spec.created_path else ()
        cur, schema = L.current_records(spark, folder, spec, scope, runs=runs,
                                        rows=B.landed_rows(spark, folder, spec), extra_paths=paths)
        created = _created_date(spec, schema)
        parts.append(cur.select(F.lit(spec.endpoint).alias("endpoint"), "id", created.alias("created")))
    current = L.union_all(parts)
    has_invoices = current.where(F.col("endpoint") == "/invoices").limit(1).count() > 0
    keep = F.lit(True) if not has_invoices else (
        (F.col("endpoint") == "/items") | (F.col("created") >= F.lit(cursor)))
    return current.where(keep).select("endpoint", "id", F.lit(cursor).alias("cursor_date"))


def first_seen(spark: SparkSession, folder: str, spec: EntitySpec, runs: DataFrame) -> DataFrame:
    """``(id, first_seen)``: when each key first arrived in a valid row."""
    valid, _ = L.valid_records(spark, folder, spec, runs=runs, rows=B.landed_rows(spark, folder, spec))
    return valid.groupBy("id").agg(F.min("received_at").alias("first_seen"))


def count_change_gate(spark: SparkSession, folder: str) -> DataFrame:
    """For each incremental run: the source's reported total against the keys
    stored before the run started; an unknown total means load.

    Stored keys are counted by day of first arrival, so each run needs one
    cumulative daily count plus the keys of its own day: no run ever scans
    all keys, and no single task holds a whole endpoint."""
    L.configure(spark)
    runs = L.sync_runs(spark, folder)
    inc = runs.where(F.col("mode") == "incremental").select("run_id", "endpoint", "started_at", "source_total")
    parts = []
    for spec in INCREMENTAL:
        seen = first_seen(spark, folder, spec, runs).withColumn("endpoint", F.lit(spec.endpoint))
        parts.append(seen)
    seen = L.union_all(parts).withColumn("day", F.to_date("first_seen"))
    from pyspark.sql.window import Window
    daily = seen.groupBy("endpoint", "day").agg(F.count(F.lit(1)).alias("n"))
    r = inc.withColumn("day", F.to_date("started_at"))
    # Runs and daily key counts in one ordered sequence per endpoint (both are
    # bounded by the calendar, not by data volume): a run sees the keys of
    # every earlier day.
    timeline = (daily.select("endpoint", "day", "n", F.lit(None).cast("long").alias("run_id"))
                .unionByName(r.select("endpoint", "day", F.lit(0).cast("long").alias("n"), "run_id")))
    by_day = Window.partitionBy("endpoint").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    prior = (timeline.withColumn("earlier", F.sum("n").over(by_day)).where(F.col("run_id").isNotNull())
             .select("run_id", "earlier"))
    same_day = (r.join(seen, ["endpoint", "day"]).where(F.col("first_seen") < F.col("started_at"))
                .groupBy("run_id").agg(F.count(F.lit(1)).alias("same_day")))
    local = F.coalesce("earlier", F.lit(0)) + F.coalesce("same_day", F.lit(0))
    out = inc.join(prior, "run_id", "left").join(same_day, "run_id", "left")
    return out.select("run_id", "endpoint", F.col("source_total").alias("source_n"), local.cast("long").alias("local_n"),
                      (F.col("source_total").isNull() | (F.col("source_total") > local)).alias("changed"))


def landing_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantines landed rows that fail a check (first reason wins) and
    writes the clean rows, one copy each, for bronze loading."""
    L.configure(spark)
    runs = L.sync_runs(spark, folder).select("run_id", F.col("status").alias("_status"))
    probe = T.StructType([T.StructField("id", T.VariantType())])
    out = W.new_run_folder(spark, "landing")
    bad_parts = []
    for feed in FEEDS:
        df = L.read_table(spark, folder, feed)
        grouped = df.groupBy("batch_id", "position").agg(
            F.count(F.lit(1)).alias("copies"), F.first("run_id").alias("run_id"), F.first("record").alias("record"),
            *[F.first(c).alias(c) for c in df.columns if c not in ("batch_id", "position", "run_id", "record")])
        parsed = L.parse_records(grouped, probe).join(runs, "run_id", "left")
        key = F.col("_r.id")
        reason = (F.when(~F.col("parsable"), "unparsable")
                  .when(key.isNull() | F.is_variant_null(key), "no_key")
                  .when(F.coalesce(F.col("_status") != "ok", F.lit(True)), "run_not_ok")
                  .when(F.col("copies") > 1, "replayed"))
        checked = parsed.withColumn("reason", reason)
        clean = checked.where(F.col("reason").isNull() | (F.col("reason") == "replayed")).select(*df.columns)
        W.publish(clean, f"{out}/clean/{feed}")
        bad_parts.append(checked.where(F.col("reason").isNotNull()).select(
            F.lit(feed).alias("feed"), "batch_id", "position", "reason", "copies"))
    return W.publish(L.union_all(bad_parts), f"{out}/quarantine")


def day_runs(runs: DataFrame, day: dt.date) -> DataFrame:
    """Sync runs started on a day (UTC)."""
    start = dt.datetime.combine(day, dt.time())
    return runs.where((F.col("started_at") >= F.lit(start)) & (F.col("started_at") < F.lit(start + dt.timedelta(days=1))))


def rows_of(run_ids: list[int]) -> L.RowScope:
    """Only rows of these runs; the list reaches the scan, which skips files and row groups of other runs."""
    return L.RowScope(row_filter=F.col("run_id").isin(run_ids))


def before_day(day: dt.date) -> L.RowScope:
    return L.RowScope(run_filter=F.col("started_at") < F.lit(dt.datetime.combine(day, dt.time())))


def bronze_incremental_load(spark: SparkSession, folder: str, day: dt.date | None = dt.date(2026, 6, 15),
                            database: str | None = None) -> DataFrame:
    """One day's incremental sync: each run of the day is gated on its reported
    total against the keys stored before, its records are upserted into that
    bronze table, and the day is noted once every table is written.

    Reads the stored tables (loaded from earlier runs where missing) and the
    day's landed rows, and rewrites the slices of their keys.  Without ``day``
    it loads the day after the last one noted."""
    L.configure(spark)
    store = Warehouse(spark, database)
    names = {s.endpoint: f"bronze_{s.table}" for s in INCREMENTAL}
    day = day or min(dt.date.fromisoformat(store.properties(n)["synced_day"]) for n in names.values()) + dt.timedelta(days=1)
    runs = runs_in_use(spark, folder, store, INCREMENTAL)
    load_bronze(spark, folder, store, tuple(s for s in INCREMENTAL if names[s.endpoint] not in store), before_day(day))
    today = W.cut_lineage(day_runs(runs, day).where((F.col("mode") == "incremental") & F.col("endpoint").isin(list(names))))
    ids = [r.run_id for r in today.select("run_id").distinct().collect()]

    def keys(spec: EntitySpec) -> DataFrame:
        landed, _ = L.valid_records(spark, folder, spec, rows_of(ids), runs=runs)
        known = store.read(names[spec.endpoint]).select("id", F.lit(True).alias("known"))
        return landed.select("run_id", "id").distinct().join(known, "id", "left")

    per_run = L.union_all([keys(s) for s in INCREMENTAL]).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("ids"), F.count_if(F.col("known").isNull()).alias("new"))
    counts = W.row_counts({e: store.read(n) for e, n in names.items()})
    gated = (today.join(_report(spark, list(counts.items()), "endpoint string, stored_before bigint"), "endpoint")
             .join(per_run, "run_id", "left")
             .withColumn("skipped", F.col("source_total").isNotNull() & (F.col("source_total") <= F.col("stored_before")))
             .withColumn("applied", F.coalesce(F.col("status") == "ok", F.lit(False)) & ~F.col("skipped")))
    taken = lambda c: F.when(F.col("applied"), F.coalesce(c, F.lit(0))).otherwise(0).cast("long")
    report = W.cut_lineage(gated.select("endpoint", "run_id", "stored_before", "skipped", taken("ids").alias("upserted"),
                                        (F.col("stored_before") + taken("new")).alias("rows_after"), "applied"))
    applied: dict[str, list[int]] = {}
    for r in report.where("applied").select("endpoint", "run_id").distinct().collect():
        applied.setdefault(r.endpoint, []).append(r.run_id)
    W.run_concurrently((s.table, lambda s=s: load_bronze(spark, folder, store, (s,), rows_of(applied[s.endpoint])))
                       for s in INCREMENTAL if s.endpoint in applied)
    for name in names.values():
        store.set_properties(name, synced_day=day.isoformat())
    return report.drop("applied")


def sync_to(spark: SparkSession, folder: str, store: Warehouse, limit: dt.datetime | None = None) -> DataFrame:
    """Applies to each bronze table all good runs that started after its own cursor and before ``limit``.

    A table's cursor is the start of the last run applied to it.  It is stored with the table and
    moves once the table is written, so a table that failed catches up at the next call, and a
    repeated call applies nothing.  Returns one row per endpoint; raises after the other tables
    are done when one fails."""
    L.configure(spark)
    runs = runs_in_use(spark, folder, store)
    specs = {s.endpoint: s for s in ALL_SPECS}
    cursors = {e: store.properties(f"bronze_{s.table}").get("cursor") for e, s in specs.items()}
    known = _report(spark, list(cursors.items()), "endpoint string, cursor string").withColumn("cursor", F.to_timestamp("cursor"))
    due = runs.join(known, "endpoint").where((F.col("status") == "ok") & (F.col("cursor").isNull() | (F.col("started_at") > F.col("cursor"))))
    due = due.where(F.col("started_at") < F.lit(limit)) if limit else due
    waiting = {r.endpoint: r for r in due.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("n"), F.max("started_at").cast("string").alias("last"), F.min("run_id").alias("first_id"), F.max("run_id").alias("last_id")).collect()}

    def apply(endpoint: str) -> tuple:
        name, cursor, w = f"bronze_{specs[endpoint].table}", cursors[endpoint], waiting.get(endpoint)
        rows = store.read(name).count() if name in store else 0
        if w is None and name in store:
            return endpoint, cursor, cursor, 0, rows, 0, 0, rows
        of_runs = F.col("run_id").between(w.first_id, w.last_id) if w else F.lit(False)  # lets the scan skip other runs
        in_turn = F.col("started_at") <= F.to_timestamp(F.lit(w.last)) if w else F.lit(False)
        in_turn = in_turn & (F.col("started_at") > F.to_timestamp(F.lit(cursor))) if cursor else in_turn
        scope = L.RowScope((F.col("endpoint") == endpoint) & in_turn, of_runs)
        landed = W.cut_lineage(B.bronze_table(spark, folder, specs[endpoint], scope, runs=runs, arrival=True))
        delivered, replaced = landed.count(), 0
        if name in store:
            replaced = landed.join(store.read(name), "id", "left_semi").count()
            landed = arrived_later(landed, store.read(name))
        store.upsert(name, landed, "id")
        if w:
            store.set_properties(name, cursor=w.last)
        return endpoint, cursor, w.last if w else cursor, w.n if w else 0, rows, delivered - replaced, replaced, store.read(name).count()

    endpoints = [r.endpoint for r in L.sync_runs(spark, folder).select("endpoint").distinct().collect() if r.endpoint in specs]
    done = W.run_concurrently((e, lambda e=e: apply(e)) for e in endpoints)
    report = _report(spark, list(done.values()), "endpoint string, cursor_before string, cursor_after string, runs_applied bigint, "
                                                 "rows_before bigint, inserted bigint, replaced bigint, rows_after bigint")
    return report.withColumns({c: F.to_timestamp(c) for c in ("cursor_before", "cursor_after")})


def sync_catch_up(spark: SparkSession, folder: str, first_until: dt.datetime = dt.datetime(2026, 5, 1), database: str | None = None) -> DataFrame:
    """Brings all bronze tables up to ``first_until`` and then up to date, and reports the second step."""
    store = Warehouse(spark, database)
    sync_to(spark, folder, store, first_until)
    return sync_to(spark, folder, store)


def silver_incremental_refresh(spark: SparkSession, folder: str, day: dt.date = dt.date(2026, 6, 15),
                               database: str | None = None) -> DataFrame:
    """Refreshes sales invoices, their lines and line taxes for the keys that changed on ``day``.

    Reads the stored tables (built from earlier runs where missing) and the day's
    landed rows, and rewrites the slices of changed keys.  An invoice whose stored
    state arrived later keeps it.  All new rows are ready before the first table
    changes, and bronze changes last, so a refresh that failed is repeated whole."""
    L.configure(spark)
    store, invoices = Warehouse(spark, database), BY_TABLE["facturas_venta"]
    runs = runs_in_use(spark, folder, store, (invoices,))
    if "bronze_facturas_venta" not in store:
        load_bronze(spark, folder, store, (invoices,), before_day(day))
    saved_silver(spark, folder, store, REFRESHED)
    ids = [r.run_id for r in day_runs(runs, day).select("run_id").distinct().collect()]
    landed = W.cut_lineage(B.bronze_table(spark, folder, invoices, rows_of(ids), runs=runs, arrival=True))
    changed = W.cut_lineage(arrived_later(landed, store.read("bronze_facturas_venta")))
    fresh = Lake(spark, folder, bronze={"facturas_venta": changed})
    rows = W.run_concurrently((t, lambda t=t: W.cut_lineage(keep_references(spark, store, t, fresh.silver(t)))) for t in REFRESHED)
    for t in REFRESHED:
        store.change(f"silver_{t}", changed.select(F.col("id").alias(silver_key(t))), rows[t])
    store.upsert("bronze_facturas_venta", changed, "id")
    n_keys, counts = landed.count(), W.row_counts({t: store.read(f"silver_{t}") for t in REFRESHED})
    return _report(spark, [(t, counts[t], n_keys) for t in reversed(REFRESHED)],
                   "table_name string, rows bigint, changed_keys bigint")
