"""Takes back sync runs that delivered bad data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import workspace as W
from ledgerloom.jobs import pipeline as P
from ledgerloom.plans import bronze as B
from ledgerloom.plans.specs import ALL_SPECS, EntitySpec
from ledgerloom.sources import landing as L
from ledgerloom.warehouse import Warehouse


def undo_runs(spark: SparkSession, folder: str, store: Warehouse, spec: EntitySpec, run_ids: list[int]) -> tuple[int, int]:
    """Makes a stored bronze table what it would be without these runs; returns the keys restored and removed.

    Only records that are stored as one of the runs delivered them change: they take the last state that
    another good run delivered, or go.  Their slices are overwritten together, so the table stays readable
    when this fails.  The runs are noted with the table, and later loads skip them."""
    name = f"bronze_{spec.table}"
    bad = W.cut_lineage(B.bronze_table(spark, folder, spec, P.rows_of(run_ids), arrival=True).select("id", *B.ARRIVED))
    changed = W.cut_lineage(store.read(name).join(W.sent_if_few(bad, bad.count()), ["id", *B.ARRIVED], "left_semi").select("id"))
    n = changed.count()
    undone = {*P.undone_runs(store, spec), *run_ids}
    rest = L.sync_runs(spark, folder).where(~F.col("run_id").isin(list(undone)))
    before = W.cut_lineage(B.bronze_table(spark, folder, spec, runs=rest, arrival=True, keys=W.sent_if_few(changed, n)))
    restored = before.count()
    if n:
        store.change(name, changed, before)
    store.set_properties(name, undone_runs=",".join(map(str, sorted(undone))))
    return restored, n - restored


def undo_sync_runs(spark: SparkSession, folder: str, day: dt.date = dt.date(2026, 6, 21), database: str | None = None) -> DataFrame:
    """Undoes all good runs started on ``day`` (UTC) in the bronze tables, which are loaded first where missing.

    Reports per endpoint of the sync log.  Endpoints are undone independently; undoing a day again changes nothing."""
    L.configure(spark)
    store, runs = Warehouse(spark, database), L.sync_runs(spark, folder)
    P.load_bronze(spark, folder, store, tuple(s for s in ALL_SPECS if f"bronze_{s.table}" not in store))
    undone: dict[str, list[int]] = {}
    for r in P.day_runs(runs, day).where("status = 'ok'").select("endpoint", "run_id").distinct().collect():
        undone.setdefault(r.endpoint, []).append(r.run_id)

    def undo(spec: EntitySpec) -> tuple:
        ids = undone.get(spec.endpoint, [])
        changed = undo_runs(spark, folder, store, spec, ids) if ids else (0, 0)
        return spec.endpoint, len(ids), *changed, store.read(f"bronze_{spec.table}").count()

    done = W.run_concurrently((s.table, lambda s=s: undo(s)) for s in ALL_SPECS)
    counts = ("undone_runs", "restored", "removed", "rows_after")
    report = spark.createDataFrame(list(done.values()), "endpoint string, " + ", ".join(f"{c} bigint" for c in counts))
    return runs.select("endpoint").distinct().join(report, "endpoint", "left").select("endpoint", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])
