"""Properties of the silver build over the sf0.01 landing tables."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.jobs import checks, pipeline
from ledgerloom.operators import integrity as I
from ledgerloom.plans import silver_children as SC
from ledgerloom.plans.lake import Lake


@pytest.fixture(scope="module")
def lake(spark, data_dir):
    return Lake(spark, os.path.join(data_dir, "sf0.01"))


def test_repair_keeps_rows_leaves_no_orphans_and_is_idempotent(spark, lake):
    names = sorted({r.child for r in I.REFERENCES} | {r.parent for r in I.REFERENCES})
    tables = lake.silver_tables(names)
    before = {r.child_table + "." + r.column_name: r.orphans for r in I.orphan_audit(spark, tables).collect()}
    assert sum(before.values()) > 0
    repaired, report = I.nullify_orphans(spark, tables)
    assert {r.child_table + "." + r.column_name: r.repaired for r in report.collect()} == before
    for name in {r.child for r in I.REFERENCES}:
        assert repaired[name].count() == tables[name].count()
    assert all(r.orphans == 0 for r in I.orphan_audit(spark, repaired).collect())
    _, again = I.nullify_orphans(spark, repaired)
    assert all(r.repaired == 0 for r in again.collect())


def test_line_numbers_run_from_one_without_gaps(lake):
    for spec in SC.CHILDREN:
        df = lake.silver(spec.table)
        w = Window.partitionBy(spec.parent_key)
        bad = df.select((F.max("linea").over(w) - F.count(F.lit(1)).over(w)).alias("gap"),
                        F.min("linea").over(w).alias("first")).where("gap <> 0 OR first <> 1")
        assert bad.limit(1).count() == 0, spec.table


def test_silver_keys_are_unique_and_not_null(spark, data_dir):
    assert checks.primary_key_violations(spark, os.path.join(data_dir, "sf0.01")).count() == 0


def test_child_and_tax_rows_have_parents(spark, data_dir):
    rows = checks.foreign_key_violations(spark, os.path.join(data_dir, "sf0.01"))
    structural = {ln.label for ln in checks.structural_links()}
    assert rows.where(F.col("relation").isin(*structural)).count() == 0


def test_reconcile_counts_all_ok(spark, data_dir):
    rows = pipeline.reconcile_counts(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert len(rows) == 17 and all(r.status == "OK" for r in rows)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flattening_adds_no_shuffle_and_no_python(lake):
    for name in [c.table for c in SC.CHILDREN] + [t.table for t in SC.TAXES]:
        plan = _plan(lake.silver(name))
        assert "Python" not in plan and "ArrowEval" not in plan, name
        # the only exchange is the bronze dedupe of the header feed (plus the run-id broadcast)
        assert plan.count("Exchange hashpartitioning") == 1, name


def test_json_columns_are_not_published(lake):
    for name in [c.table for c in SC.CHILDREN]:
        assert SC.TAX_TEXT not in lake.silver(name).columns
