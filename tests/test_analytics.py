"""Jobs without reference SQL, checked against brute-force versions."""

import math
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerloom.jobs import checks, pipeline
from ledgerloom.operators import graph as G
from ledgerloom.operators import integrity as I
from ledgerloom.plans.lake import Lake
from ledgerloom.plans.specs import BY_ENDPOINT
from ledgerloom.sources import landing as L
from tests import landing


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def brute_paths(edges):
    """All root-to-leaf paths by plain depth-first search."""
    children = defaultdict(list)
    for p, c, q in edges:
        children[p].append((c, q))
    out = []

    def walk(root, node, qty, depth, path):
        for child, q in children[node]:
            total = None if qty is None or q is None else qty * q
            if child in path:
                out.append((root, child, total, depth, True))
            elif child in children:
                walk(root, child, total, depth + 1, path + [child])
            else:
                out.append((root, child, total, depth, False))
    for root in list(children):
        walk(root, root, Decimal(1), 1, [root])
    return out


def test_path_expansion_with_nesting_and_cycles(spark):
    # made-up kit graph: A -> B (2) -> C (3); A -> D (NULL qty); B -> A closes a cycle
    edges = [("A", "B", Decimal(2)), ("B", "C", Decimal(3)), ("A", "D", None), ("B", "A", Decimal(1)),
             ("E", "", Decimal(5)), ("E", None, Decimal(1))]
    df = spark.createDataFrame(edges, "parent string, child string, qty decimal(18,6)")
    def order(t):
        return tuple("" if x is None else str(x) for x in t)

    got = sorted(((r.root, r.leaf, r.qty, r.depth, r.cycle) for r in G.expand_paths(df).collect()), key=order)
    assert got == sorted(brute_paths(edges), key=order)


def test_orphan_audit_matches_brute_force(spark, folder):
    lake = Lake(spark, folder)
    keys = {t: {r[0] for r in lake.silver(t).select("api_id").collect()} for t in {r.parent for r in I.REFERENCES}}
    want = {}
    for rel in I.REFERENCES:
        vals = [r[0] for r in lake.silver(rel.child).select(rel.column).collect()]
        want[(rel.child, rel.column)] = sum(1 for v in vals if v is not None and v not in keys[rel.parent])
    got = {(r.child_table, r.column_name): r.orphans for r in checks.orphan_audit(spark, folder).collect()}
    assert got == want


def test_keyed_upsert_equals_current_records(spark, folder):
    merged = {r.id: (r.record, r.received_at, r.origen) for r in pipeline.keyed_upsert(spark, folder).collect()}
    cur, _ = L.current_records(spark, folder, BY_ENDPOINT["/payments"])
    current = {r.id: (r.record, r.received_at) for r in cur.select("id", "record", "received_at").collect()}
    assert {k: v[:2] for k, v in merged.items()} == current
    assert {v[2] for v in merged.values()} <= {"stored", "batch"}


def test_bill_payment_reconciliation_matches_brute_force(spark, folder):
    lake = Lake(spark, folder)
    known = {r.api_id for r in lake.silver("pagos").select("api_id").collect()}
    applied = defaultdict(list)
    for r in lake.silver("facturas_compra_pagos_aplicados").collect():
        applied[r.factura_compra_api_id].append(r)
    got = {r.api_id: r for r in checks.bill_payment_reconciliation(spark, folder).collect()}
    bills = lake.silver("facturas_compra").collect()
    assert set(got) == {b.api_id for b in bills}
    for b in bills:
        rows = applied[b.api_id]
        amount = sum((r.monto for r in rows if r.monto is not None), Decimal(0))
        g = got[b.api_id]
        assert (g.applied_n, g.applied_amount) == (len(rows), amount)
        assert g.difference == (None if b.total_pagado is None else b.total_pagado - amount)
        assert g.unknown_payments == sum(1 for r in rows if r.pago_id is None or str(r.pago_id) not in known)


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 201).selectExpr("(id * 77) % 211 AS a", "((id + 1) * 77) % 211 AS b")
    got = G.connected_components(edges).collect()
    assert len(got) == 201 and len({r.component for r in got}) == 1
    assert got[0].component == min(r.node for r in got)


def test_small_quantities_are_not_rounded_on_the_way(spark):
    edges = [("K", "A", Decimal("0.001")), ("A", "B", Decimal("0.0005")), ("B", "C", Decimal(1000))]
    paths = G.expand_paths(spark.createDataFrame(edges, "parent string, child string, qty decimal(18,6)"))
    assert paths.where("root = 'K'").selectExpr("cast(sum(qty) AS decimal(28,6))").first()[0] == Decimal("0.0005")


def test_invalid_creation_dates_are_not_synced(spark, tmp_path):
    contacts = [(1, {"id": str(i), "created_at": c}) for i, c in enumerate(
        ["2026-06-20T10:00:00-04:00", "12:30:00", "2026", None, "2020-01-01T00:00:00Z", "soon"])]
    folder = landing.write(spark, tmp_path, {"feed_contacts": contacts, "feed_invoices": [(1, {"id": "9"})]})
    assert [(r.endpoint, r.id) for r in pipeline.incremental_slice(spark, folder).collect()] == [("/contacts", "0")]
