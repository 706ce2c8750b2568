"""Referential and key integrity over silver tables, as DataFrame jobs.

Orphan counting is pre-aggregated: each child table is reduced to
``(relation, key) -> rows`` with map-side partial aggregation before any join,
so a hot key (one contact referenced by a tenth of all documents) becomes a
single row per map task instead of a skewed join partition.  Only distinct
keys meet the parent key sets.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import workspace as W
from ledgerloom.sources.landing import union_all


@dataclass(frozen=True)
class Relation:
    child: str
    column: str
    parent: str
    parent_column: str = "api_id"

    @property
    def label(self) -> str:
        return f"{self.child}.{self.column}→{self.parent}"


def _rels(child: str, pairs: tuple[tuple[str, str], ...]) -> list[Relation]:
    return [Relation(child, c, p) for c, p in pairs]


# The 25 declared references between silver tables (child column -> parent api_id).
REFERENCES: tuple[Relation, ...] = tuple(
    _rels("facturas_venta", (("cliente_api_id", "contactos"), ("vendedor_api_id", "usuarios"),
                             ("bodega_id", "bodegas"), ("centro_costo_id", "centros_costo"),
                             ("termino_pago_id", "terminos_pago")))
    + _rels("cotizaciones", (("cliente_api_id", "contactos"), ("vendedor_api_id", "usuarios"),
                             ("bodega_id", "bodegas"), ("centro_costo_id", "centros_costo")))
    + _rels("pagos", (("contacto_api_id", "contactos"), ("cuenta_bancaria_id", "cuentas_bancarias"),
                      ("centro_costo_id", "centros_costo")))
    + _rels("facturas_compra", (("proveedor_api_id", "contactos"), ("bodega_id", "bodegas"),
                                ("centro_costo_id", "centros_costo")))
    + _rels("ordenes_compra", (("proveedor_api_id", "contactos"), ("bodega_id", "bodegas"),
                               ("centro_costo_id", "centros_costo")))
    + _rels("notas_credito", (("cliente_api_id", "contactos"), ("bodega_id", "bodegas")))
    + _rels("notas_debito", (("cliente_api_id", "contactos"), ("bodega_id", "bodegas")))
    + _rels("productos", (("categoria_id", "categorias_productos"),))
    + _rels("contactos", (("vendedor_id", "usuarios"), ("termino_pago_id", "terminos_pago")))
)


def relations_frame(spark: SparkSession, relations=REFERENCES) -> DataFrame:
    return spark.createDataFrame([(r.child, r.column, r.parent) for r in relations],
                                 "child_table string, column_name string, parent_table string")


def _by_child(relations) -> dict[str, list[Relation]]:
    out: dict[str, list[Relation]] = defaultdict(list)
    for r in relations:
        out[r.child].append(r)
    return out


def orphan_keys(tables: dict[str, DataFrame], relations=REFERENCES) -> DataFrame:
    """Child key values with no parent: ``(child_table, column_name, parent_table, key, rows)``."""
    names = F.create_map(*[c for r in relations for c in (F.lit(r.label), F.struct(
        F.lit(r.child).alias("child_table"), F.lit(r.column).alias("column_name"), F.lit(r.parent).alias("parent_table")))])
    found = foreign_key_violations(tables, [Link(r.label, r.child, (r.column,), r.parent, (r.parent_column,)) for r in relations])
    return found.select(names[F.col("relation")].alias("of"), F.col("key_text").alias("key"), "rows").select("of.*", "key", "rows")


def orphan_audit(spark: SparkSession, tables: dict[str, DataFrame], relations=REFERENCES) -> DataFrame:
    """One row per relation: rows whose non-NULL key matches no parent key (as text)."""
    counts = (orphan_keys(tables, relations).groupBy("child_table", "column_name", "parent_table")
              .agg(F.sum("rows").alias("orphans")))
    return (relations_frame(spark, relations)
            .join(counts, ["child_table", "column_name", "parent_table"], "left")
            .select("child_table", "column_name", "parent_table",
                    F.coalesce(F.col("orphans"), F.lit(0)).cast("long").alias("orphans")))


def nullify_orphans(spark: SparkSession, tables: dict[str, DataFrame],
                    relations=REFERENCES) -> tuple[dict[str, DataFrame], DataFrame]:
    """Sets orphan references to NULL, keeping every row and every other column.

    Returns the repaired tables and a report ``(child_table, column_name,
    parent_table, repaired, skipped)``.  A relation whose child, parent or
    column is missing is skipped.  The orphan key sets are materialised once;
    adaptive execution picks each join from their measured sizes."""
    present, skipped = [], []
    for r in relations:
        ok = (r.child in tables and r.parent in tables and r.column in tables[r.child].columns
              and r.parent_column in tables[r.parent].columns)
        (present if ok else skipped).append(r)
    orphans = W.cut_lineage(orphan_keys(tables, present))
    sizes = {(row["child_table"], row["column_name"]): (row["n"], row["rows"]) for row in
             orphans.groupBy("child_table", "column_name")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("rows").alias("rows")).collect()}
    repaired = dict(tables)
    for child, rels in _by_child(present).items():
        df = tables[child]
        for r in rels:
            n_keys, _ = sizes.get((r.child, r.column), (0, 0))
            if not n_keys:
                continue
            bad = (orphans.where((F.col("child_table") == r.child) & (F.col("column_name") == r.column))
                   .select(F.col("key").alias("_orphan_key")).withColumn("_orphan", F.lit(True)))
            bad = W.sent_if_few(bad, n_keys)
            cols = df.columns
            joined = df.join(bad, F.col(r.column).cast("string") == F.col("_orphan_key"), "left")
            df = joined.select(*[F.when(F.col("_orphan").isNull(), F.col(c)).alias(c) if c == r.column
                                 else F.col(c) for c in cols])
        repaired[child] = df
    report_rows = ([(r.child, r.column, r.parent, int(sizes.get((r.child, r.column), (0, 0))[1] or 0), False)
                    for r in present] + [(r.child, r.column, r.parent, 0, True) for r in skipped])
    report = spark.createDataFrame(report_rows, "child_table string, column_name string, parent_table string, "
                                                "repaired bigint, skipped boolean")
    return repaired, report


# ------------------------------------------------------------------ keys

def key_text(cols: list[str]) -> Column:
    """Key columns' texts joined by ``|``, NULL parts as the empty string."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def primary_key_violations(tables: dict[str, DataFrame], keys: dict[str, list[str]]) -> DataFrame:
    """``(table_name, key_text, rows)`` for keys with a NULL part or more than one row."""
    parts = []
    for name, cols in keys.items():
        any_null = F.lit(False)
        for c in cols:
            any_null = any_null | F.col(c).isNull()
        counted = (tables[name].groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
                   .where(any_null | (F.col("rows") > 1)))
        parts.append(counted.select(F.lit(name).alias("table_name"), key_text(cols).alias("key_text"), "rows"))
    return union_all(parts)


@dataclass(frozen=True)
class Link:
    """A (possibly composite) reference: child columns -> parent columns."""
    label: str
    child: str
    child_cols: tuple[str, ...]
    parent: str
    parent_cols: tuple[str, ...]


def foreign_key_violations(tables: dict[str, DataFrame], links: list[Link]) -> DataFrame:
    """``(relation, key_text, rows)``: each distinct orphan key value per link.

    A child key with any NULL part passes.  Parent keys and the child keys of all links
    are counted together, in one partially aggregated pass per parent key: a key that no
    parent has is an orphan of each link that counted it.  Rows carry the numbers of
    parent and link, not their names, which would take more memory than the keys."""
    parents: dict[tuple, list[Link]] = defaultdict(list)
    by_child: dict[str, list[tuple]] = defaultdict(list)
    for ln in links:
        of_parent = parents[ln.parent, ln.parent_cols]
        by_child[ln.child].append((list(parents).index((ln.parent, ln.parent_cols)), len(of_parent), ln.child_cols))
        of_parent.append(ln)

    def key(parent: int, link: int | None, text: Column) -> Column:
        return F.struct(F.lit(parent).alias("parent"), F.lit(link).cast("int").alias("link"), text.alias("key_text"))

    def all_set(cols) -> Column:
        return reduce(Column.__and__, [F.col(c).isNotNull() for c in cols])

    parts = [tables[child].select(F.inline(F.array(*[key(p, i, F.when(all_set(cols), key_text(list(cols)))) for p, i, cols in keys])))
             .where(F.col("key_text").isNotNull()) for child, keys in by_child.items()]
    parts += [tables[parent].where(all_set(cols)).select(F.inline(F.array(key(p, None, key_text(list(cols))))))
              for p, (parent, cols) in enumerate(parents)]
    most = max(map(len, parents.values()))
    counted = union_all(parts).groupBy("parent", "key_text").agg(
        F.count_if(F.col("link").isNull()).alias("known"), *[F.count_if(F.col("link") == i).alias(f"rows_{i}") for i in range(most)])
    labels = F.array(*[F.array(*[F.lit(ln.label) for ln in lns]) for lns in parents.values()])
    return (counted.where("known = 0").select("parent", "key_text", F.posexplode(F.array(*[f"rows_{i}" for i in range(most)])).alias("link", "rows"))
            .where("rows > 0").select(labels[F.col("parent")][F.col("link")].alias("relation"), "key_text", "rows"))
