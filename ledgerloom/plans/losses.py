"""Source values that typing loses: present in the record, NULL or without rows in the tables.

Lenient typing keeps a load going when the source sends ``"n/a"`` as an amount or an object
where lines belong.  These losses show what it cost, and a strict build stops on them.
A lost value is named by the table, the record's id, the line numbers and the column.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import json_values as J
from ledgerloom.operators.flatten import Field, explode_json_array
from ledgerloom.plans import silver_children as SC
from ledgerloom.plans.lake import Lake
from ledgerloom.plans.specs import BY_TABLE, EntitySpec
from ledgerloom.sources import landing as L

#: Bronze tables with amounts, dates or times.
TYPED = ("contactos", "facturas_venta", "cotizaciones", "facturas_compra", "pagos", "notas_credito", "notas_debito", "ordenes_compra")
TYPED_KINDS = ("numeric", "date", "timestamp")
_DIGITS = r"^[0-9]+\z"


def _named(table: str, rows: DataFrame, id: str, lost: list[Column], linea: str | None = None, impuesto_linea: str | None = None) -> DataFrame:
    """One row per entry of ``lost``: structs ``(column_name, value)``, NULL where nothing is lost."""
    at = [(F.col(c) if c else F.lit(None)).cast("long").alias(n) for n, c in (("linea", linea), ("impuesto_linea", impuesto_linea))]
    return rows.select(F.lit(table).alias("table_name"), F.col(id).alias("id"), *at, F.inline(F.array_compact(F.array(*lost))))


def _lost(column: str, sent: Column, when: Column) -> Column:
    return F.when(when, F.struct(F.lit(column).alias("column_name"), sent.alias("value")))


def lost_columns(bronze: DataFrame, table: str) -> DataFrame:
    """Amounts, dates and times of a bronze table that are NULL though the record holds a value.

    Only records with a NULL among these columns are parsed again."""
    columns = [c for c in BY_TABLE[table].columns if c.kind in TYPED_KINDS]
    sent = EntitySpec("", "", tuple(replace(c, kind="text") for c in columns))
    schema = L.record_schema(sent)
    some = bronze.where(F.exists(F.array(*[F.col(c.name).isNull() for c in columns]), lambda n: n)).select(
        "id", "datos_originales", *[F.col(c.name).isNotNull().alias(f"_has_{c.name}") for c in columns])
    texts = L.parse_records(some, schema, "datos_originales").selectExpr(
        "id", *[f"_has_{c.name}" for c in columns],
        *[f"{J.blank_to_null(L.field_value(schema, c.path, 'text', record_col='datos_originales'))} AS {J.ident(c.name)}" for c in columns])
    return _named(table, texts, "id", [_lost(c.name, F.col(c.name), F.col(c.name).isNotNull() & ~F.col(f"_has_{c.name}")) for c in columns])


def lost_arrays(bronze: DataFrame, spec: SC.ChildSpec) -> DataFrame:
    """Records whose lines are not a list."""
    text = F.col(spec.array_column)
    content = F.when(text.startswith('"'), F.try_variant_get(F.try_parse_json(text), "$", "string")).otherwise(text)
    return _named(spec.table, bronze, "id", [_lost(spec.array_column, content, text.isNotNull() & ~F.ltrim(text).startswith("["))])


def lost_fields(table: str, rows: DataFrame, keep: dict[str, str], array_json: Column, fields: tuple[Field, ...]) -> DataFrame:
    """Amounts and integer ids of list elements that are NULL though the element holds a value.

    ``keep``: the columns that name the list, by their output name (``id``, ``linea``)."""
    typed = tuple(f for f in fields if f.kind in ("num", "int"))
    sent = tuple(Field(f"_sent_{f.name}", f.path, "sent") for f in typed)
    position = "impuesto_linea" if "linea" in keep else "linea"
    read = explode_json_array(rows, [F.col(c).alias(n) for n, c in keep.items()], array_json, typed + sent, position)

    def lost(f: Field) -> Column:
        value = F.col(f"_sent_{f.name}")
        there = value.rlike(_DIGITS) if f.kind == "int" else value != ""
        return _lost(f.name, value, F.col(f.name).isNull() & there)

    return _named(table, read, "id", [lost(f) for f in typed], "linea", "impuesto_linea" if "linea" in keep else None)


def _parts(lake: Lake) -> Iterator[DataFrame]:
    for table in TYPED:
        yield lost_columns(lake.bronze(table), table)
    for spec in SC.CHILDREN:
        bronze, lines = lake.bronze(spec.header), SC.lines_json(spec)
        if any(f.kind in ("num", "int") for f in spec.fields):
            yield lost_fields(spec.table, bronze, {"id": "id"}, lines, spec.fields)
        if spec.member is None and spec.header != "productos":
            yield lost_arrays(bronze, spec)
    for tax in SC.TAXES:
        spec = SC.CHILD_BY_TABLE[tax.lines]
        taxed = SC.child_lines(lake.bronze(spec.header), replace(spec, fields=tuple(f for f in spec.fields if f.name == SC.TAX_TEXT)))
        yield lost_fields(tax.table, taxed, {"id": spec.parent_key, "linea": "linea"}, F.col(SC.TAX_TEXT), SC.tax_fields(tax.deductible))


def typing_losses(lake: Lake) -> DataFrame:
    """``table_name, id, linea, impuesto_linea, column_name, value`` of every lost value."""
    return L.union_all(list(_parts(lake)))


class LostValues(ValueError):
    """A strict build met values that typing would lose."""


def fail_on_losses(lake: Lake) -> None:
    """Raises :class:`LostValues`, naming some lost values, if there are any."""
    some = typing_losses(lake).limit(5).collect()
    if some:
        raise LostValues("values lost by typing: " + "; ".join(
            f"{r.table_name} {'/'.join(str(k) for k in (r.id, r.linea, r.impuesto_linea) if k is not None)} {r.column_name} = {r.value!r}" for r in some))
