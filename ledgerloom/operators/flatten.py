"""Flattening of JSON arrays held as text: one row per element, numbered from 1.

The array text is parsed as ``array<string>`` so every element keeps its exact
JSON text whatever its kind; each element is then parsed against the wanted
struct.  A NULL, empty or non-array value yields no rows, and a null or scalar
element yields a row of NULL fields.  ``posexplode`` numbers the elements in
array order, so line numbers need no window and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions import json_values as J

_NUMBER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


@dataclass(frozen=True)
class Field:
    """An output column: ``name`` from element path ``path`` with rule ``kind``.

    Kinds: ``text`` ('' to NULL), ``raw`` (text as sent, '' kept), ``sent`` (like
    ``text``, large numbers without exponent), ``num``,
    ``int`` (guarded integer id), ``strict_bool``, ``json`` (raw JSON text of a
    nested value, kept for a further level), and the discount rules
    ``disc_pct_sales``, ``disc_pct_purchase`` and ``disc_amount``."""
    name: str
    path: str
    kind: str = "text"


VARIANT_KINDS = ("disc_pct_sales", "disc_pct_purchase", "disc_amount")


def element_schema(fields: tuple[Field, ...]) -> T.StructType:
    """Nested struct schema covering every element path the fields read."""
    tree: dict = {}
    for f in fields:
        parts = f.path.split(".")
        node = tree
        for p in parts[:-1]:
            node = node.setdefault(p, {})
        leaf = "variant" if f.kind in VARIANT_KINDS else "string"
        node.setdefault(parts[-1], leaf)
        if f.kind == "disc_amount":
            tree.setdefault("discountAmount", "string")

    def build(node: dict) -> T.StructType:
        out = []
        for k, v in node.items():
            if isinstance(v, dict):
                out.append(T.StructField(k, build(v)))
            else:
                out.append(T.StructField(k, T.VariantType() if v == "variant" else T.StringType()))
        return T.StructType(out)

    return build(tree)


def _is_number(kind: str) -> str:
    names = ", ".join(J.lit(n) for n in _NUMBER_KINDS)
    return f"({kind} IN ({names}) OR {kind} LIKE 'DECIMAL%')"


def field_expr(e: str, f: Field) -> str:
    """SQL for one typed field of the parsed element ``e``."""
    v = ".".join([e] + [J.ident(p) for p in f.path.split(".")])
    if f.kind == "text":
        return J.blank_to_null(v)
    value = f"try_variant_get(try_parse_json(_elem), {J.lit('$.' + f.path)}, 'variant')"
    if f.kind == "sent":
        return J.blank_to_null(J.plain_text(v, value))
    if f.kind in ("raw", "json"):
        return (f"CASE WHEN {J.holds_json_string('_elem', f.path.split('.')[-1])} AND {J.variant_kind(value)} = 'STRING' "
                f"THEN {J.quote_json_string(v)} ELSE {v} END")
    if f.kind == "num":
        return J.text_numeric(v)
    if f.kind == "int":
        return J.guarded_int(v)
    if f.kind == "strict_bool":
        return J.strict_boolean(v)
    kind = J.variant_kind(v)
    pct = J.text_numeric(J.variant_text(J.variant_at(v, "$.percentage")))
    if f.kind == "disc_pct_sales":
        return f"CASE WHEN {_is_number(kind)} THEN {J.variant_numeric(v)} WHEN {kind} LIKE 'OBJECT%' THEN {pct} END"
    if f.kind == "disc_pct_purchase":
        return (f"CASE WHEN {_is_number(kind)} THEN {J.variant_numeric(v)} WHEN {kind} LIKE 'OBJECT%' THEN {pct} "
                f"ELSE {J.text_numeric(J.variant_text(v))} END")
    if f.kind == "disc_amount":
        value = J.text_numeric(J.variant_text(J.variant_at(v, "$.value")))
        return f"CASE WHEN {kind} LIKE 'OBJECT%' THEN {value} ELSE {J.text_numeric(e + '.discountAmount')} END"
    raise ValueError(f.kind)


def explode_json_array(df: DataFrame, keep: list[Column], array_json: Column,
                       fields: tuple[Field, ...], position_name: str = "linea") -> DataFrame:
    """One row per element of ``array_json`` with ``keep`` columns, a 1-based
    ``position_name`` (bigint) and the typed ``fields``."""
    schema = element_schema(fields)
    exploded = df.select(*keep, F.posexplode(F.from_json(array_json, T.ArrayType(T.StringType())))
                         .alias("_pos", "_elem"))
    keep_names = [k for k in exploded.columns if k not in ("_pos", "_elem")]
    parsed = exploded.select(*keep_names, (F.col("_pos") + 1).cast("long").alias(position_name),
                             "_elem", F.from_json("_elem", schema).alias("_e"))
    return parsed.selectExpr(*[J.ident(k) for k in keep_names], position_name,
                             *[f"{field_expr('_e', f)} AS {J.ident(f.name)}" for f in fields])


def object_member_json(json_text: Column, member: str) -> Column:
    """JSON text of ``member`` when ``json_text`` is an object, else NULL; NULL for a string that holds JSON."""
    env = F.from_json(json_text, T.StructType([T.StructField(member, T.StringType())]))
    text = F.schema_of_variant(F.try_variant_get(F.try_parse_json(json_text), f"$.{member}", "variant")) == "STRING"
    suspect = json_text.rlike('"' + member + r'"\s*:\s*"\s*[\[{]')
    return F.when(F.ltrim(json_text).startswith("{") & ~F.when(suspect, F.coalesce(text, F.lit(False))).otherwise(False), env[member])
