"""What the source sends: edits of single fields, and which fields occur."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import json_values as J
from ledgerloom.sources import landing as L

#: Strings, numbers, and what stands between them in a JSON text.
_TOKEN = r'"(?:[^"\\]|\\.)*"|-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|[^"0-9-]+'
_FLOATING = r"[0-9]E[-0-9]|\.0([,}\]]|$)"
#: Names of JSON kinds by the Python type of a parsed value.
KINDS = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def comparable(v: str) -> str:
    """Text that is equal for equal JSON values; NULL for JSON null and a missing value.

    Variants sort keys and drop closing zeros already; only numbers sent with an exponent need
    to be written out."""
    text = f"to_json({v})"
    plain = "regexp_replace(cast(try_cast(t AS decimal(38,18)) AS string), '[.]?0+$', '')"
    tokens = (f"transform(regexp_extract_all({text}, {J.lit(_TOKEN)}, 0), t -> CASE WHEN t RLIKE '^-?[0-9].*[.E]' "
              f"THEN coalesce({plain}, t) ELSE t END)")
    return (f"CASE WHEN {v} IS NULL OR is_variant_null({v}) THEN NULL "
            f"WHEN {text} RLIKE {J.lit(_FLOATING)} THEN array_join({tokens}, '') ELSE {text} END")


def _fields(record: str) -> Column:
    """The top-level fields of a record as a map of variants; the last of repeated keys wins."""
    return F.expr(f"try_variant_get(try_parse_json({record}), '$', 'map<string,variant>')")


def _sent(record: str, value: str) -> str:
    """The text of field ``field`` as sent."""
    raw = f"try_element_at(filter(map_entries(from_json({record}, 'map<string,string>')), e -> e.key = field), -1).value"
    return f"CASE WHEN NOT is_variant_null({value}) THEN {J.plain_text(raw, value)} END"


def field_changes(states: DataFrame) -> DataFrame:
    """Top-level fields that differ between a record's received states, one row per change.

    ``states``: ``id, record`` and the columns of arrival.  A state is compared with the one before it;
    states sent again unchanged, most of them, are left before any text is parsed."""
    before = F.lag("record").over(Window.partitionBy("id").orderBy(*L.ARRIVAL_ORDER))
    pairs = states.select("id", *L.ARRIVAL_ORDER, "record", before.alias("before")).where("before <> record")
    both = pairs.select("*", F.inline(F.array(F.struct(_fields("record").alias("now"), _fields("before").alias("then")))))
    fields = (both.withColumn("field", F.explode(F.array_union(F.map_keys("now"), F.map_keys("then"))))
              .selectExpr("id", *L.ARRIVAL_ORDER, "record", "before", "field", "now[field] AS new", "then[field] AS old"))
    return fields.where(f"NOT ({comparable('new')} <=> {comparable('old')})").selectExpr(
        "id", "batch_id", "position", "field", "received_at", f"{_sent('before', 'old')} AS old_value", f"{_sent('record', 'new')} AS new_value")


def _paths(record: str) -> frozenset[tuple[str, type]]:
    """Path and type of every value below a record, each once."""
    found, inside = set(), [("", json.loads(record, parse_int=float))]
    while inside:
        path, value = inside.pop()
        members = ((f"{path}.{k}" if path else k, v) for k, v in value.items()) if type(value) is dict else ((path + "[]", v) for v in value)
        for at, v in members:
            kind = type(v)
            found.add((at, kind))
            if kind is dict or kind is list:
                inside.append((at, v))
    return frozenset(found)


def _count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch: records, first and last arrival of each path and kind.  Columns: groups, arrival, record."""
    for batch in batches:
        shapes, profiles = defaultdict(list), defaultdict(dict)
        for *group, at, record in zip(*(c.to_pylist() for c in batch.columns)):
            shapes[*group, _paths(record)].append(at)
        for (*group, paths), arrivals in shapes.items():
            known = [a for a in arrivals if a is not None]
            n, first, last = len(arrivals), min(known, default=None), max(known, default=None)
            profile = profiles[tuple(group)]
            for at in paths:
                seen = profile.get(at)
                if seen is None:
                    profile[at] = [n, first, last]
                    continue
                seen[0] += n
                if known:
                    seen[1] = first if seen[1] is None or first < seen[1] else seen[1]
                    seen[2] = last if seen[2] is None or last > seen[2] else seen[2]
        names = [*batch.schema.names[:-2], "path", "kind", "records", "first_seen", "last_seen"]
        rows = [(*group, path.encode("utf-8", "replace").decode(), KINDS[kind], *seen)
                for group, profile in profiles.items() for (path, kind), seen in profile.items()]
        types = [*batch.schema.types[:-2], pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)


def field_profile(rows: DataFrame, by: list[str]) -> DataFrame:
    """Paths and kinds of the JSON values in ``rows(record, received_at)``: in how many records they occur, and since when.

    Every record is read once, whatever its depth, where it lies; only one row per batch, path and kind is exchanged."""
    groups = "".join(f"{J.ident(f.name)} {f.dataType.simpleString()}, " for f in rows.select(*by).schema)
    counted = rows.select(*by, F.unix_micros("received_at"), "record").mapInArrow(
        _count_paths, groups + "path string, kind string, records bigint, first_seen bigint, last_seen bigint")
    return counted.groupBy(*by, "path", "kind").agg(
        F.sum("records").alias("records"), F.timestamp_micros(F.min("first_seen")).alias("first_seen"), F.timestamp_micros(F.max("last_seen")).alias("last_seen"))
