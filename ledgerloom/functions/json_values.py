"""Typing rules for loosely shaped JSON values, as Spark SQL expressions.

Records are parsed once with ``from_json`` (Jackson).  Leaves that are read as
text are declared ``string``: Jackson hands back a JSON string's content and,
for any other value, its compact JSON text (``16.0`` stays ``16.0``, object keys
keep their order).  It writes decimals from ten million on and below a
thousandth with an exponent; those are read again as variants.  Leaves whose JSON *kind* matters
(number versus numeric string, boolean versus text) are declared ``variant``.

Every helper takes SQL expression text and returns SQL expression text, so a
whole typed projection is handed to Spark in one ``selectExpr`` call; all of
it is built-in expressions under whole-stage codegen, with no Python per row.
"""

from __future__ import annotations

import re

DECIMAL = "decimal(18,6)"

# Texts that the lenient boolean rule reads as true (compared in lower case).
TRUE_WORDS = ("true", "1", "yes", "si")

_DIGITS_ONLY = r"^[0-9]+\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_JSON_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"
_JSON_SCALAR = r"^(-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|true|false|null)\z"
_ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}.*)?\z"
_EXPONENT = r"^-?[0-9]+(\.[0-9]+)?E-?[0-9]+\z"
_STRUCT_WRAPPER = r'^[{]"v":|[}]$'


def lit(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


# ---------------------------------------------------------------- variants

def variant_kind(v: str) -> str:
    """Spark's type name of a variant value (``STRING``, ``BIGINT``,
    ``DECIMAL(p,s)``, ``BOOLEAN``, ``OBJECT<..>``, ``ARRAY<..>``, ``VOID``)."""
    return f"schema_of_variant({v})"


def variant_at(v: str, path: str) -> str:
    """Sub-value at a JSON path; NULL when missing or when a step is not an object."""
    return f"try_variant_get({v}, {lit(path)}, 'variant')"


def variant_text(v: str) -> str:
    """Text rule: a string gives its content, any other value its JSON text,
    JSON null and a missing value give NULL."""
    return f"try_variant_get({v}, '$', 'string')"


def variant_json(v: str) -> str:
    """JSON text of a variant (strings keep their quotes); JSON null gives NULL.
    Variants store ``16.0`` as an integral decimal; the ``.0`` is put back."""
    k = variant_kind(v)
    return (f"CASE WHEN {v} IS NULL OR is_variant_null({v}) THEN NULL "
            f"WHEN {k} LIKE 'DECIMAL(%,0)' THEN concat(to_json({v}), '.0') ELSE to_json({v}) END")


def variant_numeric(v: str) -> str:
    """Lenient number: JSON numbers and numeric strings parse, true is 1 and
    false is 0; blank, unparsable, objects and arrays give NULL."""
    return f"try_variant_get({v}, '$', '{DECIMAL}')"


def variant_number(v: str) -> str:
    """Strict number: JSON numbers and numeric strings parse; booleans, blank,
    unparsable, objects and arrays give NULL."""
    return f"CASE WHEN {variant_kind(v)} = 'BOOLEAN' THEN NULL ELSE {variant_numeric(v)} END"


def variant_boolean(v: str) -> str:
    """Lenient boolean: a string is true only if its lower case is one of
    ``TRUE_WORDS`` (every other string is false); numbers are true when
    non-zero; arrays and objects when non-empty; JSON null gives NULL."""
    k = variant_kind(v)
    words = ", ".join(lit(w) for w in TRUE_WORDS)
    return (f"CASE WHEN {k} = 'STRING' THEN lower({variant_text(v)}) IN ({words}) "
            f"WHEN {k} = 'BOOLEAN' THEN try_variant_get({v}, '$', 'boolean') "
            f"WHEN {k} LIKE 'ARRAY%' THEN size(try_variant_get({v}, '$', 'array<variant>')) > 0 "
            f"WHEN {k} LIKE 'OBJECT%' THEN {k} <> 'OBJECT<>' "
            f"WHEN {v} IS NULL OR {k} = 'VOID' THEN NULL "
            f"ELSE try_variant_get({v}, '$', 'double') <> 0 END")


# ---------------------------------------------------------------- raw text

def quote_json_string(s: str) -> str:
    """A text as a JSON string literal (quoted and escaped)."""
    return f"regexp_replace(to_json(named_struct('v', {s})), {lit(_STRUCT_WRAPPER)}, '')"


def holds_json_string(source: str, key: str) -> str:
    """Whether a JSON text may give ``key`` a string that itself looks like an
    object or array.  Cheap, and true only for the few texts worth a second parse."""
    pattern = '"' + re.escape(key) + r'"\s*:\s*"\s*[\[{]'
    return f"{source} RLIKE {lit(pattern)}"


def json_text(raw: str, value: str, suspect: str) -> str:
    """JSON text of a value given its text ``raw`` (a string's content, any
    other value's JSON text).  Most values are decided from ``raw`` alone; a text
    that could be either a string or something else (``suspect`` says so for
    objects and arrays) consults ``value``, the same value as a variant, which
    Spark computes for those rows only."""
    container = f"substring(ltrim({raw}), 1, 1) IN ('{{', '[')"
    quoted = quote_json_string(raw)
    return (f"CASE WHEN {raw} IS NULL THEN NULL WHEN {container} AND NOT ({suspect}) THEN {raw} "
            f"WHEN NOT {container} AND NOT {raw} RLIKE {lit(_JSON_SCALAR)} THEN {quoted} "
            f"WHEN {variant_kind(value)} = 'STRING' THEN {quoted} "
            f"WHEN {raw} RLIKE {lit(_EXPONENT)} THEN to_json({value}) ELSE {raw} END")


def plain_text(raw: str, value: str) -> str:
    """Text of a value as sent: a number that ``raw`` gives with an exponent is taken from the variant."""
    return f"CASE WHEN {raw} RLIKE {lit(_EXPONENT)} THEN {variant_text(value)} ELSE {raw} END"


def text_date(s: str) -> str:
    """``YYYY-MM-DD`` text to a date; anything else, including impossible
    days such as ``2025-02-30``, gives NULL."""
    return f"CASE WHEN {s} RLIKE {lit(_ISO_DATE)} THEN try_cast({s} AS date) END"


def text_timestamp(s: str) -> str:
    """ISO-8601 date or instant text (offset honoured) to a timestamp; anything
    else, such as a bare year or time of day, gives NULL."""
    return f"CASE WHEN {s} RLIKE {lit(_ISO_TIME)} THEN try_cast({s} AS timestamp) END"


def blank_to_null(s: str) -> str:
    """``''`` becomes NULL, without trimming."""
    return f"nullif({s}, '')"


def text_numeric(s: str) -> str:
    """Numbers and numeric strings parse; ``''`` and unparsable text give NULL."""
    return f"try_cast(nullif({s}, '') AS {DECIMAL})"


def guarded_int(s: str) -> str:
    """Text of ASCII digits only (no sign, spaces or trailing newline) that
    fits an int; anything else gives NULL."""
    return f"CASE WHEN {s} RLIKE {lit(_DIGITS_ONLY)} THEN try_cast({s} AS int) END"


def strict_boolean(s: str) -> str:
    """Only the texts ``true`` and ``false`` convert; anything else is NULL."""
    return f"CASE {s} WHEN 'true' THEN true WHEN 'false' THEN false END"


def json_number_or_null(json_text_expr: str) -> str:
    """Keeps a value whose JSON text is a plain number (optional minus, digits,
    optional decimals); strings (quoted), objects and arrays give NULL."""
    s = json_text_expr
    return f"CASE WHEN {s} RLIKE {lit(_JSON_NUMBER)} THEN try_cast({s} AS {DECIMAL}) END"


def json_array_length_or_zero(json_text_expr: str) -> str:
    """Length of a JSON array given as text; 0 for NULL or a non-array."""
    return f"CAST(coalesce(json_array_length({json_text_expr}), 0) AS int)"
