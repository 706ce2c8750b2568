"""Field cleansing rules used by the silver tables (SQL expression text in, out)."""

from __future__ import annotations

from ledgerloom.functions import json_values as J

# Tax id stored for contacts that have none.
PLACEHOLDER_TAX_ID = "0000000"


def trim_spaces(c: str) -> str:
    """Trims spaces only (tabs and newlines stay), as SQL ``trim`` does."""
    return f"trim({c})"


def trimmed_or_null(c: str) -> str:
    """Trimmed text, blank to NULL."""
    return f"nullif(trim({c}), '')"


def default_tax_id(number: str) -> str:
    """Trimmed tax number, or the placeholder when NULL or blank."""
    return f"coalesce({trimmed_or_null(number)}, {J.lit(PLACEHOLDER_TAX_ID)})"


def role_flag(json_text: str, word: str) -> str:
    """Case-insensitive substring test on a JSON text; NULL stays NULL."""
    return f"{json_text} ILIKE {J.lit('%' + word + '%')}"


def normalize_phone(first: str, fallback: str) -> str:
    """Digits of the first non-NULL phone: 11 digits starting with 1 lose the
    1, 10 digits are kept, anything else is NULL.  The choice is made before
    cleaning, so a blank or invalid first phone does not fall back."""
    d = f"regexp_replace(coalesce({first}, {fallback}), '[^0-9]', '')"
    return (f"CASE WHEN length({d}) = 11 AND startswith({d}, '1') THEN substring({d}, 2, 10) "
            f"WHEN length({d}) = 10 THEN {d} END")


def digits_only(c: str) -> str:
    """All digits of a text, NULL when there are none."""
    return f"nullif(regexp_replace({c}, '[^0-9]', ''), '')"


def full_name(*parts: str) -> str:
    """Non-blank trimmed parts joined by one space; ``''`` when all are blank."""
    return f"concat_ws(' ', {', '.join(trimmed_or_null(p) for p in parts)})"


def object_name_or_json(json_text: str) -> str:
    """An object gives its ``name``; any other JSON value gives its JSON text."""
    return (f"CASE WHEN startswith(ltrim({json_text}), '{{') "
            f"THEN from_json({json_text}, 'name STRING').name ELSE {json_text} END")


def json_field(json_text: str, name: str, names: tuple[str, ...]) -> str:
    """Field ``name`` (as text) of the JSON object in ``json_text``.  Every
    field read from the same text uses the same ``names`` schema, so Spark
    parses the text once for all of them."""
    schema = ", ".join(f"{J.ident(n)} STRING" for n in names)
    return f"from_json({json_text}, {J.lit(schema)}).{J.ident(name)}"


def _elements(array_json: str, schema: str) -> str:
    return f"transform(from_json({array_json}, 'array<string>'), x -> from_json(x, {J.lit(schema)}))"


def first_price(price_json: str, main: str) -> str:
    """Price of the first element of a price list whose ``main`` is ``main``
    (JSON boolean or its string); elements without ``main`` match neither."""
    items = _elements(price_json, "price STRING, main STRING")
    return J.text_numeric(f"get(filter({items}, e -> e.main = {J.lit(main)}), 0).price")


def any_tax_of_type(tax_json: str, tax_type: str) -> str:
    """True when some element of a JSON array has ``type`` exactly ``tax_type``."""
    items = _elements(tax_json, "type STRING")
    return f"coalesce(exists({items}, e -> e.type = {J.lit(tax_type)}), false)"
