"""Edge cases of the typing and cleansing rules on small hand-made rows.

All records below are made up for the tests; they only mimic the shape of
the accounting API's JSON.
"""

import datetime as dt
import json
from decimal import Decimal

import pytest

from ledgerloom.functions import cleanse as C
from ledgerloom.functions import json_values as J
from ledgerloom.plans import silver_headers as H
from ledgerloom.plans.specs import Column, EntitySpec
from ledgerloom.sources import landing as L


def typed(spark, records, columns):
    """Types made-up JSON records with the bronze rules; one row per record, in order."""
    L.configure(spark)
    spec = EntitySpec("t", "/t", tuple(Column(*c) for c in columns))
    df = spark.createDataFrame([(i, r) for i, r in enumerate(records)], "n int, record string")
    schema = L.record_schema(spec)
    parsed = L.parse_records(df, schema)
    out = parsed.selectExpr("n", *L.typed_columns(spec, schema)).orderBy("n")
    return [tuple(r)[1:] for r in out.collect()]


def values(spark, records, column):
    return [r[0] for r in typed(spark, records, [column])]


def test_numeric_rule(spark):
    recs = ['{"v":"12.5"}', '{"v":""}', '{"v":"1,200"}', '{"v":{}}', '{"v":true}', '{"v":false}',
            '{"v":7}', '{"v":null}', '{}']
    got = values(spark, recs, ("x", "v", "numeric"))
    assert got == [Decimal("12.5"), None, None, None, Decimal(1), Decimal(0), Decimal(7), None, None]


def test_boolean_rule(spark):
    recs = ['{"v":"SI"}', '{"v":"1"}', '{"v":2}', '{"v":"sí"}', '{"v":"y"}', '{"v":""}', '{"v":0}',
            '{"v":[]}', '{"v":null}', '{"v":[1]}', '{"v":{"a":1}}', '{"v":"no"}', '{"v":true}']
    got = values(spark, recs, ("x", "v", "boolean"))
    assert got == [True, True, True, False, False, False, False, False, None, True, True, False, True]


def test_nested_path_text(spark):
    recs = ['{"client":null}', '{"client":"7"}', '{"client":{"id":0}}', '{"client":{"id":"12"}}']
    assert values(spark, recs, ("x", "client.id")) == [None, None, "0", "12"]


def test_text_keeps_strings_and_json_text_of_others(spark):
    recs = ['{"v":"  a "}', '{"v":16.0}', '{"v":{"b":1,"a":2}}', '{"v":""}']
    assert values(spark, recs, ("x", "v")) == ["  a ", "16.0", '{"b":1,"a":2}', ""]


def test_json_text_quotes_strings_and_keeps_numbers_as_sent(spark):
    recs = ['{"v":0.0}', '{"v":"12.5"}', '{"v":{"value":0.0}}', '{"v":"client"}', '{"v":null}', '{"v":true}',
            '{"v":"true"}', '{"v":["a"]}']
    got = values(spark, recs, ("x", "v", "json"))
    assert got == ["0.0", '"12.5"', '{"value":0.0}', '"client"', None, "true", '"true"', '["a"]']


def test_dates_and_instants(spark):
    recs = ['{"d":"2025-01-05","t":"2025-01-01T11:52:02-04:00"}', '{"d":"2025-02-30","t":"garbage"}']
    got = typed(spark, recs, [("d", "d", "date"), ("t", "t", "timestamp")])
    assert got[0] == (dt.date(2025, 1, 5), dt.datetime(2025, 1, 1, 15, 52, 2))
    assert got[1] == (None, None)


def test_unparsable_and_non_object_records_are_not_parsable(spark):
    df = spark.createDataFrame([('{"id": tru',), ('[1,2]',), ('"x"',), (None,), ('{"id":"1"}',)], "record string")
    schema = L.record_schema(EntitySpec("t", "/t", (Column("x", "x"),)))
    got = [r.parsable for r in L.parse_records(df, schema).collect()]
    assert got == [False, False, False, False, True]


def _exprs(spark, rows, schema, exprs):
    df = spark.createDataFrame(rows, schema)
    return [tuple(r) for r in df.selectExpr(*exprs).collect()]


def test_tax_id_phone_and_roles(spark):
    rows = [(" 123 ", "+1 (809) 555-0100", None, '["Client","provider"]'),
            ("", "555-0100", None, "[]"),
            (None, "28095550100", None, None),
            (None, "", "8095550100", '"client"'),
            (None, None, "809-555-0100", None)]
    got = _exprs(spark, rows, "n string, p string, m string, t string",
                 [C.default_tax_id("n"), C.normalize_phone("p", "m"), C.role_flag("t", "client"),
                  C.role_flag("t", "provider")])
    assert got == [("123", "8095550100", True, True), ("0000000", None, False, False),
                   ("0000000", None, None, None), ("0000000", None, True, False),
                   ("0000000", "8095550100", None, None)]


def test_full_name_and_role_label(spark):
    rows = [(" Ana ", None, '{"name":"admin"}'), (None, None, '"admin"'), ("  ", "Pérez", None)]
    got = _exprs(spark, rows, "a string, b string, r string",
                 [C.full_name("a", "b"), C.object_name_or_json("r")])
    assert got == [("Ana", "admin"), ("", '"admin"'), ("Pérez", None)]


def test_json_number_and_array_length(spark):
    rows = [("12.5", "[1,2]"), ("0", '{"categories":[1]}'), ('"12.5"', None), ("{}", "[]"), ("[]", "x")]
    got = _exprs(spark, rows, "d string, a string",
                 [J.json_number_or_null("d"), J.json_array_length_or_zero("a")])
    assert got == [(Decimal("12.5"), 2), (Decimal(0), 0), (None, 0), (None, 0), (None, 0)]


def test_prices_and_vat_flag(spark):
    prices = json.dumps([{"price": 5, "main": False}, {"price": 9, "main": True}, {"price": 7, "main": True}])
    no_price_first = json.dumps([{"main": True}, {"price": 12.0, "main": "true"}])
    rows = [(prices, '[{"type":"ITBIS"}]'), ("[]", '[{"type":"itbis"}]'), (no_price_first, "[{}]"),
            ('{"price":1}', None)]
    b = spark.createDataFrame([(str(i), *r) for i, r in enumerate(rows)], "id string, precio string, impuestos string")
    b = b.selectExpr("id", "'x' AS nombre", "NULL AS descripcion", "NULL AS referencia", "NULL AS tipo",
                     "NULL AS tipo_item", "NULL AS estado", "precio", "NULL AS inventario", "impuestos",
                     "NULL AS categoria_id", "current_timestamp() AS sincronizado_en")
    got = [(r.precio_1, r.precio_2, r.tiene_itbis, r.costo) for r in H.productos(b).orderBy("api_id").collect()]
    assert got == [(Decimal(9), Decimal(5), True, Decimal(0)), (Decimal(0), None, False, Decimal(0)),
                   (Decimal(0), None, False, Decimal(0)), (Decimal(0), None, False, Decimal(0))]


def test_guarded_ids_blank_and_strict_booleans(spark):
    rows = [("007", "", "true"), ("-1", " ", "TRUE"), ("x-2", None, "1"), ("12\n", "a", "false")]
    got = _exprs(spark, rows, "i string, t string, b string",
                 [J.guarded_int("i"), J.blank_to_null("t"), J.strict_boolean("b")])
    assert got == [(7, None, True), (None, " ", None), (None, None, None), (None, "a", False)]


@pytest.mark.parametrize("text,expected", [("99999999999", None), ("2147483647", 2147483647)])
def test_guarded_int_must_fit(spark, text, expected):
    assert _exprs(spark, [(text,)], "i string", [J.guarded_int("i")]) == [(expected,)]


def test_phone_fallback_only_when_first_is_null(spark):
    got = _exprs(spark, [("", "8095550100"), (None, "8095550100")], "p string, m string",
                 [C.normalize_phone("p", "m")])
    assert got == [(None,), ("8095550100",)]


def test_spaces_only_trim(spark):
    got = _exprs(spark, [("\t a \t",)], "s string", [C.trim_spaces("s")])
    assert got == [("\t a \t",)]
    assert _exprs(spark, [("  a  ",)], "s string", [C.trim_spaces("s")]) == [("a",)]


def test_strict_number_rule_for_catalogs(spark):
    recs = ['{"v":"12.5"}', '{"v":true}', '{"v":""}', '{"v":18}', '{"v":"x"}']
    got = values(spark, recs, ("x", "v", "number"))
    assert got == [Decimal("12.5"), None, None, Decimal(18), None]


def test_amounts_of_any_size_keep_their_digits(spark):
    recs = ['{"v":12345678.9}', '{"v":0.0005}', '{"v":-98765432.25}', '{"v":"12345678.9"}', '{"v":16.0}']
    texts = values(spark, recs, ("x", "v", "json"))
    assert texts == ["12345678.9", "0.0005", "-98765432.25", '"12345678.9"', "16.0"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, t string")
    got = [r[0] for r in df.orderBy("n").selectExpr(J.json_number_or_null("t")).collect()]
    assert got == [Decimal("12345678.9"), Decimal("0.0005"), Decimal("-98765432.25"), None, Decimal(16)]
    assert values(spark, recs[:2], ("x", "v")) == ["12345678.9", "0.0005"]


def test_a_string_that_holds_json_stays_a_string(spark):
    recs = ['{"items":"[{\\"id\\":\\"1\\"}]"}', '{"items":[{"id":"1"}]}', '{"items":"{}"}', '{"items":[{"items":"[1]"}]}']
    got = values(spark, recs, ("x", "items", "json"))
    assert [json.loads(g) for g in got] == ['[{"id":"1"}]', [{"id": "1"}], "{}", [{"items": "[1]"}]]


def test_lines_and_taxes_held_in_strings_give_no_rows(spark):
    from pyspark.sql import functions as F

    from ledgerloom.operators import flatten as X

    df = spark.createDataFrame([('{"categories":"[{}]"}',), ('{"categories":[{"id":"1"}]}',), ('{"categories":[{"categories":"[1]"}]}',)], "p string")
    got = [r[0] for r in df.select(X.object_member_json(F.col("p"), "categories")).collect()]
    assert got == [None, '[{"id":"1"}]', '[{"categories":"[1]"}]']
    lines = spark.createDataFrame([('[{"tax":"[{}]"},{"tax":[{"id":"2"}]}]',)], "items string")
    rows = X.explode_json_array(lines, [], F.col("items"), (X.Field("tax", "tax", "json"),)).orderBy("linea").collect()
    assert [json.loads(r.tax) for r in rows] == ["[{}]", [{"id": "2"}]]


def test_only_whole_json_objects_are_records(spark):
    recs = ['{"id":"3"}', ' {"id":"3"} ', '{"id":"3"} trailing', '{"id":"3"}{"id":"4"}', "{'id':'3'}", '{"id":NaN}', '[{"id":"3"}]', '"x"', "null", "", None]
    L.configure(spark)
    df = spark.createDataFrame([(i, r) for i, r in enumerate(recs)], "n int, record string")
    spec = EntitySpec("t", "/t", (Column("x", "v"),))
    got = L.parse_records(df, L.record_schema(spec)).orderBy("n").collect()
    assert [r.parsable for r in got] == [True, True] + [False] * 9


def test_only_iso_times_become_timestamps(spark):
    recs = ['{"v":"10:30"}', '{"v":"2025"}', '{"v":"2025-03-01T10:00:00-04:00"}', '{"v":"2025-03-01"}', '{"v":"soon"}']
    got = values(spark, recs, ("x", "v", "timestamp"))
    assert got[:2] == [None, None] and got[4] is None and None not in got[2:4]
