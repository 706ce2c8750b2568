"""Secret scans against the same rules in plain Python, and what a second scan leaves undone."""

import hashlib
import re

from pyspark.sql import functions as F

from ledgerloom.llm import queries as Q
from ledgerloom.llm import secret_ledger as S
from tests.llm import texts as T

GENERAL = [("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
           ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)]
# Credentials below are made up for these tests.
TEXTS = [None, "", "no secret", "password=hunter22 Token : 'abcdef' secret=ab", "password=token:abcdefgh", "é😀 API_KEY=\"12345678\"\napikey=short",
         "x AKIA" + "Z9" * 8 + " AKIA123", "f" * 24 + "g" + "0" * 23 + " " + "ab12" * 300, "token=" + "deadbeef" * 4 + " end", "secret=" + "9" * 5000,
         "see https://me:pa55word@host/x", "-----BEGIN RSA PRIVATE KEY-----\n" + "QUJD" * 20 + "\n-----END RSA PRIVATE KEY-----", "ghp_" + "aB3" * 12,
         "token=abcdef " * 500] + ["token=copied00"] * 40


def test_general_kinds_match_plain_scan(spark, tmp_path):
    docs = T.rows(TEXTS + T.odd_texts())
    got = {r.doc_id: r for r in Q.secret_findings(spark, T.write(spark, tmp_path, docs)).collect()}
    assert len(got) == len(docs)
    for doc_id, text, *_ in docs:
        found = sorted((m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, rule, group, least) in enumerate(GENERAL)
                       for m in rule.finditer(text or "") if len(m[group]) >= least)
        row = got[doc_id]
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(f[1] == i for f in found) for i in range(3)], text
        assert row.base_sha256 == hashlib.sha256(",".join(f[2] for f in found).encode()).hexdigest()
        assert set(f[2] for f in found) <= set(row.spans.split(","))
    spans = " ".join(r.spans for r in got.values())
    assert all(kind in spans for kind in ("private_key:0:", "service_key:0:", "url_password:"))


def test_only_new_contents_and_rules_are_scanned(spark, tmp_path):
    ledger, schema = str(tmp_path / "ledger"), "path string, text string, blob int, found int"
    first = spark.createDataFrame([("a", "token=abcdef", 1, 1), ("b", "token=abcdef", 1, 1), (None, None, None, None), ("a", "plain", 1, 1)], schema)
    assert sorted((r.path or "", len(r.found)) for r in S.find_secrets(first, ledger, S.RULES[:2]).collect()) == [("", 0), ("a", 0), ("a", 1), ("b", 1)]
    assert S.read_ledger(spark, ledger).count() == 3  # two equal texts are one content
    more = first.unionByName(spark.createDataFrame([("c", "token=ghijkl", 1, 1)], schema))
    S.find_secrets(more, ledger, S.RULES[:2])
    assert S.read_ledger(spark, ledger).count() == 4
    changed = (S.RULES[0], S.Rule("access", 2, "plain", 1))
    found = S.find_secrets(more, ledger, changed)
    new = S.read_ledger(spark, ledger).where(F.array_contains("rules", "access@2")).collect()
    assert len(new) == 4 and all(r.rules == ["access@2"] for r in new)  # the unchanged rule is not applied again
    assert sorted((r.path or "", [s.kind for s in r.found]) for r in found.collect()) == [
        ("", []), ("a", ["access"]), ("a", ["assign"]), ("b", ["assign"]), ("c", ["assign"])]


def test_empty_table(spark, tmp_path):
    assert Q.secret_findings(spark, T.write(spark, tmp_path, [])).count() == 0
