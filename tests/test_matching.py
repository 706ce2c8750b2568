"""Duplicate parties, on made-up contacts."""

import itertools
import random
from collections import defaultdict
from ledgerloom.operators import matching

PARTY = "api_id string, nombre string, tax_id string, email string, phones array<string>"
#: Made-up contacts; those that start with the same letter are one party.
KNOWN = [
    ("a1", "Repuestos La Palma SRL", "131-22345-6", None, []), ("a2", "REPUESTOS PALMA, S.R.L.", "131223456", None, []), ("a3", "Repuestos Palma", None, "p@palma.test", []),
    ("a4", "repuestos de la palma", "0000000", "P@palma.test ", []),
    ("b1", "José Báez Núñez", None, None, ["+1 (809) 555-1234"]), ("b2", "Jose Baes", "0000000", None, [None, "", "809-555-1234 ext. 7"]), ("b3", "Nuñez Vaez José", "", None, ["18095551234"]),
    ("c1", "Repuestos Santa Fe", None, "p@palma.test", []), ("d1", "Ana Báez Núñez", None, None, ["8095551234"]), ("e1", "José Báez", None, None, ["8095559999"]),
    ("f1", None, None, "p@palma.test", ["8095551234"]), ("g1", "S.A.", "1111111", None, None), ("h1", "S.A.", "1111111", "", ["12"]), ("i1", "Ana", None, "", ["12"])]


def groups(df):
    found = defaultdict(set)
    for r in df.collect():
        found[r.group_id].add(r.api_id)
        assert r.matched_on
    assert all(min(g) == k for k, g in found.items())
    return sorted(map(sorted, found.values()))


def test_true_and_false_duplicates_are_told_apart(spark):
    parties = spark.createDataFrame([*KNOWN, ("a3", "Repuestos Palma", "131223456", None, [])], PARTY)
    assert groups(matching.same_party(parties)) == [["a1", "a2", "a3", "a4"], ["b1", "b2", "b3"]]
    assert matching.same_party(parties.limit(0)).collect() == []


def test_groups_equal_comparing_all_pairs(spark):
    rng = random.Random(5)
    words = ["ana", "luz", "rosa", "mejia", "polanco"]
    rows = [(f"{i:03}", " ".join(rng.sample(words, rng.randrange(1, 5))), rng.choice([None, None, None, str(1200 + rng.randrange(60))]),
             rng.choice([None, f"m{rng.randrange(30)}"]), [f"809555{rng.randrange(60):04}" for _ in range(rng.randrange(3))]) for i in range(250)]

    def same(a, b):
        x, y = sorted((set(a[1].split()), set(b[1].split())), key=len)
        agree = x == y or (x < y and len(y) - len(x) == 1 and len(y) > 2)
        return (a[2] and a[2] == b[2]) or (agree and ((a[3] and a[3] == b[3]) or set(a[4]) & set(b[4])))

    group = {r[0]: {r[0]} for r in rows}
    for a, b in itertools.combinations(rows, 2):
        if same(a, b) and group[a[0]] is not group[b[0]]:
            group[a[0]] |= group[b[0]]
            for member in group[b[0]]:
                group[member] = group[a[0]]
    want = sorted({tuple(sorted(g)) for g in group.values() if len(g) > 1})
    assert groups(matching.same_party(spark.createDataFrame(rows, PARTY))) == list(map(list, want)) != []
