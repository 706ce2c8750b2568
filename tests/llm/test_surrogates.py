"""Surrogates per entity, against a plain version.  All personal data and secrets here are invented for the tests."""

import re

import pytest

from ledgerloom.llm import surrogates as S

#: Spellings of one entity each.
ENTITIES = {
    "phone": ["+1 (988) 555-2485", "+1 988 555 2485", "+19885552485", "(988) 555-2485", "988-555-2485"],
    "email": ["jane@x.com", "Jane@x.com", "JANE@X.COM"],
    "card": ["4111111111111111", "4111 1111 1111 1111", "token=4111-1111-1111-1111", 'secret="4111111111111111"'],
    "iban": ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "token: DE89370400440532013000"],
    "ip6": ["2001:db8::ff00:42:8329", "2001:0db8:0:0:0:FF00:0042:8329"],
    "abroad": ["+44 (0)20 7946 0958", "+44 20 7946 0958"],
}


def squeezed(value: str) -> str:
    """Only what tells entities apart: letters and digits in one case, from a phone number's area code on."""
    return re.sub(r"^(?:token|secret)|^1(?=\d{10}$)|\W", "", re.sub(r"^\+1|\(0\)|\W", "", value.lower()))


def replaced(spark, texts: list) -> list:
    rows = S.pseudonymise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), b"key").collect()
    return [r.text for r in sorted(rows, key=lambda r: r.doc_id)]


def test_all_spellings_of_an_entity_get_one_surrogate_in_their_own_format(spark):
    texts = [t for spellings in ENTITIES.values() for t in spellings]
    new = dict(zip(texts, replaced(spark, texts)))
    for kind, spellings in ENTITIES.items():
        assert len({squeezed(new[t]) for t in spellings}) == 1, kind
        for t in spellings if kind not in ("email", "ip6") else ():
            assert re.sub(r"\w", "w", new[t]) == re.sub(r"\w", "w", t) and new[t] != t
    assert new["JANE@X.COM"].isupper() and new["Jane@x.com"][0].isupper() and new["jane@x.com"].islower()
    card, account = new["4111111111111111"], new["DE89370400440532013000"]
    assert S.luhn(card) and S.check_digits(account[:2], account[4:]) == account[2:4]
    assert len({squeezed(v) for v in new.values()}) == len(ENTITIES)


def test_documents_equal_replacing_by_hand(spark):
    texts = [t for v in ENTITIES.values() for t in v] + ["Mrs Miller and MILLER, Mr. Stone", "no data", "", "At 12:30:45 std::vector a::b",
             "Pay DE89 3704 0044 0532 0130 00 NOW TODAY", "DE00 3704 0044 0532 0130 00", "-----BEGIN RSA PRIVATE KEY-----\nMIIabc12\n-----END RSA PRIVATE KEY-----"]
    texts = [f"{a}. {b}" for a, b in zip(texts, texts[::-1])] + texts

    def by_hand(text: str) -> str:
        for kind, value, start, end in reversed(list(S.detect(text))):
            text = text[:start] + S.dress(kind, S.surrogate(kind, S.entity(kind, value), b"key"), value) + text[end:]
        return text

    got = replaced(spark, texts)
    assert got == [by_hand(t) for t in texts]
    assert "MIIabc12" not in got[-1] and got[-1].startswith("-----BEGIN RSA PRIVATE KEY-----\n")
    assert got[-2] == texts[-2] and got[-3].endswith(" NOW TODAY") and got[-4] == texts[-4]
    names = re.findall(r"\w+", got[-7])
    assert names[1].upper() == names[3] != names[1] and names[5] not in ("Stone", names[1])


def test_rows_without_or_with_equal_ids_keep_apart(spark):
    rows = [(None, "a@b.com"), (None, "c@d.com"), (1, "e@f.com"), (1, "a@b.com"), (None, None)]
    got = S.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), b"key").collect()
    assert len(got) == 5 and len({r.text for r in got}) == 4 and not {r.text for r in got} & {r[1] for r in rows if r[1]}


@pytest.mark.parametrize("kind, value", [("phone", "+18095550000"), ("iban", "DE89370400440532013000"), ("email", "a@b.com"), ("ip6", "fe80::1")])
def test_further_draws_differ(kind, value):
    draws = {S.surrogate(kind, value, b"key", n) for n in range(20)}
    assert len(draws) == 20 and all(S.entity(kind, d) == d for d in draws)
