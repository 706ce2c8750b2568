"""Replaces personal data and secrets by keyed surrogates of the same kind and format.

Detected are e-mail addresses, phone, payment card and account (IBAN) numbers, IP addresses, access
keys, private keys, assigned secrets, and names: all capitalised words after a form of address, and
every other mention of them in the same document.  Names that never follow a form of address stay.

Surrogates belong to entities, not to spellings.  ``+1 (988) 555-2485`` and ``988-555-2485`` are one
number: both get the same new digits, each in its own format.  Likewise addresses and names in other
case, and a card number that is assigned to a token.  A surrogate follows from a secret key, so an
entity has the same one in every document.  Digits become digits and letters letters, marks stay; cards
and accounts keep valid check digits, phones their country, names their script and the gender of
the form of address.  Secrets without a letter or digit are masked already and stay.

Distinct entities must keep distinct surrogates, and no surrogate may be an entity that
occurs.  All are checked for that at once; those that clash draw again, longer
ones after a few draws, until none is left.

Null texts stay null.  Repeated rows get the same result, and rows may share a ``doc_id`` or have none;
texts without such data are returned unchanged.
"""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import workspace as W

FEMALE = "Mrs|Ms|Miss|Frau|Sra|Señora|Mme|Madame|Госпожа|Κυρία"
MALE = "Mr|Herr|Sr|Señor|Monsieur|Господин|Κύριος"
_LOWER = "".join(filter(str.islower, map(chr, range(0x2000))))
_CAPITAL = rf"[^\W\d_{_LOWER}]"
#: A capitalised word that is no form of address or title.
NAME = rf"\b(?!(?:{FEMALE}|{MALE}|Dr|Prof)\b){_CAPITAL}[^\W\d_]+"
#: What may stand before a word of a name: titles, initials, "O'" and the like.
_BEFORE = rf"(?:(?:Dr|Prof)\b\.? ?|{_CAPITAL}\. ?|{_CAPITAL}['’]|(?:von|van|de|der|den|del|la|da|di|du) )*"
FULL_NAME = rf"{_BEFORE}{NAME}(?:[ -]{_BEFORE}{NAME})*"
SECRET_NAMES = "password|token|secret|api[_-]?key"
PATTERNS = {
    "private_key": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]+-----END [A-Z ]{0,20}PRIVATE KEY-----",
    "email": r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "access_key": r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b|\bgh[pousr]_[0-9A-Za-z]{36}\b",
    "secret": rf"""(?i:{SECRET_NAMES})["']?[ \t]*[:=]+>?[ \t]*(?:"[^"\n]+"|'[^'\n]+'|["']?[^\s"',;]+)""",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "ip6": r"(?<![\w:])(?=[0-9a-fA-F:]*[0-9])(?:[0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{0,4}(?![\w:])",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "phone": r"(?<![\w+])\+\d{1,3}[ -]?(?:\(\d{1,4}\)[ -]?)?\d{2,4}(?:[ -]?\d{2,4}){1,4}(?!\d)|(?<![\w(])\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\w-])\d{3}-\d{3}-\d{4}(?![\w-])",
    "card": r"(?<![\w-])\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7}(?![\w-])",
    "female": rf"\b(?:{FEMALE})\.? {FULL_NAME}",
    "male": rf"\b(?:{MALE})\.? {FULL_NAME}",
}
DETECT = re.compile("|".join(f"(?P<{kind}>{p})" for kind, p in PATTERNS.items()))
_NAME = re.compile(NAME)
_ASSIGNED = re.compile(rf"""(?i:{SECRET_NAMES})["']?[ \t]*[:=]+>?[ \t]*["']?""")
_OWN_KIND = re.compile("|".join(f"(?P<{kind}>{PATTERNS[kind]})" for kind in ("email", "access_key", "card", "iban")))
#: Country codes of phone numbers: one digit, the two-digit ones, else three.
COUNTRY_CODE = re.compile(r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})|")
#: The country of phone numbers written without a country code.
HOME_CODE = "1"
#: What a text must hold to be searched.
HINT = rf"[0-9@]|(?i:{SECRET_NAMES})|(?:{FEMALE}|{MALE})\.? "
#: Draws in a value's own format before longer surrogates are drawn.
OWN_FORMAT_DRAWS = 4
#: Syllables for names, by script; the last two are the endings of female and male names.
SYLLABLES = {
    "LATIN": ("ba be da do fe ga ka la le li lo ma me mi na ni no ra re ri ro sa se ta te ti va ve vi".split(), "na", "n"),
    "CYRILLIC": ("ба ва ве да ди га ка ла ле ли ма ми на ни ра ре ри са се та ти".split(), "на", "н"),
    "GREEK": ("βα γα δα δη κα λα λε λι μα μι να νι ρα ρε ρι σα σε τα τι".split(), "να", "νος"),
}


def luhn(digits: str) -> bool:
    """True if the last digit is the check digit of a payment card number."""
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def check_digits(country: str, account: str) -> str:
    """The two check digits of an account number."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02}"


def _checked(kind: str, value: str) -> int:
    """How many characters of a match are valid: all, none, or an account number without the words after it."""
    if kind == "card":
        return len(value) * luhn(re.sub(r"\D", "", value))
    if kind == "iban":
        ends = (m.start() for m in reversed(list(re.finditer(r" |$", value))))
        return next((e for e in ends if e > 14 and check_digits(value[:2], value[4:e].replace(" ", "")) == value[2:4]), 0)
    if kind == "ip6":
        try:
            return len(value) * bool(ipaddress.IPv6Address(value) and re.search(r"\w{3}", value))
        except ValueError:
            return 0
    return len(value)


def detect(text: str) -> Iterator[tuple[str, str, int, int]]:
    """``(kind, value, start, end)`` of what is found, in order; names word by word, without the form of address."""
    found, names = [], {}
    for m in DETECT.finditer(text):
        kind, start, end = m.lastgroup, m.start(), m.end()
        if kind in ("female", "male"):
            for word in _NAME.finditer(text, start, end):
                names.setdefault(word[0].lower(), kind)
                found.append((kind, word[0], *word.span()))
            continue
        if kind == "private_key":
            kind, start, end = "secret", text.index("KEY-----", start) + 8, text.rindex("-----END", start, end)
        elif kind == "secret":
            start = _ASSIGNED.match(text, start).end()
            end -= text[start - 1] in "\"'" and text[end - 1] == text[start - 1]
            if not any(c.isalpha() or c.isdigit() for c in text[start:end]):
                continue
            own = _OWN_KIND.fullmatch(text, start, end)
            kind = own.lastgroup if own and _checked(own.lastgroup, own[0]) == end - start else kind
        if size := _checked(kind, text[start:end]):
            found.append((kind, text[start : start + size], start, start + size))
    return _with_mentions(text, found, names) if names else iter(found)


def _with_mentions(text: str, found: list[tuple[str, str, int, int]], names: dict[str, str]) -> Iterator[tuple[str, str, int, int]]:
    """``found`` and the other mentions of ``names``; each is of the kind that the name last had, or has first."""
    at = 0
    for item in [*found, None]:
        for word in _NAME.finditer(text, at, item[2] if item else len(text)):
            if word[0].lower() in names:
                yield names[word[0].lower()], word[0], *word.span()
        if item:
            yield item
            at = item[3]
            if item[0] in ("female", "male"):
                names[item[1].lower()] = item[0]


def entity(kind: str, value: str) -> str:
    """What a value names, in one spelling for all its formats."""
    if kind in ("email", "female", "male"):
        return value.lower()
    if kind == "phone":
        digits = re.sub(r"\D", "", value.replace("(0)", ""))
        return f"+{digits}" if value[0] == "+" else f"+{HOME_CODE}{digits}"
    if kind in ("card", "iban"):
        return re.sub("[ -]", "", value)
    return ipaddress.IPv6Address(value).compressed if kind == "ip6" else value


def dress(kind: str, new: str, mention: str) -> str:
    """An entity's surrogate in the format of one of its mentions."""
    if kind in ("female", "male"):
        return new.upper() if mention.isupper() else new.capitalize()
    if kind == "email":
        return new.upper() if mention.isupper() else "".join(c.upper() if m.isupper() else c for c, m in zip(new, mention.ljust(len(new))))
    if kind not in ("phone", "card", "iban"):
        return new
    if kind == "phone":
        new = new[1:] if mention[0] == "+" else new[1 + len(HOME_CODE):]
    rest = iter(new)
    return re.sub(r"\(0\)|\w", lambda m: m[0] if m[0] == "(0)" else next(rest), mention) + "".join(rest)


def surrogate(kind: str, value: str, key: bytes, attempt: int = 0) -> str:
    """An entity of the same kind and form that only the key leads to."""
    stream = hashlib.shake_256(hmac.digest(key, f"{kind}\n{value}\n{attempt}".encode(), "sha256")).digest(4 * (len(value) + attempt) + 64)
    draws = (int.from_bytes(stream[i : i + 4]) for i in range(0, len(stream), 4))

    def like(c: str) -> str:
        if c.isdigit():
            return str(next(draws) % 10)
        if c.isalpha():
            return chr((65 if c.isupper() else 97) + next(draws) % 26)
        return c

    if kind in ("female", "male"):
        script = "CYRILLIC" if re.match("[а-яё]", value) else "GREEK" if re.match("[α-ωά-ώ]", value) else "LATIN"
        syllables, *ends = SYLLABLES[script]
        name = "".join(syllables[next(draws) % len(syllables)] for _ in range(3 + attempt // 4)) + ends[kind == "male"]
        return name
    longer = max(0, attempt - OWN_FORMAT_DRAWS + 1)
    if kind == "email":
        local, _, host = value.partition("@")
        return "".join(map(like, local + "a" * longer)) + "@" + "".join(map(like, host.split(".")[0])) + ".example"
    if kind == "ip6" or (kind == "ip" and longer):
        return "fd00:" + ":".join(f"{next(draws) % 0xFFFF + 1:x}" for _ in range(7))
    if kind == "ip":
        return ".".join(str(next(draws) % 254 + 1) for _ in range(4))
    if kind == "access_key":
        return value[:4] + "".join(like(c) if c.isalpha() else str(next(draws) % 10) for c in value[4:])
    if kind in ("secret", "phone"):
        value += next(c for c in reversed(value) if c.isalpha() or c.isdigit()) * longer
    if kind == "secret" and re.fullmatch("[0-9a-f]+", value):
        return "".join("0123456789abcdef"[next(draws) % 16] for _ in value)
    if kind == "phone":
        country = COUNTRY_CODE.match(value)[0]
        return country + "".join(map(like, value[len(country) :]))
    if kind == "card":
        body = value[0] + "".join(map(like, value[1:-1]))
        return next(body + d for d in "0123456789" if luhn(re.sub(r"\D", "", body + d)))
    if kind == "iban":
        account = "".join(map(like, value[4:]))
        return value[:2] + check_digits(value[:2], account) + account
    return "".join(map(like, value))


def _values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(d, *e) for d, t in zip(batch["row"].to_pylist(), batch["text"].to_pylist()) for e in dict.fromkeys((k, entity(k, v)) for k, v, *_ in detect(t))]
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.string()))], names=["row", "kind", "value"])


def _drawer(key: bytes) -> Callable:
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            new = [surrogate(k, v, key, n) for k, v, n in zip(b["kind"].to_pylist(), b["value"].to_pylist(), b["attempt"].to_pylist())]
            yield pa.record_batch([b["kind"], b["value"], b["attempt"], pa.array(new, pa.string())], names=["kind", "value", "attempt", "surrogate"])
    return draw


def assign(values: DataFrame, key: bytes) -> DataFrame:
    """``(kind, value, surrogate)`` for distinct entities ``values(kind, value)``: distinct surrogates, none of them a value.

    Of values that drew the same surrogate the smallest keeps it."""
    schema = "kind string, value string, attempt int, surrogate string"
    drawn = W.cut_lineage(values.select("kind", "value", F.lit(0).alias("attempt")).mapInArrow(_drawer(key), schema))
    while True:
        owner = drawn.groupBy("surrogate").agg(F.min(F.struct("attempt", "value", "kind")).alias("owner"), F.count(F.lit(1)).alias("n"))
        shared = owner.where("n > 1").select("surrogate", "owner")
        taken = drawn.select(F.col("value").alias("surrogate")).distinct().withColumn("taken", F.lit(True))
        clash = F.coalesce("taken", F.lit(False)) | F.coalesce(F.struct("attempt", "value", "kind") != F.col("owner"), F.lit(False))
        marked = W.cut_lineage(drawn.join(shared, "surrogate", "left").join(taken, "surrogate", "left").withColumn("clash", clash).drop("owner", "taken"))
        again = marked.where("clash")
        if again.isEmpty():
            return drawn.select("kind", "value", "surrogate")
        redrawn = again.select("kind", "value", (F.col("attempt") + 1).alias("attempt")).mapInArrow(_drawer(key), schema)
        drawn = W.cut_lineage(marked.where("NOT clash").select("kind", "value", "attempt", "surrogate").unionByName(redrawn))


def _replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts = [], []
        for text, pairs in zip(batch["text"].to_pylist(), batch["pairs"].to_pylist()):
            parts, at, n = [], 0, 0
            if pairs:
                new = {(p["kind"], p["value"]): p["surrogate"] for p in pairs}
                for kind, value, start, end in detect(text):
                    parts += [text[at:start], dress(kind, new[kind, entity(kind, value)], value)]
                    at, n = end, n + 1
            texts.append(text if not parts else "".join(parts) + text[at:])
            counts.append(n)
        yield pa.record_batch([batch["doc_id"], pa.array(texts, pa.string()), pa.array(counts, pa.int64())], names=["doc_id", "text", "n_replaced"])


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """``(doc_id, text, n_replaced)`` with every detected value replaced."""
    docs = docs.select(F.col("doc_id").cast("long"), "text").withColumn("row", F.xxhash64("doc_id", "text"))
    found = W.cut_lineage(docs.where(F.col("text").rlike(HINT)).select("row", "text").mapInArrow(_values, "row long, kind string, value string").distinct())
    pairs = (found.join(assign(found.select("kind", "value").distinct(), key), ["kind", "value"])
             .groupBy("row").agg(F.collect_list(F.struct("kind", "value", "surrogate")).alias("pairs")))
    return docs.join(pairs, "row", "left").select("doc_id", "text", "pairs").mapInArrow(_replace, "doc_id long, text string, n_replaced long")
