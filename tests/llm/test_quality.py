"""Quality rules on made-up texts, against plain versions in Python."""

import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import quality as Q
from tests.llm import texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def repeated(words: list[str]) -> int:
    places, covered = {}, set()
    for i in range(len(words) - 4):
        places.setdefault(tuple(words[i : i + 5]), []).append(i)
    for at in places.values():
        if len(at) > 1:
            covered |= {i + k for i in at for k in range(5)}
    return len(covered)


def rejected_by(text: str | None) -> set[str]:
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    n, chars = len(words), sum(map(len, words))
    return {rule for rule, bad in {
        "few_words": n < 10, "repeated_windows": 100 * repeated(words) > 20 * n, "symbols": 10 * len(re.findall(r"[#*$%&|<>]", text)) > n,
        "duplicate_lines": 10 * (len(lines) - len(set(lines))) > 3 * len(lines), "word_length": chars < 2 * n or chars > 15 * n,
        "shouting": 2 * sum(c.isupper() for c in text) > chars}.items() if bad}


def made_up() -> list[str | None]:
    rng = random.Random(2)
    vocabulary = ["".join(rng.choice("abcde") for _ in range(rng.randint(1, 9))) for _ in range(90)]

    def prose(n):
        return " ".join(rng.choices(vocabulary, k=n))

    odd = [prose(40) + " #" * k for k in (3, 5)] + ["\n".join([prose(6)] * k + [prose(7) for _ in range(9)]) for k in (2, 4, 6)]
    odd += [prose(30).upper(), "a b c d e f g h i j k l", " ".join(w * 9 for w in vocabulary[:20])]
    for size in (5, 6, 12, 50, 200):  # repeats around a fifth of the words
        odd += [f"{prose(size)} {passage} {prose(size)} {passage}" for passage in (prose(k) for k in (5, 6, 10, 12))]
    return texts.odd_texts() + odd


def test_kept_documents_are_those_that_no_rule_rejects(spark):
    rows = texts.rows(made_up()) + texts.rows([None, made_up()[-1]])  # repeated ids and rows
    docs = spark.createDataFrame(rows, texts.SCHEMA).withColumn("n_words", F.lit("another column"))
    want = sorted((r[0], r[1]) for r in rows if not rejected_by(r[1]))
    kept = Q.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == want
    judged = Q.judge(docs).collect()
    assert sorted((r.doc_id, r.text) for r in judged if r.kept) == want and len(judged) == len(rows)
    assert {r.n_repeat_words == repeated(WORD.findall(r.text or "")) for r in judged} == {True}
    reasons = [rejected_by(r[1]) for r in rows]
    assert set().union(*reasons) == {"few_words", "repeated_windows", "symbols", "duplicate_lines", "word_length", "shouting"}


@pytest.mark.parametrize("reverse", [False, True])
def test_each_rule_decides_alike_in_any_order(spark, reverse):
    docs = spark.createDataFrame([(t,) for t in made_up()], "text string")
    rules = Q.rules_for(F.col("text"), F.col("w"))
    rows = docs.withColumn("w", Q.words(F.col("text"))).select("text", Q.rejected(sorted(rules, reverse=reverse), rules).alias("bad"), *[r.alias(n) for n, r in rules.items()]).collect()
    for r in rows:
        assert {n for n in rules if r[n]} == rejected_by(r.text)
        assert r.bad == bool(rejected_by(r.text))


def test_rules_are_ordered_by_rejections_per_second(spark):
    sample = spark.range(2000)
    dear = F.forall(F.sequence(F.lit(0), F.lit(3000)), lambda i: F.col("id") + i >= 0)
    order = Q.rule_order(sample, {"never": F.col("id") < 0, "dear": dear & (F.col("id") % 2 == 0), "cheap": F.col("id") % 2 == 0})
    assert order == ["cheap", "dear", "never"]


def test_no_documents(spark):
    assert Q.keep_good(spark.createDataFrame([], texts.SCHEMA)).collect() == []
