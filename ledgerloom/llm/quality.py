"""Quality rules applied as a short-circuit cascade.

Each rule is a column that is true for a document to reject.  On a bounded
sample every rule's cost and rejection rate are measured; rules then run in
the order of rejections per second, so that most bad documents meet a cheap
rule that rejects them and never reach the dear ones.  The order changes only
the time taken: a document is kept when no rule rejects it.

Null and empty texts have no words and are rejected by ``few_words``.  Every row is judged by itself:
repeated rows get the same verdict, and other columns do not matter.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.columns import WORD, let, words

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
MIN_WORDS = 10
SAMPLE_ROWS = 2_000


def count_word_chars(words: Column) -> Column:
    return F.length(F.array_join(words, "")).cast("long")


def count_symbols(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    return (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long")


def _lines(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(WORD))


def count_lines(text: Column) -> Column:
    """Lines that hold a word."""
    return F.size(_lines(text)).cast("long")


def count_duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    return let(_lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def _windows(words: Column) -> Column:
    """64-bit hashes of all windows of five words; none for texts of five words or fewer."""
    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.when(F.size(h) <= WINDOW, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.slice(h, 1, F.size(h) - (WINDOW - 1)), lambda _, i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))))


def _covered(windows: Column) -> Column:
    """Words covered by the windows that occur twice or more."""
    pairs = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
    same = lambda s, i, j: F.coalesce(F.get(s, j)["h"] == F.get(s, i)["h"], F.lit(False))
    repeated = let(pairs, lambda s: F.filter(s, lambda _, i: same(s, i, i + 1) | ((i > 0) & same(s, i, F.greatest(i - 1, F.lit(0))))))
    at = F.sort_array(F.transform(repeated, lambda s: s["at"]))
    step = lambda p, x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)))
    return let(at, lambda p: F.aggregate(F.transform(p, lambda x, i: step(p, x, i)), F.lit(0), lambda a, x: a + x))


def count_repeated_words(words: Column) -> Column:
    """Words covered by five-word windows that occur twice or more in the text."""
    return let(_windows(words), lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(_covered(w))).cast("long")


def mostly_repeated(words: Column) -> Column:
    """Whether over a fifth of the words are repeated, by :func:`count_repeated_words`.

    Of windows that are not distinct at most twice the surplus is repeated, each with five words;
    where that is a fifth or less already, the words need no counting."""
    n = F.size(words)
    return let(_windows(words), lambda w: F.when(100 * 2 * WINDOW * (F.size(w) - F.size(F.array_distinct(w))) <= 20 * n, False)
               .otherwise(100 * _covered(w) > 20 * n))


def count_capitals(text: Column) -> Column:
    """Characters that lower-casing changes."""
    text = F.coalesce(text, F.lit(""))
    return F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}", ""))


def base_rules(n_words: Column, mostly_repeated: Column) -> dict[str, Column]:
    """Too short, or over a fifth of the words in repeated windows."""
    return {"few_words": n_words < MIN_WORDS, "repeated_windows": mostly_repeated}


def content_rules(text: Column, n_words: Column, word_chars: Column, n_symbols: Column, n_dup_lines: Column) -> dict[str, Column]:
    """Markup debris, repeated lines, shouting, and words too short or long on average to be prose."""
    return {
        "symbols": 10 * n_symbols > n_words,
        "duplicate_lines": 10 * n_dup_lines > 3 * count_lines(text),
        "word_length": let(word_chars, lambda c: (c < 2 * n_words) | (c > 15 * n_words)),
        "shouting": 2 * count_capitals(text) > word_chars,
    }


def rules_for(text: Column, words: Column) -> dict[str, Column]:
    """All rules, computed from a text and its words."""
    n = F.size(words)
    return base_rules(n, mostly_repeated(words)) | content_rules(
        text, n, count_word_chars(words), count_symbols(text), count_duplicate_lines(text))


def sampled(docs: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """About ``rows`` rows to try rules on."""
    return docs.sample(min(1.0, rows / max(docs.count(), 1)), seed=7)


def rule_order(sample: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Names of the rules by falling rejections per second, measured on ``sample``."""
    sample = sample.persist()

    def seconds(rule: Column) -> tuple[float, int]:
        began = time.perf_counter()
        hits = sample.agg(F.count_if(rule)).first()[0]
        return time.perf_counter() - began, hits

    try:
        seconds(F.lit(False))  # fills the sample and starts the workers
        idle = seconds(F.lit(False))[0]
        found = {name: seconds(rule) for name, rule in rules.items()}
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda name: (-found[name][1] / max(found[name][0] - idle, 1e-3), name))


def rejected(order: list[str], rules: dict[str, Column]) -> Column:
    """True where a rule rejects; later rules in ``order`` are not computed once one has."""
    verdict = F.lit(False)
    for name in reversed(order):
        verdict = F.when(F.coalesce(rules[name], F.lit(False)), True).otherwise(verdict)
    return verdict


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the measures that the rules use (``MEASURES``; columns of these names are replaced)."""
    t = F.col(text)
    found = let(words(t), lambda w: F.struct(
        F.size(w).cast("long"), count_word_chars(w), count_symbols(t), count_duplicate_lines(t), count_repeated_words(w)))
    return docs.drop(*MEASURES).withColumn("_m", found).select("*", *[F.col("_m")[f"col{i}"].alias(n) for i, n in enumerate(MEASURES, 1)]).drop("_m")


def judge(docs: DataFrame, text: str = "text") -> DataFrame:
    """:func:`measure` plus ``base_failed`` and ``kept``."""
    n = [F.col(c) for c in MEASURES]
    failed = measure(docs, text).withColumn("base_failed", F.greatest(*base_rules(n[0], 100 * n[4] > 20 * n[0]).values()))
    rest = content_rules(F.col(text), *n[:4])
    return failed.withColumn("kept", F.when(F.col("base_failed"), False).otherwise(~rejected(rule_order(measure(sampled(docs), text), rest), rest)))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that no rule rejects.  Words are taken from a text once, for all rules."""
    t = F.col(text)
    order = rule_order(sampled(docs).select(text, words(t).alias("_words")), rules_for(t, F.col("_words")))
    return docs.where(~let(words(t), lambda w: rejected(order, rules_for(t, w))))
