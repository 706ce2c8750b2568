"""Likeness of fingerprints on texts of made-up words."""

from pyspark.sql import functions as F

from ledgerloom.llm import fingerprints

WORDS = [f"w{i * 7919 % 10007}" for i in range(600)]


def likeness(spark, a, b):
    prints = [fingerprints.smallest(fingerprints.anchors(F.col(c))) for c in "ab"]
    return spark.createDataFrame([(a, b)], "a string, b string").select(fingerprints.likeness(*prints)).first()[0]


def test_repeated_passages_match_themselves(spark):
    for text in (" ".join(WORDS[:100] * 5), "word " * 500):
        assert likeness(spark, text, text) == 1


def test_a_repeated_phrase_does_not_fill_the_fingerprint(spark):
    phrase = WORDS[:12] * 200
    assert likeness(spark, " ".join(phrase + WORDS[100:300]), " ".join(phrase + WORDS[300:500])) < 0.5


def test_inserted_and_deleted_words_keep_the_likeness(spark):
    edited = [w for i, w in enumerate(WORDS) for w in ([w, "new"] if i in (100, 250, 400) else [] if i == 500 else [w])]
    assert likeness(spark, " ".join(WORDS), " ".join(edited)) > 0.85
    assert likeness(spark, " ".join(WORDS), " ".join(WORDS[300:] + WORDS[:300])) < 0.7
