"""Passage removal where words or ids are easily confused."""

from ledgerloom.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string"


def test_long_words_that_differ_anywhere_are_different(spark):
    a, b = "x" * 1024, "y" * 1024
    rest = " ".join(f"w{i}" for i in range(60))
    rows = [(1, f"{rest[:100]} {a + b} {rest}"), (2, f"{rest[:100]} {b + a} {rest}"), (3, " ".join([a + b] + ["same"] * 49)), (4, " ".join([b + a] + ["same"] * 49))]
    got = {r.doc_id: r.n_removed for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: 0, 2: 60, 3: 0, 4: 0}


def test_texts_under_one_id(spark):
    passage = " ".join(f"p{i}" for i in range(55))
    rows = [(1, passage), (7, "short one"), (7, "before " + passage), (7, passage + " after " + " ".join(f"q{i}" for i in range(300))), (7, None), (None, passage)]
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed, r.kept[:20]) for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(0, 55, 0, passage[:20]), (1, 55, 0, passage[:20]), (7, 0, 0, ""), (7, 2, 0, "short one"), (7, 56, 55, "before"), (7, 356, 55, "after q0 q1 q2 q3 q4"[:20])]
