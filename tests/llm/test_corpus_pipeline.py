"""The whole corpus pipeline on made-up documents with odd rows."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline as P
from ledgerloom.llm import quality, simhash
from tests.llm import texts


@pytest.fixture(scope="module")
def made_up():
    prose = texts.odd_texts(seed=4, n=80)
    rows = texts.rows([f"{t}\nRead all of our terms here" if t and i % 2 else t for i, t in enumerate(prose)], sources=[f"site{i}" for i in range(12)] + [None])
    copies = [(10_000 + i, rows[40 + i % 3][1], "en", f"site{i % 12}", 0) for i in range(30)]  # exact copies
    near = [(20_000 + i, rows[-1][1] + f" {i}", "en", "site1", 0) for i in range(5)]
    return rows + copies + near + [rows[30], (None, rows[31][1], None, None, None), (rows[32][0], rows[33][1], "en", "site2", 1)]


@pytest.fixture(scope="module")
def stages(spark, made_up, tmp_path_factory):
    """What every stage was given and what it gave, as written and read again."""
    folder, out = texts.write(spark, tmp_path_factory.mktemp("docs"), made_up), tmp_path_factory.mktemp("stages")
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in P.STAGES:
        given = docs
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
        seen[name] = given, docs
    return seen


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_all_but_the_last_stage_return_documents(stages):
    for name, (given, got) in list(stages.items())[:-1]:
        assert got.schema == given.schema, name
        assert 0 < got.count(), name


def test_rejected_documents_go_and_clean_ones_stay(stages):
    given, got = stages["quality rules"]
    bad = quality.judge(given).where("NOT kept").count()
    assert sum(rows(got).values()) == given.count() - bad and bad > 0 and not rows(got) - rows(given)


def test_shared_lines_stay_once(stages):
    given, got = stages["line dedup"]
    held = F.array_contains(F.split("text", "\n"), "Read all of our terms here")
    assert given.where(held).count() > 10
    assert {r.doc_id for r in got.where(held).collect()} == {given.where(held).agg(F.min("doc_id")).first()[0]}
    assert got.count() == given.count()
    assert got.where("n_chars <> length(text)").count() == 0


def test_one_document_of_each_group_stays(stages):
    given, got = stages["near duplicates"]
    prints = [simhash.fingerprint(r.text) for r in got.collect()]
    assert len(set(prints)) == len(prints) and not rows(got) - rows(given)
    assert set(prints) <= {simhash.fingerprint(r.text) for r in given.collect()}
    assert all(((a ^ b) % 2**64).bit_count() > simhash.MAX_BITS for i, a in enumerate(prints) for b in prints[:i])


def test_every_mixed_document_is_packed_whole(spark, stages):
    mixed, pieces = stages["packing"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = Counter()
    for r in mixed.collect():
        want[r.doc_id] += len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1
    got = {r.doc_id: r.n for r in pieces.groupBy("doc_id").agg(F.sum("length").alias("n")).collect()}
    assert got == want


def test_an_empty_corpus_gives_nothing(spark, tmp_path):
    assert P.run(spark, texts.write(spark, tmp_path / "none", [])).count() == 0
