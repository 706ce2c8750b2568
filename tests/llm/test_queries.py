"""Every job over a small folder of documents with odd rows, against plain versions in Python."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from ledgerloom.llm import queries as Q
from tests.llm import texts as T

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs():
    return T.rows(T.odd_texts())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, docs):
    return T.write(spark, tmp_path_factory.mktemp("docs"), docs)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return T.write(spark, tmp_path_factory.mktemp("none"), [])


def by_id(df):
    found = df.collect()
    out = {r.doc_id: r for r in found}
    assert len(out) == len(found)
    return out


@pytest.mark.parametrize("name", [
    "syncmer_fingerprints", "packed_windows", "source_mix", "token_files", "quality_verdicts", "passage_dedup",
    "license_notices", "near_duplicate_classes", "pseudonymised_documents", "boilerplate_free_documents"])
def test_empty_table(spark, empty, name):
    assert getattr(Q, name)(spark, empty).count() == 0


def test_syncmer_fingerprints(spark, folder, docs):
    got = by_id(Q.syncmer_fingerprints(spark, folder))
    order = sorted(docs, key=lambda r: -r[0])
    assert len(got) == len(docs)
    prints = defaultdict(set)
    for (doc_id, text, *_), (_, following, *_) in zip(order, order[1:] + order[:1]):
        text, following, row = text or "", following or "", got[doc_id]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        prints[text].add(row.fingerprint)
        if edited == text:
            assert row.fingerprint == row.edited_fingerprint and row.near_edited == 1
        if len(text) > 1000 and len(set(text.split())) > 100:
            assert row.near_edited > 0.25
    assert all(len(p) == 1 for p in prints.values())


def tokenized(name, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [np.array(library.encode(t or "", add_special_tokens=False).ids + [2], "<u4") for t in texts]


def test_token_files(spark, folder, docs):
    got, start = by_id(Q.token_files(spark, folder)), 0
    order = sorted(docs, key=lambda r: r[0])
    for (doc_id, *_), ids in zip(order, tokenized("byte_bpe_50k.json", [r[1] for r in order])):
        assert (got[doc_id].start, got[doc_id].n_tokens, got[doc_id].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes())), doc_id
        start += len(ids)


def test_packed_windows(spark, folder, docs):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in Q.packed_windows(spark, folder).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for (doc_id, *_), ids in zip(docs, tokenized("word_bpe_49k.json", [r[1] for r in docs])):
        at = 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at and r.length > 0
            at += r.length
        assert at == rows[0].window <= 4096 and at & (at - 1) == 0


def test_source_mix(spark, folder, docs):
    got = by_id(Q.source_mix(spark, folder))
    sizes = {d: len(WORD.findall(t or "")) for d, t, *_ in docs}
    source = {d: s for d, _, _, s, _ in docs}
    names = sorted({s for s in source.values() if s is not None}) + [None]
    total = Counter()
    for d, n in sizes.items():
        total[source[d]] += n
    weight = {s: [3, 1, 2][i % 3] for i, s in enumerate(names)}
    target, left, open_ = {}, 1.5 * sum(sizes.values()), list(names)
    while True:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = [s for s in open_ if share[s] > 2 * total[s]]
        if not full:
            break
        for s in full:
            target[s] = 2 * total[s]
            left -= target[s]
            open_.remove(s)
    target |= share
    taken = Counter()
    for d, r in got.items():
        assert (r.size, r.source_size) == (sizes[d], total[source[d]])
        assert r.target == pytest.approx(target[source[d]])
        assert 0 <= r.taken <= 2 * r.size and r.taken == sum(p.n for p in r.pieces)
        taken[source[d]] += r.taken
    assert len(got) == len(docs)
    for s in names:
        assert abs(taken[s] - target[s]) <= 64
    assert {d: r.taken for d, r in by_id(Q.source_mix(spark, folder)).items()} == {d: r.taken for d, r in got.items()}


def test_quality_verdicts(spark, folder, docs):
    got = by_id(Q.quality_verdicts(spark, folder))
    for doc_id, text, *_ in docs:
        text = text or ""
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)), text[:80]
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (r.base_failed and r.kept)
    prose = [r for r in got.values() if r.n_words > 20 and not r.base_failed]
    assert prose and all(r.kept for r in prose)


def test_passage_dedup(spark, folder, docs):
    got, seen, removed = by_id(Q.passage_dedup(spark, folder)), set(), 0
    for doc_id, text, *_ in sorted(docs, key=lambda r: r[0]):
        words = WORD.findall(text or "")
        windows = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        gone = {i + k for i, w in enumerate(windows) if w in seen for k in range(50)}
        seen.update(windows)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        r = got[doc_id]
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()), doc_id
        removed += len(gone)
    assert removed > 500


def test_near_duplicate_classes(spark, folder, docs):
    got, prints = by_id(Q.near_duplicate_classes(spark, folder)), {}
    for doc_id, text, *_ in docs:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        votes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in votes) > len(votes))
        assert got[doc_id].fingerprint == f"{prints[doc_id]:016x}"
    parent = {d: d for d in prints}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    ids = sorted(prints)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    assert {d: r.component_id for d, r in got.items()} == {d: root(d) for d in ids}
