"""The trie of small made-up conversations against a plain version, cut into shards of many sizes."""

from collections import defaultdict

import pytest

from ledgerloom.llm import prefix_trie as P

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def conversations():
    rows = [(c, t, "user" if t % 2 else None, f"é {(c * t) % 3}" if t % 4 else None, "x") for c in range(60) for t in range(c % 7)]
    rows += [(c, t, "u", "same", "x") for c in range(100, 180) for t in range(12)]
    return rows + rows[:9] + [(5, None, "a", "first", "x"), (None, 1, "a", "lost", "x")]


def plain(rows, ids):
    turns = defaultdict(list, {i: [] for i in ids})
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members, children = defaultdict(list), defaultdict(set)
    for c, ts in turns.items():
        path = tuple(t[2:] for t in sorted(ts))
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
            if d:
                children[path[: d - 1]].add(path[:d])
    out = {}
    for p in sorted(members, key=len, reverse=True):
        below = [out[k] for k in children[p]]
        own = (len(members[p]) - 1) * len(p[-1][1].encode()) if p else 0
        out[p] = (min(members[p]), len(p), min(members[p[:-1]]) if p else None, len(members[p]), len(below),
                  sum(k[5] for k in below) or 1, own + sum(k[6] for k in below))
    ends = {(min(members[p]), len(p)): sorted(c for c in members[p] if len(turns[c]) == len(p)) for p in members}
    return sorted(out.values(), key=str), {k: v for k, v in ends.items() if v}


@pytest.mark.parametrize("shard_turns,splitter_turns", [(20_000, 256), (40, 256), (9, 3)])
def test_trie_matches_plain_version(spark, monkeypatch, shard_turns, splitter_turns):
    monkeypatch.setattr(P, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(P, "SPLITTER_TURNS", splitter_turns)
    rows, ids = conversations(), [7, 500, 501]
    nodes, ends = P.build_trie(spark.createDataFrame(rows, SCHEMA).repartition(4), spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    want, want_ends = plain(rows, ids)
    assert sorted((tuple(r) for r in nodes.collect()), key=str) == want
    got = defaultdict(list)
    for r in sorted(ends.collect(), key=lambda r: r.part):
        got[r.conv_id, r.depth] += r.ids
    assert got == want_ends


def test_no_conversations(spark):
    nodes, ends = P.build_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == ends.count() == 0
