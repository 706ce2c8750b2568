"""Boilerplate lines on made-up documents, against a plain version."""

import random
from collections import defaultdict

import pytest

from ledgerloom.llm import boilerplate as B


def plain(rows):
    """Lines go that stand on ten sites, short ones on twenty, but from the document with the smallest id."""
    sites, first = defaultdict(set), {}
    for doc_id, text, site in rows:
        for line in set((text or "").split("\n")):
            sites[line] |= {site} - {None}
            if doc_id is not None:
                first[line] = min(doc_id, first.get(line, doc_id))

    def gone(doc_id, line):
        words = len(line.split())
        least = B.MIN_SITES if words >= B.MIN_WORDS else B.SHORT_SPREAD * B.MIN_SITES
        telling = words >= B.MIN_WORDS or any(c.isalnum() for c in line)
        return telling and len(sites[line]) >= least and doc_id != first.get(line)

    return sorted(((d, None if t is None else "\n".join(x for x in t.split("\n") if not gone(d, x)), s) for d, t, s in rows), key=repr)


@pytest.mark.parametrize("seed", range(3))
def test_lines_go_by_their_number_of_sites(spark, seed):
    rng = random.Random(seed)
    lines = [f"{rng.choice(['Terms of use', 'Go', '--'])} {'and more ' * rng.randrange(3)}{i}" for i in range(60)] + ["}", "Read more", "All our cookies here"]
    spread = {x: rng.choice([3, 9, 10, 11, 19, 20, 21, 40]) for x in lines}
    rows = [(i, "All our cookies here", f"s{i % 50}") for i in range(400)]  # a line that most documents hold
    for i in range(400, 1100):
        site = rng.randrange(50)
        held = [x for x in lines if site < spread[x] and rng.random() < 0.3]
        rows.append((rng.choice([i, i, i, i - 1, None]), "\n".join([*held, f"own {i}"]), rng.choice([f"s{site}"] * 9 + [None])))
    rows += [(2000, None, "s1"), (2001, "", "s2"), rows[-1]]
    got = B.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted(((r.doc_id, r.text, r.source) for r in got), key=repr) == plain(rows)
    assert sum(r.n_removed for r in got) > 400
