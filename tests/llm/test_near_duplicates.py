import re

import numpy as np
import pytest

from candlestack.llm import near_duplicates as nd


def brute_components(rows, size, percent):
    """Component id of each row, from every pair of whole shingle sets."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                parent[root(i)] = root(j)
    ids = {}
    for i, (doc_id, _) in enumerate(rows):
        ids.setdefault(root(i), []).append(doc_id)
    least = {r: min((x for x in v if x is not None), default=None) for r, v in ids.items()}
    return [(rows[i][0], len(sets[i]), least[root(i)]) for i in range(len(rows))]


def key(row):
    return tuple((x is None, x or 0) for x in row)


def compared(docs, size):
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    out = nd.near_duplicates(docs, size=size).collect()
    found = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in out), key=key)
    assert found == sorted(brute_components(rows, size, 80), key=key)
    return rows, out


def test_equals_comparing_all_pairs(documents):
    _, out = compared(documents.limit(200), 2)
    assert sum(r.stays for r in out) == len({r.component_id for r in out})


def test_large_neighbourhood_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 8)
    random = np.random.default_rng(3)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(90):  # near copies, each with some words changed
        words = list(base)
        for at in random.integers(0, 120, random.integers(0, 14)):
            words[at] = f"x{random.integers(0, 40)}"
        rows.append((100 + i, " ".join(words)))
    rows += [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "One "), (6, "one two"), (None, "one\ttwo"), (7, "a b"), (7, "a b"), (8, "b a")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id bigint, text string, code int")
    _, out = compared(docs, 2)
    assert len(out) == len(rows) and sum(r.stays for r in out if r.doc_id == 7) == 1


def test_no_documents(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


@pytest.mark.parametrize("length", [1, 2, 9])
def test_components_of_a_chain(spark, length):
    edges = spark.createDataFrame([(i + 1, i) for i in range(length)], "u bigint, v bigint")
    assert {tuple(r) for r in nd.components(edges).collect()} == {(i + 1, 0) for i in range(length)}
