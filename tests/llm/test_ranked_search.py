from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from cinerank.llm import ranked_search
from tests.llm.rows import ODD, docs_of

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return Counter(TERM.findall("".join(c.lower() if c.isascii() else c for c in text or "")))


def _slow_search(items, docs, top):
    counted = [(doc_id, _terms(text)) for doc_id, text in docs]
    n = sum(bool(c) for _, c in counted)
    length = sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    found = []
    for item_id, text in items:
        scored = []
        for doc_id, c in counted:
            m = 75 + (25 * c.total() * n) // max(length, 1)
            score = sum(
                r * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * ((1000000000 * c[t]) // (1000 * c[t] + 12 * m)) for t, r in _terms(text).items() if c[t]
            )
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found, key=str)


def _rows(pick, n, longest):
    words = [f"t{int(pick.paretovariate(0.6)) % 900}" for _ in range(4000)]
    return [(i, " ".join(pick.choices(words, k=pick.randrange(longest)))) for i in range(n)]


def _check(spark, items, docs, top=20):
    got = ranked_search.rank_documents(docs_of(spark, docs), spark.createDataFrame(items, "item_id long, text string"), top)
    assert sorted((tuple(r) for r in got.collect()), key=str) == _slow_search(items, docs, top)


def test_matches_brute_force(spark):
    pick = random.Random(4)
    docs = _rows(pick, 1500, 60) + [(5000 + i, "the same text t1 t2") for i in range(50)]  # many ties
    _check(spark, _rows(pick, 40, 25), docs)


def test_blocks_of_items_and_few_documents(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 30)
    pick = random.Random(5)
    _check(spark, _rows(pick, 12, 25), _rows(pick, 200, 30), top=3)


def test_odd_rows(spark):
    items = [(1, "Words HERE, plain"), (2, None), (3, "..."), (4, "naïve straße 東京 word"), (5, "word " * 40000)]
    _check(spark, items, ODD)
    _check(spark, items, [])
    _check(spark, [(2, None)], ODD)


def test_most_node_pairs_are_skipped():
    pick = np.random.default_rng(6)
    n, terms = 2000, 400
    rows = np.repeat(np.arange(n), 12)
    topic = np.repeat(np.arange(n) % 20, 12)
    columns = topic * 20 + np.concatenate([pick.permutation(20)[:12] for _ in range(n)])
    tree = ranked_search.build_tree(rows, columns, np.ones(len(rows)), n, terms, 32)
    assert sorted(tree.order) == list(range(n))
    leaves = tree.children[:, 0] < 0
    assert (tree.stop - tree.start)[leaves].sum() == n and (tree.maxima[0] == 1).all()
    query = np.zeros(terms)
    query[:20] = 1
    assert np.mean(tree.maxima[leaves] @ query > 0) < 0.2  # one topic in twenty
