from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa

from cinerank.llm import odd_sketches
from cinerank.llm.words import text_blocks
from tests.llm.rows import ODD, docs_of


def _shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()


def _components(rows):
    sets, root = [_shingles(t) for _, t in rows], list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least.setdefault(find(i), []).append(doc_id)
    return [(doc_id, len(sets[i]), min((d for d in least[find(i)] if d is not None), default=None)) for i, (doc_id, _) in enumerate(rows)]


def _check(spark, rows):
    got = odd_sketches.near_duplicates(docs_of(spark, rows)).collect()
    assert sorted(map(str, ((r.doc_id, r.n_shingles, r.component_id) for r in got))) == sorted(map(str, _components(rows)))
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_groups_match_brute_force(spark):
    pick, rows = random.Random(1), []
    for group in range(12):  # families of drifting copies, so that links form chains of borderline pairs
        words = [f"w{pick.randrange(500)}" for _ in range(pick.choice([3, 5, 12, 60, 200]))]
        for _ in range(12):
            words = [f"w{pick.randrange(500)}" if pick.random() < 0.02 else w for w in words]
            rows.append((1000 - len(rows), " ".join(words)))
    _check(spark, rows)


def test_crowded_bands_lose_no_link(spark):
    """One shared passage brings all texts together; only those with the same ending are near copies."""
    pick = random.Random(2)
    passage = " ".join(f"p{i}" for i in range(60))
    endings = [" ".join(f"e{pick.randrange(9999)}" for _ in range(pick.choice([12, 18, 30]))) for _ in range(60)]
    _check(spark, [(i, f"{passage} {endings[i % 60]} {'x y'[: i % 3]}") for i in range(180)])


def test_odd_rows(spark):
    _check(spark, [r for r in ODD if not (r[1] or "").startswith("naïve")])
    assert odd_sketches.near_duplicates(docs_of(spark, [])).count() == 0


def test_sketches_estimate_high_similarities():
    pick = np.random.default_rng(3)
    for similarity in (0.95, 0.8, 0.6):
        differing = []
        for _ in range(60):
            values = pick.integers(0, 1 << 63, 1000, np.uint64)
            common = int(1000 * similarity)
            half = (1000 - common) // 2
            sets = np.concatenate([values[: common + half], values[:common], values[common + half :]])
            sketch = odd_sketches.odd_sketch(odd_sketches.min_samples(sets, np.array([0, common + half])))
            differing.append(int(np.bitwise_count(sketch[0] ^ sketch[1]).sum()))
        assert abs(np.mean(differing) - odd_sketches.most_differing_bits(similarity)) < 4


def test_shingle_sets_of_a_block():
    texts = ["a b c d e", "", "A b C", "a b c d a b c d e"]
    ((_, _, data, bounds),) = text_blocks(pa.array(texts))
    shingles, at = odd_sketches.shingle_sets(data, bounds)
    sets = [set(shingles[a:b].tolist()) for a, b in zip(at[:-1], at[1:])]
    assert [len(s) for s in sets] == [2, 0, 1, 5] and sets[0] < sets[3]
