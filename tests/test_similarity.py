"""Neighbour search against brute force: exact top-k, exclusions, approximate recall."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.operators import approximate, similarity
from cinerank.operators import content as ct
from cinerank.operators.similarity import top_k_neighbours
from cinerank.plans import content_jobs

from .conftest import data_folder


def _brute_top(model, k, weights=None):
    rows = model.unit_vectors().collect()
    ids = np.array([r.movie_id for r in rows])
    U = np.array([r.vec for r in rows], dtype=float)
    W = np.array(model.position_weights(weights))
    S = (U * W) @ U.T
    out = {}
    for i, sid in enumerate(ids):
        order = sorted((-round(S[i, j], 9), ids[j]) for j in range(len(ids)) if ids[j] != sid)
        out[sid] = [int(m) for _, m in order[:k]]
    return out, ids, S


@pytest.fixture(scope="module")
def model(spark):
    return content_jobs.content_model(spark, data_folder("sf0.01"))


def test_similar_items_all_is_exact(model):
    got = {}
    for r in ct.similar_items_all(model, 10).orderBy("src_id", "rank").collect():
        got.setdefault(r.src_id, []).append(r.movie_id)
    want, _, _ = _brute_top(model, 10)
    assert got == want


def test_small_blocks_give_same_answer(spark):
    # Made-up vectors with many tied scores, split into many tiny blocks.
    rng = np.random.default_rng(3)
    vecs = rng.integers(0, 3, size=(60, 4)).astype(float)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vecs)], "id BIGINT, vec ARRAY<DOUBLE>")
    src = df.select(F.col("id").alias("src_id"), "vec", F.col("id").alias("self_id"))
    dst = df.select(F.col("id").alias("dst_id"), "vec")
    seen = spark.createDataFrame([(0, 1), (0, 2), (5, 7)], "src_id BIGINT, dst_id BIGINT")
    got = {}
    for r in top_k_neighbours(src, dst, 5, ["src_id"], self_col="self_id", seen=seen, seen_key="src_id", block_rows=7).collect():
        got.setdefault(r.src_id, []).append((r.rank, r.dst_id))
    banned = {(0, 1), (0, 2), (5, 7)}
    S = vecs @ vecs.T
    for i in range(60):
        order = sorted((-round(S[i, j], 9), j) for j in range(60) if j != i and (i, j) not in banned)
        assert [d for _, d in sorted(got[i])] == [j for _, j in order[:5]]


def test_approximate_lists_are_exact_scores_with_recall(model):
    approx = approximate.approx_similar_items(model, 10).collect()
    want, ids, S = _brute_top(model, 10)
    pos = {int(m): i for i, m in enumerate(ids)}
    per_src = {}
    for r in approx:
        per_src.setdefault(r.src_id, []).append(r)
        assert r.src_id != r.movie_id
    recalls = []
    for sid, rs in per_src.items():
        assert len(rs) == min(10, len(ids) - 1)
        assert len({r.movie_id for r in rs}) == len(rs)
        for r in rs:
            assert abs(r.score - S[pos[sid], pos[r.movie_id]]) < 1e-9
        tenth = round(S[pos[sid], pos[want[sid][-1]]], 9)
        hits = sum(1 for r in rs if round(r.score, 9) >= tenth)
        recalls.append(min(hits, 10) / 10)
    assert len(per_src) == len(ids)
    assert np.mean(recalls) >= 0.9


def test_crowded_clusters_are_cut_without_losing_pairs(model):
    got = {}
    # Probing all of three clusters, cut into parts of 20 items, has to give the exact lists.
    for r in approximate.approx_similar_items(model, 5, n_clusters=3, n_probe=3, block_rows=20).orderBy("src_id", "rank").collect():
        got.setdefault(r.src_id, []).append(r.movie_id)
    assert got == _brute_top(model, 5)[0]


def test_hopeless_destinations_are_not_scored(monkeypatch):
    """Sources stop at runs that cannot reach their lists, and the lists equal those of a full search."""
    rng = np.random.default_rng(5)
    sources, items = np.abs(rng.normal(1, 0.3, (300, 8))), np.abs(rng.normal(1, 0.3, (40_000, 8)))
    ranked = []
    real = similarity.np.round
    monkeypatch.setattr(similarity.np, "round", lambda values, digits: ranked.append(values.size) or real(values, digits))
    row, item, *_ = similarity._best(sources, items, np.arange(len(items)), np.full(len(sources), 5), None, 9)
    monkeypatch.undo()
    assert sum(ranked) < sources.shape[0] * items.shape[0] / 2
    for i, source in enumerate(sources):
        assert list(item[row == i]) == list(np.lexsort((np.arange(len(items)), -np.round(items @ source, 9)))[:5])


@pytest.mark.parametrize("digits", [9, None])
def test_few_pairs_are_scored_in_full(monkeypatch, digits):
    """Vectors that point everywhere: only promising pairs are multiplied in double precision, and the closest scores keep their order."""
    rng = np.random.default_rng(7)
    sources, items = rng.normal(0, 1, (200, 12)), rng.normal(0, 1, (20_000, 12))
    items[1::2] = items[::2] * (1 + 1e-8 * rng.integers(-1, 2, (10_000, 1)))  # closer than single precision can tell
    scored = []
    real = np.einsum
    monkeypatch.setattr(similarity.np, "einsum", lambda how, a, b: scored.append(len(a)) or real(how, a, b))
    own = np.arange(200) * 7
    row, item, score, _ = similarity._best(sources, items, np.arange(len(items)), np.full(200, 6), own, digits)
    monkeypatch.undo()
    assert 0 < sum(scored) < len(sources) * len(items) / 20
    for i, source in enumerate(sources):
        exact = real("ij,j->i", items, source)
        exact[own[i]] = -np.inf
        ranked = exact if digits is None else np.round(exact, digits)
        best = np.lexsort((np.arange(len(items)), -ranked))[:6]
        assert np.allclose(score[row == i], exact[best], rtol=0, atol=1e-12)
        assert list(item[row == i]) == list(best)
