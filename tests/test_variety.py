"""Varied recommendation lists against a list built greedily in plain Python."""

from __future__ import annotations

import pytest

from cinerank.operators import content, variety
from cinerank.plans import content_jobs, inputs

from .conftest import data_folder


def _greedy(scores, alike, top_n, weight):
    """(movie, closest) in list order."""
    listed = []
    while len(listed) < min(top_n, len(scores)):
        def value(movie):
            if not listed:
                return round(scores[movie], 9)
            return round((1 - weight) * scores[movie] - weight * max(alike[m, movie] for m, _ in listed), 9)

        best = min((m for m in scores if m not in dict(listed)), key=lambda m: (-value(m), m))
        listed.append((best, max((alike[m, best] for m, _ in listed), default=None)))
    return listed


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lists_match_a_greedy_search(spark, folder, monkeypatch):
    monkeypatch.setattr(variety, "ITEM_BLOCK", 16)  # several item blocks even for few movies
    path = data_folder(folder)
    model = content_jobs.content_model(spark, path)
    items = [r.movie_id for r in model.items.collect()]
    pairs = content.weighted_similarity(model, model.items.selectExpr("movie_id AS query_id", "movie_id AS src_id"))
    alike = {(r.src_id, r.dst_id): r.score for r in pairs.collect()}
    asked = {r.customer_id for r in inputs.user_queries(spark, path).collect()}
    rated = {}
    for r in content_jobs.user_history(spark, path).collect():
        if r.customer_id in asked:
            rated.setdefault(r.customer_id, set()).add(r.movie_id)
    got = {}
    for r in content_jobs.varied_recommendations(spark, path).orderBy("customer_id", "rank").collect():
        got.setdefault(r.customer_id, []).append((r.rank, r.movie_id, r.score, r.closest))
    assert rated
    for customer, movies in rated.items():
        scores = {j: sum(alike[i, j] for i in movies) / len(movies) for j in items if j not in movies}
        want = _greedy(scores, alike, 10, 0.5)
        mine = got.pop(customer, [])
        assert [(rank, movie) for rank, movie, *_ in mine] == [(i + 1, m) for i, (m, _) in enumerate(want)]
        assert [s for _, _, s, _ in mine] == pytest.approx([scores[m] for m, _ in want])
        assert [c for *_, c in mine] == pytest.approx([c for _, c in want])
    assert not got


def test_without_variety_the_list_is_the_plain_one(spark):
    path = data_folder("sf0.001")
    columns = ["customer_id", "rank", "movie_id"]
    plain = content_jobs.content_recommend(spark, path).select(columns)
    assert sorted(content_jobs.varied_recommendations(spark, path, weight=0.0).select(columns).collect()) == sorted(plain.collect())
