"""Content features against their SQL statements."""

from __future__ import annotations

import pytest

from cinerank.plans import content_jobs

from .conftest import assert_same_rows, data_folder

NAMES = [
    "distinct_items",
    "user_history",
    "sample_users",
    "genre_tfidf",
    "scale_votes",
    "one_hot_year_bins",
    "overview_tfidf",
    "block_similarity",
    "weighted_similarity",
    "similar_items",
    "reweight_similar_items",
    "similar_items_all",
    "content_recommend",
    "content_model_build",
    "feature_agreement",
    "weights_from_agreement",
    "tuned_similar_items",
    "encode_new_movies",
    "new_movie_neighbours",
    "co_rated_movies",
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, folder, name):
    path = data_folder(folder)
    sql = getattr(content_jobs, name.upper() + "_SQL")
    assert_same_rows(getattr(content_jobs, name)(spark, path), path, sql)
