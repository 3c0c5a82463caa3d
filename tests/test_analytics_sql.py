"""Profiling and rating analytics against their SQL statements."""

from __future__ import annotations

import pytest

from cinerank.plans import analytics

from .conftest import assert_same_rows, data_folder

NAMES = [
    "null_counts",
    "dataset_counts",
    "genre_rating_stats",
    "rank_genres",
    "genre_stats_by_release_bin",
    "describe_ratings",
    "rating_counts_by",
    "rating_pivot",
    "user_activity",
    "activity_summary",
    "activity_histogram",
    "item_stats",
    "duplicate_ratings",
    "zero_null_profile",
    "genre_vocabulary",
    "top_genres",
    "top_values",
    "popularity_by_top_genre",
    "numeric_histogram",
    "kernel_density",
    "popularity_density_by_genre",
    "customer_retention",
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, folder, name):
    path = data_folder(folder)
    sql = getattr(analytics, name.upper() + "_SQL")
    assert_same_rows(getattr(analytics, name)(spark, path), path, sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_trend_matches_sql(spark, folder):
    path = data_folder(folder)
    assert_same_rows(analytics.movie_rating_trend(spark, path), path, analytics.MOVIE_RATING_TREND_SQL)
