"""Whole jobs over the hand-made tables, against answers worked out by hand.

The catalog keeps movies 1 to 5 (movie 5 without genres and ratings). Ratings
are 5 and 3 for movie 1, 4 and 5 for movie 2, 2 for movie 3 and 1 for movie 4,
by customers 10 (movies 1, 3), 11 (movie 2) and 12 (movies 1, 2, 4).
"""

from __future__ import annotations

import hashlib
import math
import tempfile

import numpy as np
import pytest

from cinerank.plans import analytics, content_jobs, ingest

from .conftest import data_folder, normalized
from .fixture_tables import frames


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, df in zip(("title_lines", "movie_details", "rating_lines"), frames(spark)):
        df.write.parquet(f"{path}/{name}.parquet")
    return path


ANSWERS = {
    analytics.dataset_counts: [(6, 3, 4)],
    analytics.rank_genres: [],  # no genre has enough ratings
    analytics.item_stats: [(1, 2, 4.0), (2, 2, 4.5), (3, 1, 2.0), (4, 1, 1.0)],
    analytics.activity_summary: [(3, 1, 3, 2.0, 2.0, 1)],
    analytics.duplicate_ratings: [],
    analytics.genre_stats_by_release_bin: [
        ("Action", "1985-1995", 2, 4.0, 1.0), ("Drama", "1985-1995", 2, 4.0, 1.0), ("Action", "1995-2005", 2, 4.5, 0.5),
        ("Comedy", "1995-2005", 1, 2.0, 0.0), ("Comedy", "1925-1935", 1, 1.0, 0.0), ("Drama", "1925-1935", 1, 1.0, 0.0),
    ],
    analytics.movie_rating_trend: [(1, 2005, 2, 4.0), (2, 2004, 1, 5.0), (2, 2005, 1, 4.0), (3, 2004, 1, 2.0), (4, 2005, 1, 1.0)],
    analytics.zero_null_profile: [
        ("budget", 80.0, 0.0), ("popularity", 20.0, 0.0), ("release_year", 0.0, 0.0), ("vote_average", 0.0, 0.0), ("vote_count", 20.0, 0.0),
    ],
    analytics.genre_vocabulary: [(s, g) for s, gs in (("before", ["Action", "Comedy", "Drama", "Sports"]), ("after", ["Action", "Comedy", "Drama"])) for g in gs],
    analytics.top_genres: [(1, "Action", 2, 1 / 3), (2, "Comedy", 2, 1 / 3), (3, "Drama", 2, 1 / 3)],
    analytics.top_values: [
        ("production_companies", 1, "Acme", 3, 0.75), ("production_companies", 2, "Bolt", 1, 0.25),
        ("production_countries", 1, "USA", 4, 0.8), ("production_countries", 2, "France", 1, 0.2),
    ],
    analytics.popularity_by_top_genre: [
        (1, 0, "Action", 1.5), (1, 1, "Drama", 1.5), (2, 0, "Action", 0.25), (3, 0, "Comedy", 0.0), (4, 0, "Comedy", 12.0), (4, 1, "Drama", 12.0),
    ],
    # Customer 10 starts in February 2004 and returns after 19 months, 12 in December 2004 and returns after 1 and 9.
    analytics.customer_retention: [
        (2004, 2, 0, 1, 1, 1.0), (2004, 2, 19, 1, 1, 1.0), (2004, 12, 0, 1, 1, 1.0), (2004, 12, 1, 1, 1, 1.0), (2004, 12, 9, 1, 1, 1.0), (2005, 9, 0, 1, 1, 1.0),
    ],
    ingest.rating_line_rejects: [
        (1, "ratings_1.txt", 1, "99,5,2005-01-01", "before_header"),
        (9, "ratings_1.txt", 9, "13,4", "field_count"),
        (10, "ratings_2.txt", 1, "98,1,2005-01-01", "before_header"),
    ],
    ingest.rating_file_summary: [("ratings_1.txt", 9, 1, 2, 4, 0, 1, 0, 1, 0), ("ratings_2.txt", 7, 0, 3, 3, 0, 1, 0, 0, 0)],
    content_jobs.co_rated_movies: [
        (1, 1, 3, "Gamma", 1, 0.5**0.5), (1, 2, 4, "Délta", 1, 0.5**0.5), (1, 3, 2, "Beta", 1, 0.5),
        (2, 1, 4, "Délta", 1, 0.5**0.5), (2, 2, 1, "Alpha, The", 1, 0.5), (3, 1, 1, "Alpha, The", 1, 0.5**0.5),
        (4, 1, 1, "Alpha, The", 1, 0.5**0.5), (4, 2, 2, "Beta", 1, 0.5**0.5),
    ],
}


@pytest.mark.parametrize("job", ANSWERS, ids=lambda job: job.__name__)
def test_answers(spark, folder, job):
    assert normalized(map(tuple, job(spark, folder).collect())) == normalized(ANSWERS[job])


def test_rating_counts_by_calendar_key(spark, folder):
    years = {("2004", 2): 1, ("2004", 5): 1, ("2005", 1): 1, ("2005", 3): 1, ("2005", 4): 1, ("2005", 5): 1}
    counts = analytics.rating_counts_by(spark, folder).where("key_name = 'year'").collect()
    assert {(r.key_value, r.rating): r["count"] for r in counts} == years
    pivot = analytics.rating_pivot(spark, folder).where("key_name = 'is_weekday'").collect()
    assert {tuple(r)[1:] for r in pivot} == {("Weekday", 1, 1, 1, None, 1), ("Weekend", None, None, None, 1, 1)}


def test_missing_values(spark, folder):
    assert {r.n_null for r in analytics.null_counts(spark, folder).collect()} == {0}
    got = {(r.stage, r.column_name): r.n_null for r in ingest.catalog_null_counts(spark, folder).where("n_null > 0").collect()}
    assert got == {
        ("joined", "genres"): 1, ("joined", "overview"): 1, ("joined", "release_year"): 1, ("joined", "production_companies"): 1,
        ("complete", "genres"): 1, ("complete", "production_companies"): 1, ("final", "genres"): 1,
    }


def _density(values, x):
    """Gaussian kernels with Scott's bandwidth."""
    width = np.std(values, ddof=1) * len(values) ** -0.2
    return np.exp(-(((x - np.array(values)) / width) ** 2) / 2).sum() / (len(values) * width * math.sqrt(2 * math.pi))


def test_distributions(spark, folder):
    years = [1990, 1995, 2005, 1925, 1995]
    bins = {r.bin: r["count"] for r in analytics.numeric_histogram(spark, folder).where("column_name = 'release_year' AND count > 0").collect()}
    assert bins == {0: 1, 40: 1, 43: 2, 49: 1}  # 80 years in 50 bins of 1.6
    for r in analytics.kernel_density(spark, folder).where("column_name = 'release_year'").collect():
        assert r.density == pytest.approx(_density(years, r.x))
    for r in analytics.popularity_density_by_genre(spark, folder).where("genre = 'Action'").collect():
        assert r.density == pytest.approx(_density([1.5, 0.25], r.x))


def test_sampled_customers(spark, folder):
    order = sorted((10, 11, 12), key=lambda c: hashlib.md5(f"42:{c}".encode()).hexdigest()[:8])
    assert [r.customer_id for r in content_jobs.sample_users(spark, folder).orderBy("sample_rank").collect()] == order


def test_approximate_counts_stay_within_five_percent(spark):
    exact = analytics.dataset_counts(spark, data_folder("sf0.01")).first()
    rough = analytics.approx_dataset_counts(spark, data_folder("sf0.01")).first()
    assert rough[0] == exact[0] and rough[1:] == pytest.approx(exact[1:], rel=0.05)
