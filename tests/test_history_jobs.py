"""Jobs over dated ratings against their SQL statements and brute force."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from cinerank.operators import customer_sets, rating_history
from cinerank.plans import history_jobs

from .conftest import assert_same_rows, data_folder, duck_rows

NAMES = [
    "history_at_request",
    "rating_sessions",
    "reception_shifts",
    "next_movies",
    "movie_search",
    "point_in_time_features",
    "near_identical_customers",
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, folder, name):
    path = data_folder(folder)
    assert_same_rows(getattr(history_jobs, name)(spark, path), path, getattr(history_jobs, name.upper() + "_SQL"))


def test_active_customers_are_close(spark):
    path = data_folder("sf0.001")
    exact = {(a, b): n for a, b, n in duck_rows(path, history_jobs.EXACT_ACTIVE_CUSTOMERS_SQL)[1]}
    got = {(r.from_month, r.to_month): r.active for r in history_jobs.active_customers_by_period(spark, path).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= max(1, 0.05 * n) for k, n in exact.items())


def test_frequent_sets_match_brute_force(spark):
    pick = random.Random(8)
    rated = {c: {m for m in range(9) if pick.random() < 0.45} for c in range(60)}
    history = spark.createDataFrame([(c, m) for c, movies in rated.items() for m in movies], "customer_id long, movie_id long")
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    got = {tuple(r.movies): (r.n_movies, r.customers) for r in customer_sets.frequent_movie_sets(history, least_percent=10).collect()}
    customers = sum(map(bool, rated.values()))
    want = {}
    for size in range(3, 10):
        for movies in itertools.combinations(range(9), size):
            n = sum(set(movies) <= mine for mine in rated.values())
            if 10 * n >= customers:
                want[movies] = (size, n)
    assert got == want


def test_nearly_identical_customers_match_brute_force(spark):
    pick, rated = random.Random(9), []
    for _ in range(25):
        base = pick.sample(range(300), pick.choice([4, 5, 10, 30]))
        rated += [{m if pick.random() > 0.04 else pick.randrange(300) for m in base} for _ in range(6)]
    history = spark.createDataFrame([(c, m) for c, movies in enumerate(rated) for m in movies], "customer_id long, movie_id long")
    got = {(r.customer_a, r.customer_b, r.common) for r in customer_sets.near_identical_customers(history).collect()}
    assert got == {
        (a, b, len(rated[a] & rated[b]))
        for a, b in itertools.combinations(range(len(rated)), 2)
        if min(len(rated[a]), len(rated[b])) >= 5 and 100 * len(rated[a] & rated[b]) >= 80 * len(rated[a] | rated[b])
    }


def test_customers_who_share_popular_movies_only_do_not_meet(spark, monkeypatch):
    """All 3,000 customers rated the same four movies and five that nobody else did: no two are compared."""
    own = F.transform(F.sequence(F.lit(1), F.lit(5)), lambda i: F.col("id") * 10 + i + 100)
    rows = spark.range(3000).select(F.col("id").alias("customer_id"), F.explode(F.concat(F.sequence(F.lit(0), F.lit(3)).cast("array<bigint>"), own)).alias("movie_id"))
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    seen = spark.sparkContext.accumulator(0)

    @F.udf("array<bigint>")
    def counted(a, b):
        seen.add(1)
        return sorted(set(a) & set(b))

    monkeypatch.setattr(customer_sets.F, "array_intersect", counted)
    assert customer_sets.near_identical_customers(rows).count() == 0 and seen.value == 0


def test_training_table_deals_ratings_to_customers_once(spark):
    """Days 1 to 3, one rating made twice; everything about customers comes from one exchange of the ratings."""
    rows = [(1, 7, 4, 1), (1, 7, 4, 1), (2, 7, 2, 2), (3, 7, 5, 3), (1, 8, 1, 3)]
    ratings = spark.createDataFrame(rows, "movie_id long, customer_id long, rating int, day int").withColumn("rated_on", F.date_from_unix_date("day")).drop("day")
    catalog = spark.createDataFrame([(1, "Drama|War"), (2, None), (3, "War|Drama")], "movie_id long, genres string")
    table = rating_history.point_in_time_features(ratings, catalog)
    got = sorted(tuple(r)[:3] + tuple(r)[4:] for r in table.collect())
    first = (1, 7, 4, 0, None, 0, None, None)
    assert got[0] == got[1] == first
    assert got[2:] == [(1, 8, 1, 0, None, 2, 4.0, None), (2, 7, 2, 2, 4.0, 0, None, None), (3, 7, 5, 3, 10 / 3, 0, None, 4.0)]
    executed = table._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert executed.count("Exchange hashpartitioning(customer_id") == 1
