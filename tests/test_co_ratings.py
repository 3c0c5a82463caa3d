"""Common raters counted over several tiles and parts, against a plain count."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

from pyspark.sql import functions as F

from cinerank.operators.co_ratings import co_rated_movies, common_raters, linked_movies


def test_tiles_and_parts_add_up(spark):
    pick = random.Random(1)
    history = {(c, m) for c in range(150) for m in pick.sample(range(40), pick.randrange(0, 9))}
    history |= {(c, 0) for c in range(150)} | {(7, m) for m in range(40)}  # a movie all rated, a customer who rated all
    want = Counter()
    for c in range(150):
        want.update(itertools.combinations(sorted(m for who, m in history if who == c), 2))
    rows = spark.createDataFrame(sorted(history), "customer_id BIGINT, movie_id BIGINT")
    for tile_movies, part_rows in ((1024, 10**6), (7, 200)):
        assert {(r.a, r.b): r.common for r in common_raters(rows, tile_movies, part_rows).collect()} == want


def test_best_movies_are_found_by_tiles_and_in_parts(spark):
    pick = random.Random(2)
    rated = {c: {0, *pick.sample(range(1, 40), pick.randrange(0, 9))} for c in range(150)} | {7: set(range(40)), 200: {99}}
    raters = Counter(m for movies in rated.values() for m in movies)
    common = Counter(pair for movies in rated.values() for pair in itertools.permutations(movies, 2))
    want = set()
    for src in raters:
        near = sorted((-round(n / math.sqrt(raters[a] * raters[b]), 9), b, n) for (a, b), n in common.items() if a == src)
        want |= {(src, rank, b, n) for rank, (_, b, n) in enumerate(near[:3], 1)}
    rows = spark.createDataFrame([(c, m) for c, movies in rated.items() for m in movies], "customer_id BIGINT, movie_id BIGINT")
    for tile_places, most_raters in ((10**6, 10**6), (500, 30)):
        got = co_rated_movies(rows, 3, tile_places, most_raters).collect()
        assert {(r.src_id, r.rank, r.movie_id, r.common) for r in got} == want and len(got) == len(want)


def test_pairs_of_movies_are_not_shuffled(spark):
    """Two thousand movies with one customer in common: two million pairs, but only the best leave a task."""
    rows = spark.range(2000).select(F.lit(1).cast("bigint").alias("customer_id"), F.col("id").alias("movie_id"))
    plan = co_rated_movies(rows)._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "sum(common" not in plan


def test_links_of_a_movie_share_a_row(spark):
    pick = random.Random(4)
    rated = {c: {0, *pick.sample(range(10, 400, 10), pick.randrange(0, 9))} for c in range(150)} | {200: {5}}
    movies = sorted({m for own in rated.values() for m in own})
    common = Counter(pair for own in rated.values() for pair in itertools.permutations(own, 2))
    rows = spark.createDataFrame([(c, m) for c, own in rated.items() for m in own], "customer_id BIGINT, movie_id BIGINT")
    for tile_places, most_raters in ((10**6, 10**6), (500, 30)):
        got = linked_movies(rows, tile_places, most_raters).collect()
        assert {(r.movie_id, movies[o]): w for r in got for o, w in zip(r.others, r.weights, strict=True)} == common
        assert all(r.others == sorted(set(r.others)) and r.degree == sum(r.weights) for r in got)
        assert len(got) == len({a for a, _ in common})
