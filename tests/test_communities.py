"""Movie communities: no movie can raise the grouping's quality by moving, whatever the number of tiles."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from cinerank.operators.communities import communities, movie_communities


def quality(links: dict, group: dict) -> float:
    degree = Counter()
    for (a, b), w in links.items():
        degree[a] += w
        degree[b] += w
    every = sum(degree.values())
    inside, total = Counter(), Counter()
    for (a, b), w in links.items():
        inside[group[a]] += 2 * w * (group[a] == group[b])
    for movie, d in degree.items():
        total[group[movie]] += d
    return sum(inside[g] / every - (total[g] / every) ** 2 for g in total)


def found(links: dict, movies: range, spark, tile_links: int) -> dict:
    rows = spark.createDataFrame([(a, b, w) for (a, b), w in links.items()], "a BIGINT, b BIGINT, common BIGINT")
    result = communities(rows, spark.range(movies.start, movies.stop).withColumnRenamed("id", "movie_id"), tile_links).collect()
    group = {r.movie_id: r.community for r in result}
    assert len(result) == len(movies) and set(group) == set(movies)
    members = defaultdict(list)
    for movie, community in group.items():
        members[community].append(movie)
    assert all(community == min(own) for community, own in members.items())
    assert all(r.members == len(members[r.community]) for r in result)
    return group


@pytest.mark.parametrize("tile_links", [10**6, 150])
def test_no_move_helps(spark, tile_links):
    pick = random.Random(3)
    # Made-up links: four loose groups of 15 movies, and two movies without links.
    links = {}
    for a in range(60):
        for b in range(a + 1, 60):
            if pick.random() < (0.7 if a % 4 == b % 4 else 0.3):
                links[a, b] = pick.randrange(1, 6)
    group = found(links, range(62), spark, tile_links)
    assert group[60] == 60 and group[61] == 61
    best = quality(links, group)
    assert best > 0
    for movie in range(60):
        for other in {*group.values(), -1} - {group[movie]}:
            assert quality(links, group | {movie: other}) <= best + 1e-9


def test_separate_circles_of_customers(spark):
    rows = [(c, 10 * (c % 3) + m) for c in range(30) for m in range(5)] + [(99, 77)]
    result = movie_communities(spark.createDataFrame(rows, "customer_id BIGINT, movie_id BIGINT")).collect()
    assert {(r.movie_id, r.community, r.members) for r in result} == {(10 * g + m, 10 * g, 5) for g in range(3) for m in range(5)} | {(77, 77, 1)}


def test_no_links(spark):
    assert found({}, range(3), spark, 10) == {0: 0, 1: 1, 2: 2}
    assert found({}, range(0), spark, 10) == {}
