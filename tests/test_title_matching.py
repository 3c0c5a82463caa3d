"""Closest titles against a plain edit-distance table; the titles are made up."""

from __future__ import annotations

import random
import re

import pytest

from cinerank.operators.title_matching import closest_titles


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def _comparable(title: str) -> str:
    return re.sub("[ \t\r\n]+", " ", title.lower()).strip(" ")


@pytest.mark.parametrize("block_titles", [4096, 20])
def test_equals_plain_table(spark, block_titles):
    pick = random.Random(4)

    def title():
        return "".join(pick.choice("abcé 東A") for _ in range(pick.randrange(1, 14)))

    shared = ["Same Title", "Other"]
    left = [(i, i + 1000 if i % 7 else None, t) for i, t in enumerate([*shared, None, "THE  Wire\n", "   ", "x" * 300, *(title() for _ in range(60))])]
    right = [(i, t) for i, t in enumerate([*shared, None, "the wire", "The Wire", "y" * 280, *(title() for _ in range(80))])]
    got = closest_titles(
        spark.createDataFrame(left, "line_no BIGINT, movie_id BIGINT, title STRING"), spark.createDataFrame(right, "line_no BIGINT, title STRING"), block_titles
    )
    titles, known = {t for *_, t in left}, {t for _, t in right}
    open_right = [(i, t) for i, t in right if t is not None and t not in titles]
    want = []
    for i, movie, t in left:
        if t is not None and t not in known:
            distance, line, other = min((_distance(_comparable(t), _comparable(o)), j, o) for j, o in open_right)
            want.append((i, movie, t, line, other, distance))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_nothing_to_match(spark):
    left = spark.createDataFrame([(1, 2, "a")], "line_no BIGINT, movie_id BIGINT, title STRING")
    assert closest_titles(left, spark.createDataFrame([], "line_no BIGINT, title STRING")).count() == 0
