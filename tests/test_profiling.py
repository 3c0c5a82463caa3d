"""Profiles on made-up inputs against brute-force answers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cinerank.functions.binning import log_edges
from cinerank.operators.profiling import describe_columns
from cinerank.operators.rating_stats import activity_histogram, approx_quantiles, duplicate_ratings


def _q(sorted_vals, p):
    return sorted_vals[max(math.ceil(p * len(sorted_vals)), 1) - 1]


@pytest.mark.parametrize("buckets", [1, 3, 64])
def test_exact_quartiles_any_bucketing(spark, buckets):
    rng = np.random.default_rng(5)
    # Made-up values: a hot repeated value among a wide spread, plus nulls.
    vals = np.concatenate([rng.integers(0, 40, 700), rng.integers(0, 10**6, 500), [13] * 900]).tolist()
    rows = [(int(v),) for v in vals] + [(None,)] * 25
    df = spark.createDataFrame(rows, "x BIGINT")
    r = describe_columns(df, ["x"], buckets=buckets).first()
    s = sorted(float(v) for v in vals)
    assert r["count"] == len(vals) and r.null_count == 25
    assert (r.q25, r.median, r.q75) == (_q(s, 0.25), _q(s, 0.5), _q(s, 0.75))
    assert r["min"] == s[0] and r["max"] == s[-1]
    assert abs(r.std - float(np.std(s, ddof=1))) < 1e-6


def test_activity_histogram_log_branch(spark):
    # Made-up activity spanning more than a hundredfold.
    counts = [1, 2, 2, 3, 5, 8, 40, 90, 200, 500, 1000]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(counts)], "customer_id BIGINT, ratings_count BIGINT")
    got = {r.bin: (r.label, r.users) for r in activity_histogram(df).collect()}
    edges = log_edges(1.0, 1000.0, 10)
    want = [0] * 10
    for c in counts:
        k = sum(1 for e in edges[1:-1] if c > e)
        want[k] += 1
    assert [got[k][1] for k in range(10)] == want
    assert sum(want) == len(counts)
    assert got[0][0] == "1-1" and got[9][0].endswith("-1000")


def test_activity_histogram_single_value(spark):
    df = spark.createDataFrame([(1, 4), (2, 4)], "customer_id BIGINT, ratings_count BIGINT")
    rows = activity_histogram(df).collect()
    assert [(r.bin, r.label, r.users, r.pct) for r in rows] == [(0, "4-4", 2, 100.0)]


def test_approx_quantiles_rank_error(spark):
    rng = np.random.default_rng(9)
    vals = rng.zipf(1.7, 5000).clip(max=10**6)
    df = spark.createDataFrame([(i, int(v)) for i, v in enumerate(vals)], "customer_id BIGINT, ratings_count BIGINT")
    n = len(vals)
    for r in approx_quantiles(df).collect():
        below = (vals < r.value).sum() / n
        at_most = (vals <= r.value).sum() / n
        assert r.value in set(vals.tolist())
        assert below <= r.p + 0.01 and at_most >= r.p - 0.01


def test_duplicates_are_counted_after_the_shuffle_only(spark):
    rows = [(1, 1, 5), (1, 1, 5), (1, 1, 3), (1, 2, 4), (2, 1, 4), (None, 1, 2), (None, 1, None)]
    found = duplicate_ratings(spark.createDataFrame(rows, "customer_id BIGINT, movie_id BIGINT, rating INT"))
    assert {tuple(r) for r in found.collect()} == {(1, 1, 3, 2, 3, 5), (None, 1, 2, 1, 2, 2)}
    plan = found._jdf.queryExecution().sparkPlan().toString() + found._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[plan.rindex("Exchange") :]
