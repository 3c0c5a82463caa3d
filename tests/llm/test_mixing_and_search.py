from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.llm import mixing, vector_search
from tests.llm.rows import ODD, docs_of


def test_raking_meets_the_targets(spark):
    cells = spark.createDataFrame(
        [(s, l, t, 10 + 7 * i % 90) for i, (s, l, t) in enumerate((s, l, t) for s in ["a", "b", None] for l in ["en", "de"] for t in range(3))],
        "source string, lang string, topic int, tokens long",
    )
    targets = {
        "source": spark.createDataFrame([("a", 0.5), ("b", 0.2), (None, 0.3)], "value string, target double"),
        "lang": spark.createDataFrame([("en", 0.9), ("de", 0.1)], "value string, target double"),
        "topic": spark.createDataFrame([(0, 0.2), (1, 0.3), (2, 0.5)], "value int, target double"),
    }
    raked = mixing.rake(cells, targets)
    for margin, wanted in targets.items():
        now = {r[0]: r[1] for r in raked.groupBy(margin).agg(F.sum("weight")).collect()}
        assert now == pytest.approx({r.value: r.target for r in wanted.collect()}, abs=0.01)
    rated = mixing.sampling_rates(raked, 0.4)
    kept = rated.agg(F.sum(F.col("tokens") * F.col("rate")) / F.sum("tokens"), F.max("rate")).first()
    assert kept[0] == pytest.approx(0.4, abs=0.02) and kept[1] <= 1


@pytest.mark.parametrize("cells_per_task", [mixing.CELLS_PER_TASK, 1])
def test_slow_raking_goes_on_until_targets_are_met(spark, monkeypatch, caplog, cells_per_task):
    monkeypatch.setattr(mixing, "CELLS_PER_TASK", cells_per_task)
    # Sources of nearly one language each: a sweep leaves most of the error.
    cells = spark.createDataFrame([("a", "en", 497), ("a", "de", 3), ("b", "en", 3), ("b", "de", 497)], "source string, lang string, tokens long")
    source = spark.createDataFrame([("a", 0.7), ("b", 0.3)], "value string, target double")
    lang = spark.createDataFrame([("en", 0.5), ("de", 0.5)], "value string, target double")
    raked = mixing.rake(cells, {"source": source, "lang": lang})
    assert raked.columns == [*cells.columns, "weight"]
    weights = {(r.source, r.lang): r.weight for r in raked.collect()}
    assert weights["a", "en"] + weights["a", "de"] == pytest.approx(0.7, abs=0.01)
    assert weights["a", "en"] + weights["b", "en"] == pytest.approx(0.5, abs=0.01)
    assert not caplog.records


def test_raking_reports_targets_that_cannot_be_met(spark, caplog):
    cells = spark.createDataFrame([("a", "en", 50), ("b", "de", 50)], "source string, lang string, tokens long")
    source = spark.createDataFrame([("a", 0.7), ("b", 0.3)], "value string, target double")
    lang = spark.createDataFrame([("en", 0.5), ("de", 0.5)], "value string, target double")
    assert mixing.rake(cells, {"source": source, "lang": lang}).count() == 2
    assert "targets" in caplog.text


def test_small_sources_meet_their_own_targets(spark):
    random = np.random.default_rng(4)
    sources = [("hot", 100_000)] + [(f"s{i}", 1000) for i in range(200)]
    cells = spark.createDataFrame(
        [(s, l, t, int(n * share) + 1) for s, n in sources for (l, t), share in zip([(l, t) for l in ["en", "de", "fr"] for t in range(4)], random.dirichlet(np.full(12, 0.3)))],
        "source string, lang string, topic int, tokens long",
    )
    targets = {m: mixing.flattened_targets(cells, m) for m in mixing.MARGINS}
    raked = mixing.rake(cells, targets)
    for margin, wanted in targets.items():
        now = {r[0]: r[1] for r in raked.groupBy(margin).agg(F.sum("weight")).collect()}
        assert now == pytest.approx({r.value: r.target for r in wanted.collect()}, rel=0.011)


@pytest.mark.parametrize("cells_per_task", [mixing.CELLS_PER_TASK, 1])
def test_expected_sample_meets_the_targets(spark, monkeypatch, cells_per_task):
    """Half of all tokens stay, so small values would need more than they have; the others make up for it."""
    monkeypatch.setattr(mixing, "CELLS_PER_TASK", cells_per_task)
    pick = np.random.default_rng(8)
    names = [(s, l, t) for s in ["hot", "b", "c", "d"] for l in ["en", "de"] for t in range(3)]
    rows = [(*n, int(10 ** pick.uniform(2, 3) * (30 if n[0] == "hot" else 1))) for n in names]
    cells = spark.createDataFrame(rows, "source string, lang string, topic int, tokens long")
    targets = {m: mixing.flattened_targets(cells, m, 0.5) for m in mixing.MARGINS}
    rated = mixing.sampling_rates(mixing.rake(cells, targets, 0.5), 0.5).toPandas()
    assert rated.rate.max() <= 1 and (rated.rate > 0.999).any()
    rated["kept"] = rated.tokens * rated.rate
    assert rated.kept.sum() / rated.tokens.sum() == pytest.approx(0.5, rel=0.01)
    for margin, wanted in targets.items():
        now = (rated.groupby(margin).kept.sum() / rated.kept.sum()).to_dict()
        assert now == pytest.approx({r.value: r.target for r in wanted.collect()}, rel=0.015)
    assert mixing.missed_targets(mixing.rake(cells, targets, 0.5), targets).count() == 0


def test_targets_out_of_reach_are_reported(spark):
    cells = spark.createDataFrame([("a", 10), ("b", 90)], "source string, tokens long")
    targets = {"source": spark.createDataFrame([("a", 0.5), ("b", 0.5)], "value string, target double")}
    missed = {(r.margin, r.value): r.share for r in mixing.missed_targets(mixing.rake(cells, targets, 0.5), targets).collect()}
    assert missed == {("source", "a"): pytest.approx(0.2)}


def test_hot_source_shrinks(spark):
    rows = [(i, f"some words number {i} " * 5, "en" if i % 3 else "de", "hot" if i < 1500 else f"s{i % 5}") for i in range(2500)]
    docs = docs_of(spark, rows)
    plan = mixing.plan_mixture(docs).toPandas()
    assert len(plan) == len(rows)
    rates = plan.groupby(plan.source == "hot").sampled.mean()
    assert rates[True] < rates[False]
    assert plan[plan.sampled].n_words.sum() / plan.n_words.sum() == pytest.approx(mixing.KEPT_SHARE, abs=0.05)
    kept = mixing.sample_mixture(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(plan[plan.sampled].doc_id)


def test_mixing_odd_rows(spark):
    docs = docs_of(spark, ODD)
    assert mixing.plan_mixture(docs).count() == len(ODD)
    assert mixing.sample_mixture(docs.limit(0)).count() == 0


def _brute_force(rows, top):
    usable = {i: np.floor(np.array(v, float) * 64) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v)}
    want = []
    for q in usable:
        if q % 20 == 0:
            best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:top]
            want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(want)


@pytest.mark.parametrize("tree_size", [4096, 150])
def test_search_equals_brute_force(spark, monkeypatch, tree_size):
    monkeypatch.setattr(vector_search, "TREE_SIZE", tree_size)
    random = np.random.default_rng(2)
    centres = random.normal(size=(8, 6))
    rows = [(i, (centres[i % 8] + random.normal(size=6) / 4).tolist()) for i in range(900)]
    rows += [(900 + i, rows[0][1]) for i in range(400)]  # a third of the vectors are equal: ties everywhere
    rows += [(2000, None), (2001, []), (2020, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2040, [float("nan")] * 6), (2060, [float("inf")] * 6), (2080, [0.0] * 6)]
    vectors = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<float>, tree int, pivot int")
    got = vector_search.search_top(vectors, F.col("vec_id") % 20 == 0, top=7).collect()
    rows = [(i, [None if x is None else float(np.float32(x)) for x in v] if v else v) for i, v in rows]
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in got) == _brute_force(rows, 7)


def test_large_components_and_scores_are_exact(spark):
    pick = np.random.default_rng(7)
    rows = [(i, [float(x) for x in pick.integers(-(2**20), 2**20, 4)]) for i in range(300)]
    rows += [(300, [1e8, 0.0, 1.0, 0.0]), (301, [1.0e7, 0.9e7, 1.0, 7.0]), (302, [1.0e7, 0.9e7, 1.0, 8.0])]  # scores above 2**53
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {i: [int(x * 64) for x in v] for i, v in rows}
    want = []
    for q in (q for q in whole if q % 20 == 0):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    got = vector_search.search_top(vectors, F.col("vec_id") % 20 == 0, top=5).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in got) == sorted(want)


def test_search_of_nothing(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.search_top(empty, F.lit(True)).count() == 0
    one = spark.createDataFrame([(20, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert vector_search.search_top(one, F.lit(True)).count() == 0
