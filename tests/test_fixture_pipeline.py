"""Preparation and content model on the hand fixture, against hand-computed values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinerank.functions.calendar import calendar_features
from cinerank.operators import catalog as cat
from cinerank.operators import content as ct
from cinerank.operators import features as fe
from cinerank.operators import rating_stats as rs
from cinerank.plans.inputs import combine, parse_ratings
from cinerank.sources.details import read_details
from cinerank.sources.rating_blocks import read_rating_blocks
from cinerank.sources.titles import read_titles

from .fixture_tables import frames


@pytest.fixture(scope="module")
def prepared(spark):
    tl, md, rl = frames(spark)
    titles, details = read_titles(tl), read_details(md)
    st = cat.catalog_stages(titles, details, closed_edges=False)
    # Movie 5 has no genres; stand in for the genre predictor with a fixed answer.
    catalog = st.final.withColumn(
        "genres", F.when(F.col("movie_id") == 5, F.lit("Action")).otherwise(F.col("genres"))
    ).cache()
    ratings = parse_ratings(rl, catalog).cache()
    combined = combine(ratings, catalog).cache()
    return tl, md, rl, st, catalog, ratings, combined


def test_catalog_keeps_movies_one_to_five(prepared):
    st = prepared[3]
    assert sorted(r.movie_id for r in st.final.collect()) == [1, 2, 3, 4, 5]


def test_year_bins_open_top_edge(prepared):
    st = prepared[3]
    got = {r.movie_id: r.release_year_bins for r in st.final.collect()}
    assert got == {1: "1985-1995", 2: "1995-2005", 3: None, 4: "1925-1935", 5: "1995-2005"}


def test_closed_top_edge(spark, prepared):
    tl, md = prepared[0], prepared[1]
    final = cat.build_catalog(read_titles(tl), read_details(md))
    assert {r.movie_id: r.release_year_bins for r in final.collect()}[3] == "1995-2005"


def test_rating_blocks_and_catalog_filter(prepared):
    rl, ratings = prepared[2], prepared[5]
    assert read_rating_blocks(rl).count() == 7
    assert ratings.count() == 6
    parsed = calendar_features(read_rating_blocks(rl, chunk_lines=2))
    assert parsed.count() == 7


def test_genre_stats(prepared):
    combined = prepared[6]
    got = {r.genre: (r["count"], round(r.avg_rating, 6), round(r.std_rating, 6)) for r in rs.genre_rating_stats(combined).collect()}
    assert got["Action"] == (4, 4.25, 0.829156)
    assert got["Drama"] == (3, 3.0, 1.632993)
    assert got["Comedy"] == (2, 1.5, 0.5)
    g = combined.agg(F.avg("rating")).first()[0]
    assert round(g, 6) == 3.333333


@pytest.fixture(scope="module")
def model(prepared):
    # The expected values treat every catalog movie as an item, rated or not.
    catalog = prepared[4]
    return ct.build_content_model(fe.distinct_items(catalog))


def test_idf_values(model):
    assert round(model.genre_idf["action"], 6) == 1.405465
    assert round(model.genre_idf["comedy"], 6) == 1.693147
    assert round(model.overview_idf["space"], 6) == 1.405465
    assert round(model.overview_idf["love"], 6) == 2.098612


def test_scaled_votes(model):
    got = {r.movie_id: (round(r.vote_avg[0], 6), round(r.vote_count[0], 6)) for r in model.items.collect()}
    assert got[1] == (1.0, 0.666667)
    assert got[3] == (0.0, 0.0)
    assert got[4] == (0.75, 1.0)


def test_similar_items_excludes_self(spark, model):
    q = spark.createDataFrame([(1, 5)], "query_id BIGINT, src_id BIGINT")
    got = [r.movie_id for r in ct.similar_items(model, q, 3).orderBy("rank").collect()]
    assert got == [2, 1, 4]


def test_weighted_matrix_row(spark, model):
    q = spark.createDataFrame([(1, 1), (2, 3)], "query_id BIGINT, src_id BIGINT")
    got = {(r.src_id, r.dst_id): round(r.score, 6) for r in ct.weighted_similarity(model, q).collect()}
    assert got[(1, 1)] == 1.0 and got[(1, 2)] == 0.697908 and got[(1, 4)] == 0.463224
    assert got[(3, 3)] == 0.7 and got[(3, 4)] == 0.212132 and got[(3, 1)] == 0.0


def test_content_recommend(spark, model, prepared):
    hist = fe.user_history(prepared[6])
    users = spark.createDataFrame([(10,), (11,), (12,), (77,)], "customer_id BIGINT")
    recs = ct.content_recommend(model, hist, users, 10).collect()
    by = {}
    for r in sorted(recs, key=lambda r: (r.customer_id, r.rank)):
        by.setdefault(r.customer_id, []).append((r.movie_id, round(r.score, 6)))
    assert by[10] == [(2, 0.348954), (5, 0.348954), (4, 0.337678)]
    assert by[11] == [(5, 1.0), (1, 0.697908), (4, 0.3), (3, 0.0)]
    assert by[12] == [(5, 0.665969), (3, 0.070711)]
    assert 77 not in by


def test_feature_agreement_and_weights(spark, model, prepared):
    hist = fe.user_history(prepared[6])
    users = hist.select("customer_id").distinct()
    agr = ct.feature_agreement(model, hist, users, 2)
    got = {r.feature: round(r.agreement, 6) for r in agr.collect()}
    assert got == {
        "genre_only": 0.560933,
        "overview_only": 0.489641,
        "vote_avg_only": 0.666667,
        "vote_count_only": 0.666667,
        "year_only": 0.222222,
    }
    w = ct.weights_from_agreement(agr)
    assert {k: round(v, 6) for k, v in w.items()} == {
        "genre": 0.215236,
        "overview": 0.18788,
        "vote_avg": 0.255807,
        "vote_count": 0.255807,
        "year": 0.085269,
    }


def test_new_movies_are_encoded_with_the_fitted_state(spark, model, prepared):
    items = fe.distinct_items(prepared[4])
    assert sorted(map(repr, ct.encode_items(model, items).collect())) == sorted(map(repr, model.items.collect()))
    # A made-up movie with one known genre among unseen terms and an unseen release bin.
    row = (99, "New", "zzz qqq", "Action|Unseen", None, None, "2099")
    new = ct.encode_items(model, spark.createDataFrame([row], items.schema)).first()
    assert dict(zip(model.genre_vocab, new.genre)) == {g: float(g == "action") for g in model.genre_vocab}
    assert set(new.overview) | set(new.year) == {0.0} and new.vote_avg == new.vote_count == [0.0]


def test_fields_of_a_rating_line_are_split_once(spark):
    _, _, lines = frames(spark)
    plan = read_rating_blocks(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("split(") == 1
