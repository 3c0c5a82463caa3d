"""More terms, categories and labels than a plan could hold as literals."""

from __future__ import annotations

import math

from cinerank.operators import content as ct
from cinerank.operators import features as fe
from cinerank.operators import imputation as imp

ITEM = "movie_id BIGINT, title STRING, overview STRING, genres STRING, vote_average DOUBLE, vote_count DOUBLE, release_year_bins STRING"


def test_content_model_over_many_genres(spark):
    # Made-up movies: 12 with 10,000 genres of their own each, and one that shares the first one's.
    genres = ["|".join(f"g{m:02}{i:05}" for i in range(10_000)) for m in range(12)]
    rows = [(m, f"movie {m}", "", g, 5.0, 10.0, f"bin {m}") for m, g in enumerate([*genres, genres[0]])]
    model = ct.build_content_model(spark.createDataFrame(rows, ITEM))
    items = {r.movie_id: r for r in model.items.collect()}
    assert model.widths["genre"] == 120_000 and model.widths["year"] == 13
    for m, r in items.items():
        own = range(10_000 * (m % 12), 10_000 * (m % 12 + 1))
        assert len(r.genre) == 120_000 and {i for i, v in enumerate(r.genre) if v} == set(own)
        assert math.isclose(r.genre[own[0]], 0.01) and math.isclose(r.genre[own[-1]], 0.01)
        assert r.year.index(1.0) == model.year_categories.index(f"bin {m}") and sum(r.year) == 1
    asked = spark.createDataFrame([(1, 12)], "query_id BIGINT, src_id BIGINT")
    assert ct.similar_items(model, asked, top_n=1).first().movie_id == 0


def test_one_hot_over_many_categories(spark):
    rows = spark.range(150_000).selectExpr("id AS movie_id", "IF(id % 50000 = 7, NULL, lpad(CAST(id % 50000 AS STRING), 5, '0')) AS release_year_bins")
    got = {r.movie_id: r.category_index for r in fe.one_hot_year_bins(rows).collect()}
    assert got == {m: 49_999 if m % 50_000 == 7 else m % 50_000 - (m % 50_000 > 7) for m in range(150_000)}


def test_labels_in_blocks_give_the_same_predictions(spark):
    # Made-up movies: every label has a word of its own, and all share one.
    known = [(i, f"label {i % 9}", f"common word{i % 9} extra{i}") for i in range(40)]
    asked = [(100 + i, None, f"common word{i} word{i + 1}") for i in range(9)] + [(200, None, "nothing known")]
    schema = "movie_id BIGINT, genres STRING, overview STRING"
    model = imp.fit_naive_bayes(spark.createDataFrame(known, schema))
    movies = spark.createDataFrame(asked, schema)
    whole, blocks = ({r.movie_id: r.genres for r in imp.predict_labels(movies, model, labels_at_once=n).collect()} for n in (100, 2))
    assert whole == blocks and whole[200] == imp.UNKNOWN and "label 3" in whole[103]
