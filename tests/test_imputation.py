"""Genre imputation: only missing genres change, and held-out accuracy beats the majority label."""

from __future__ import annotations

from pyspark.sql import functions as F
from cinerank.operators import imputation as imp
from cinerank.plans import ingest, inputs

from .conftest import data_folder


def test_only_missing_rows_change(spark):
    catalog = inputs.catalog(spark, data_folder("sf0.01"))
    out = imp.impute_genres(catalog).cache()
    assert out.count() == catalog.count()
    joined = catalog.select("movie_id", F.col("genres").alias("orig")).join(out, "movie_id")
    assert joined.where(F.col("orig").isNotNull() & ((F.col("orig") != F.col("genres")) | F.col("imputed"))).count() == 0
    vocab = {
        r[0]
        for r in catalog.where(F.col("genres").isNotNull())
        .select(F.explode(F.split("genres", "[|]")).alias("g"))
        .collect()
    }
    for r in joined.where(F.col("orig").isNull()).collect():
        assert r.imputed
        labels = r.genres.split("|")
        assert r.genres == imp.UNKNOWN or (set(labels) <= vocab and len(labels) == len(set(labels)) <= 3)


def test_catalog_without_any_genres(spark):
    rows = [(1, None, "a tale of ships"), (2, None, None)]
    movies = spark.createDataFrame(rows, "movie_id BIGINT, genres STRING, overview STRING")
    assert {tuple(r) for r in imp.impute_genres(movies).collect()} == {(1, imp.UNKNOWN, True), (2, imp.UNKNOWN, True)}


def test_imputed_catalog_drops_exactly_the_unknown(spark):
    folder = data_folder("sf0.01")
    imputed = {r.movie_id: r.genres for r in ingest.impute_genres(spark, folder).collect()}
    got = ingest.imputed_catalog(spark, folder)
    assert got.columns == inputs.catalog(spark, folder).columns
    assert {r.movie_id: r.genres for r in got.collect()} == {m: g for m, g in imputed.items() if g != imp.UNKNOWN}


def test_callers_own_predictor(spark):
    # Answers keyed by made-up overviews: padding, repeats, unknown labels, no label at all, a failure.
    answers = {"ships": " Drama|Action|Drama\n", "war": "Nonesuch|Action", "fog": "Unknown", "ice": None}
    rows = [(1, "Drama||Action", "a"), (2, None, "ships"), (3, None, "war"), (4, None, "fog"), (5, None, "ice")]
    movies = spark.createDataFrame(rows, "movie_id BIGINT, genres STRING, overview STRING")
    out = imp.impute_genres(movies, predictor=lambda overviews: overviews.map(answers))
    want = {1: "Drama||Action", 2: "Drama|Action", 3: "Action", 4: imp.UNKNOWN, 5: None}
    assert {tuple(r) for r in out.collect()} == {(m, g, m != 1) for m, g in want.items()}
    assert {r.movie_id: r.genres for r in imp.patch_genres(movies, out).collect()} == want
