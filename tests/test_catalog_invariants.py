"""Catalog staging and audit invariants on the odd inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinerank.plans import ingest, inputs

from .conftest import data_folder


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_csv_round_trip_is_lossless(spark, folder):
    path = data_folder(folder)
    cat = inputs.catalog(spark, path)
    back = ingest.catalog_csv_roundtrip(spark, path)
    assert back.count() == cat.count()
    assert all(t == "string" for _, t in back.dtypes)
    orig = {r.movie_id: r for r in cat.collect()}
    for r in back.collect():
        o = orig[int(r.movie_id)]
        for c in ("title", "genres", "overview", "release_year_bins"):
            assert r[c] == o[c], (c, r[c], o[c])
        for c in ("popularity", "vote_average", "vote_count"):
            assert (None if r[c] is None else float(r[c])) == o[c]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_rejects_and_catalog_cover_title_lines(spark, folder):
    path = data_folder(folder)
    titles = inputs.titles(spark, path).where(F.col("movie_id").isNotNull())
    rejects = ingest.catalog_rejects(spark, path)
    kept = inputs.stages(spark, path).cleaned.select(F.col("title_line").alias("line_no"))
    assert rejects.groupBy("line_no").count().where("count > 1").count() == 0
    assert rejects.join(kept, "line_no", "left_semi").count() == 0
    covered = rejects.select("line_no").unionByName(kept.join(titles.select("line_no"), "line_no", "left_semi"))
    assert covered.count() == titles.count()
    assert set(r.reason for r in rejects.select("reason").distinct().collect()) <= {
        "no_title", "no_details", "duplicate_title", "no_year", "no_overview", "blocked_genre"
    }
