"""Preparation jobs against their SQL statements, on clean and on odd inputs."""

from __future__ import annotations

import pytest

from cinerank.plans import ingest

from .conftest import assert_same_rows, data_folder

CASES = [
    ("read_titles", ingest.READ_TITLES_SQL),
    ("read_details", ingest.READ_DETAILS_SQL),
    ("coerce_detail_numbers", ingest.COERCE_DETAIL_NUMBERS_SQL),
    ("read_rating_blocks", ingest.READ_RATING_BLOCKS_SQL),
    ("calendar_features", ingest.CALENDAR_FEATURES_SQL),
    ("rating_line_rejects", ingest.RATING_LINE_REJECTS_SQL),
    ("join_on_title", ingest.JOIN_ON_TITLE_SQL),
    ("keep_first_title", ingest.KEEP_FIRST_TITLE_SQL),
    ("drop_incomplete_movies", ingest.DROP_INCOMPLETE_MOVIES_SQL),
    ("drop_blocked_genres", ingest.DROP_BLOCKED_GENRES_SQL),
    ("build_catalog", ingest.BUILD_CATALOG_SQL),
    ("missing_genre_rows", ingest.MISSING_GENRE_ROWS_SQL),
    ("year_bins", ingest.YEAR_BINS_SQL),
    ("explode_genres", ingest.EXPLODE_GENRES_SQL),
    ("catalog_rejects", ingest.CATALOG_REJECTS_SQL),
    ("catalog_null_counts", ingest.CATALOG_NULL_COUNTS_SQL),
    ("parse_rating_files", ingest.PARSE_RATING_FILES_SQL),
    ("prepare_dataset", ingest.PREPARE_DATASET_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, sql):
    path = data_folder(folder)
    assert_same_rows(getattr(ingest, name)(spark, path), path, sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_file_summary_matches_sql(spark, folder):
    path = data_folder(folder)
    assert_same_rows(ingest.rating_file_summary(spark, path), path, ingest.RATING_FILE_SUMMARY_SQL)
