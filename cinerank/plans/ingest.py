"""Preparation jobs: raw titles, details and rating files to clean tables.

Each public function takes a SparkSession and the folder of input tables and
returns a DataFrame. ``*_SQL`` constants state the same result in SQL over
the raw tables, for cross-checking in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import calendar_features as add_calendar
from ..functions.labels import explode_labels
from ..operators import catalog as cat
from ..operators import imputation, title_matching
from ..session import work_path
from ..sources import sinks
from ..sources.details import coerce_detail_numbers as coerce_numbers_of
from ..sources.rating_blocks import read_rating_blocks as parse_blocks
from ..sources.rating_blocks import REJECT_REASONS, classify_rating_lines
from ..sources.rating_blocks import rating_line_rejects as rejects_of
from . import inputs
from .sql_parts import CATALOG_CTES, DETAILS_CTES, PREPARED_CTES, RATING_BLOCKS_CTES, TITLES_CTES, with_ctes


def read_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Title lines parsed into ``line_no, movie_id, release_year, title``."""
    return inputs.titles(spark, folder)


READ_TITLES_SQL = with_ctes(TITLES_CTES, "SELECT line_no, movie_id, release_year, title FROM titles")


def read_details(spark: SparkSession, folder: str) -> DataFrame:
    """Details rows as text with empty and ``NULL`` values nulled."""
    return inputs.details(spark, folder)


READ_DETAILS_SQL = with_ctes(DETAILS_CTES, "SELECT * FROM details")


def coerce_detail_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Vote average, vote count, popularity (decimal comma) and budget as doubles."""
    return coerce_numbers_of(inputs.details(spark, folder))


COERCE_DETAIL_NUMBERS_SQL = with_ctes(
    DETAILS_CTES, "SELECT line_no, title, vote_average, vote_count, popularity, budget FROM details_num"
)


def read_rating_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per valid rating line: movie, customer, rating and date text."""
    return parse_blocks(inputs.rating_lines(spark, folder))


READ_RATING_BLOCKS_SQL = with_ctes(RATING_BLOCKS_CTES, "SELECT movie_id, customer_id, rating, date FROM rating_blocks")


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed ratings with month, year, ISO weekday and weekday flag; the date dropped."""
    return add_calendar(parse_blocks(inputs.rating_lines(spark, folder)))


CALENDAR_FEATURES_SQL = with_ctes(RATING_BLOCKS_CTES, "SELECT * FROM rating_features")


def rating_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rating lines that yield no rating, with a reason; written to a quarantine table."""
    path = work_path(spark, folder, "quarantine", "rating_lines")
    return sinks.write_run(rejects_of(inputs.rating_lines(spark, folder)), path)


RATING_LINE_REJECTS_SQL = with_ctes(
    RATING_BLOCKS_CTES,
    """SELECT line_id, file_name, line_no, line, kind AS reason FROM rk
       WHERE kind IN ('bad_header', 'before_header', 'void_block', 'field_count', 'bad_number')""",
)


def join_on_title(spark: SparkSession, folder: str) -> DataFrame:
    """All title-line and details-row pairs with exactly equal titles."""
    return cat.join_on_title(inputs.titles(spark, folder), inputs.details(spark, folder))


JOIN_ON_TITLE_SQL = with_ctes(
    TITLES_CTES + "," + DETAILS_CTES,
    """SELECT t.line_no AS title_line, d.line_no AS detail_line, t.movie_id, t.release_year, t.title
       FROM titles t JOIN details d ON t.title = d.title""",
)


def keep_first_title(spark: SparkSession, folder: str) -> DataFrame:
    """One pair per title: first title line, then first details line."""
    return cat.keep_first_title(inputs.titles(spark, folder), inputs.details(spark, folder))


KEEP_FIRST_TITLE_SQL = with_ctes(
    CATALOG_CTES, "SELECT title, title_line, detail_line, movie_id, release_year FROM joined"
)


def drop_incomplete_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Kept pairs with both a release year and an overview."""
    return inputs.stages(spark, folder).complete.select("movie_id", "title", "release_year")


DROP_INCOMPLETE_MOVIES_SQL = with_ctes(CATALOG_CTES, "SELECT movie_id, title, release_year FROM complete")


def drop_blocked_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Details rows whose genres mention no blocked label (null genres kept)."""
    return cat.drop_blocked_genres(inputs.details(spark, folder)).select("line_no", "title", "genres")


DROP_BLOCKED_GENRES_SQL = with_ctes(
    DETAILS_CTES,
    """SELECT line_no, title, genres FROM details
       WHERE NOT coalesce(contains(lower(genres), 'experimental films') OR contains(lower(genres), 'sports')
                          OR contains(lower(genres), 'sport') OR contains(lower(genres), 'unknown'), false)""",
)


def build_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The final movie catalog, one row per kept title."""
    return inputs.catalog(spark, folder)


BUILD_CATALOG_SQL = with_ctes(
    CATALOG_CTES,
    "SELECT movie_id, title, genres, popularity, vote_average, vote_count, overview, release_year_bins FROM catalog",
)


def missing_genre_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog movies without genres: the input of genre imputation."""
    return inputs.catalog(spark, folder).where(F.col("genres").isNull()).select("movie_id", "title", "overview")


MISSING_GENRE_ROWS_SQL = with_ctes(CATALOG_CTES, "SELECT movie_id, title, overview FROM catalog WHERE genres IS NULL")


def year_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-width release-year bin and label of each cleaned movie."""
    return cat.year_bins(inputs.stages(spark, folder).cleaned)


YEAR_BINS_SQL = with_ctes(
    CATALOG_CTES, "SELECT movie_id, release_year, year_bin AS bin, release_year_bins AS label FROM catalog"
)


def explode_genres(spark: SparkSession, folder: str) -> DataFrame:
    """One row per catalog movie and pipe-separated genre piece."""
    return explode_labels(inputs.catalog(spark, folder).select("movie_id", "genres"), "genres", "genre")


EXPLODE_GENRES_SQL = with_ctes(
    CATALOG_CTES,
    """SELECT movie_id, unnest(range(len(parts)))::INTEGER AS position, unnest(parts) AS genre
       FROM (SELECT movie_id, string_split(genres, '|') AS parts FROM catalog WHERE genres IS NOT NULL)""",
)


def catalog_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Why each title line with a movie id is missing from the catalog; written beside it."""
    out = cat.catalog_rejects(inputs.titles(spark, folder), inputs.details(spark, folder))
    return sinks.write_run(out, work_path(spark, folder, "catalog_rejects"))


CATALOG_REJECTS_SQL = with_ctes(
    CATALOG_CTES,
    """SELECT t.movie_id, t.line_no, t.title,
              CASE WHEN t.title IS NULL THEN 'no_title'
                   WHEN fd.detail_line IS NULL THEN 'no_details'
                   WHEN ft.title_line <> t.line_no THEN 'duplicate_title'
                   WHEN t.release_year IS NULL THEN 'no_year'
                   WHEN d.overview IS NULL THEN 'no_overview'
                   ELSE 'blocked_genre' END AS reason
       FROM titles t
       LEFT JOIN first_t ft ON ft.title = t.title
       LEFT JOIN first_d fd ON fd.title = t.title
       LEFT JOIN details d ON d.line_no = fd.detail_line
       WHERE t.movie_id IS NOT NULL
         AND t.line_no NOT IN (SELECT title_line FROM cleaned)""",
)


def closest_titles(spark: SparkSession, folder: str) -> DataFrame:
    """For each title without details, the closest details title without a title line.

    Movies lost to spelling differences show up with a small distance.
    """
    return title_matching.closest_titles(inputs.titles(spark, folder), inputs.details(spark, folder))


def catalog_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column at the joined, complete and final stages."""
    return cat.catalog_null_counts(inputs.stages(spark, folder))


def _null_count_sql(stage: str, table: str, columns: tuple[str, ...]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{stage}' AS stage, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
        f"count(*) AS n_rows FROM {table}"
        for c in columns
    )


CATALOG_NULL_COUNTS_SQL = with_ctes(
    CATALOG_CTES,
    "\nUNION ALL\n".join(
        [
            _null_count_sql("joined", "joined", cat.JOINED_COLUMNS),
            _null_count_sql("complete", "complete", cat.JOINED_COLUMNS),
            _null_count_sql("final", "catalog", cat.CATALOG_COLUMNS),
        ]
    ),
)


def catalog_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog staged as a headed, quoted CSV folder and read back as text."""
    path = sinks.new_run(work_path(spark, folder, "staging", "catalog_csv"))
    sinks.write_catalog_csv(inputs.catalog(spark, folder), path)
    back = sinks.read_catalog_csv(spark, path)
    return back.select(
        "movie_id", "title", "genres", "overview", "popularity", "vote_average", "vote_count", "release_year_bins"
    )


def parse_rating_files(spark: SparkSession, folder: str, refresh: bool = False) -> DataFrame:
    """The ratings table of catalog movies, written as Parquet and reused until a refresh."""
    return inputs.ratings(spark, folder, refresh)


PARSE_RATING_FILES_SQL = with_ctes(PREPARED_CTES, "SELECT * FROM ratings")


def prepare_dataset(spark: SparkSession, folder: str, refresh: bool = False) -> DataFrame:
    """The whole preparation job; returns the combined table.

    Besides the combined table it writes the parsed ratings (reused on a
    rerun), the catalog staged as CSV and read back, the null counts per
    column before and after cleaning, and an audit of combined rows whose
    genres are null.
    """
    st = inputs.stages(spark, folder, refresh)
    sinks.write_run(cat.catalog_null_counts(st), work_path(spark, folder, "reports", "catalog_null_counts"))
    inputs.catalog(spark, folder, refresh, built=st)
    catalog_csv_roundtrip(spark, folder)
    inputs.ratings(spark, folder, refresh, refresh_inputs=False)
    combined = inputs.combined(spark, folder, refresh, refresh_inputs=False)
    sinks.write_run(
        combined.where(F.col("genres").isNull()).groupBy("movie_id", "title").agg(F.count(F.lit(1)).alias("n_ratings")),
        work_path(spark, folder, "reports", "null_genre_audit"),
    )
    return combined


PREPARE_DATASET_SQL = with_ctes(PREPARED_CTES, "SELECT * FROM combined")


def impute_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog genres with missing ones predicted from the overview.

    The predictions are written once and reused by ``imputed_catalog``.
    """
    path = work_path(spark, folder, "imputation", "genres")
    return sinks.materialize(spark, path, lambda: imputation.impute_genres(inputs.catalog(spark, folder)))


def imputed_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog with predicted genres where there were none, written as a table.

    The blocked-label filter runs on the new genres, which removes movies
    predicted as Unknown, and release years are binned over the movies left.
    """

    def build() -> DataFrame:
        patched = imputation.patch_genres(inputs.stages(spark, folder).cleaned, impute_genres(spark, folder))
        return cat.with_year_labels(cat.drop_blocked_genres(patched))

    return sinks.materialize(spark, work_path(spark, folder, "imputation", "catalog"), build)


def rating_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per rating file: lines, blank lines, valid headers, ratings and rejects by reason.

    A quality report for each arriving file, from the same line
    classification the parser uses.
    """
    kinds = ("empty", "header", "rating") + REJECT_REASONS
    classified = classify_rating_lines(inputs.rating_lines(spark, folder))
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in kinds]
    )


RATING_FILE_SUMMARY_SQL = with_ctes(
    RATING_BLOCKS_CTES,
    "SELECT file_name, count(*) AS n_lines, "
    + ", ".join(
        f"count(*) FILTER (WHERE kind = '{k}') AS n_{k}"
        for k in ("empty", "header", "rating", "bad_header", "before_header", "void_block", "field_count", "bad_number")
    )
    + " FROM rk GROUP BY file_name",
)
