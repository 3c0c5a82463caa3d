"""The job's inputs, parsed once and staged as Parquet for the jobs that follow.

Every job takes a folder holding the raw tables (``title_lines``,
``movie_details``, ``rating_lines`` and the request tables). The cleaned
catalog, the parsed ratings and the combined table are written under the
shared work folder (see ``cinerank.session``) and reused by later jobs on the
same inputs: parsing the ratings is the expensive step, and reading it back
from Parquet also cuts the lineage.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import calendar_features, parse_iso_date
from ..operators.catalog import CatalogStages, catalog_stages
from ..session import work_path
from ..sources import tables
from ..sources.details import read_details
from ..sources.rating_blocks import DEFAULT_CHUNK_LINES, read_rating_blocks
from ..sources.sinks import materialize
from ..sources.titles import read_titles


def titles(spark: SparkSession, folder: str) -> DataFrame:
    return read_titles(tables.read_table(spark, folder, tables.TITLE_LINES))


def details(spark: SparkSession, folder: str) -> DataFrame:
    return read_details(tables.read_table(spark, folder, tables.MOVIE_DETAILS))


def rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.RATING_LINES)


_STAGES: dict[tuple[str, str], CatalogStages] = {}
_STAGES_LOCK = threading.Lock()


def stages(spark: SparkSession, folder: str, refresh: bool = False) -> CatalogStages:
    """The catalog at each cleaning stage, computed from the raw tables.

    The stages rest on checkpointed rows, so within one application they
    are computed once per input folder and reused until a refresh.
    """
    key = (spark.sparkContext.applicationId, work_path(spark, folder))
    with _STAGES_LOCK:
        if refresh or key not in _STAGES:
            _STAGES[key] = catalog_stages(titles(spark, folder), details(spark, folder))
        return _STAGES[key]


def catalog(spark: SparkSession, folder: str, refresh: bool = False, built: CatalogStages | None = None) -> DataFrame:
    """The final catalog, staged as Parquet (from ``built`` stages when given)."""
    return materialize(
        spark, work_path(spark, folder, "catalog"), lambda: (built or stages(spark, folder, refresh)).final, refresh
    )


def parse_ratings(
    lines: DataFrame,
    catalog_df: DataFrame,
    weekend_start: int = 6,
    chunk_lines: int = DEFAULT_CHUNK_LINES,
    keep: tuple[str, ...] = (),
    dated: bool = False,
) -> DataFrame:
    """Parsed rating lines of catalog movies with calendar columns.

    The catalog filter comes after block parsing, so a block of a movie
    outside the catalog is dropped whole and never lends its id to a
    neighbour. The filter is a semi join on the catalog's movie ids, which
    Spark broadcasts when the id list is small and shuffles otherwise.
    With ``dated`` there is also ``rated_on``, the rating's date, null where its text is not one.
    """
    blocks = read_rating_blocks(lines, chunk_lines, keep)
    if dated:
        blocks = blocks.withColumn("rated_on", parse_iso_date(F.col("date")))
    parsed = calendar_features(blocks, weekend_start=weekend_start)
    return parsed.join(catalog_df.select("movie_id"), "movie_id", "left_semi")


def ratings(spark: SparkSession, folder: str, refresh: bool = False, refresh_inputs: bool | None = None) -> DataFrame:
    """The ratings table (``parse_rating_files``), written once and reused.

    ``refresh`` rebuilds it; ``refresh_inputs`` (default: the same) also
    rebuilds the catalog it filters on.
    """
    again = refresh if refresh_inputs is None else refresh_inputs
    return materialize(
        spark,
        work_path(spark, folder, "ratings"),
        lambda: parse_ratings(rating_lines(spark, folder), catalog(spark, folder, again)),
        refresh,
    )


def dated_ratings(spark: SparkSession, folder: str, refresh: bool = False) -> DataFrame:
    """``movie_id, customer_id, rating, rated_on`` of every rating with a valid date, written once and reused."""
    return materialize(
        spark,
        work_path(spark, folder, "dated_ratings"),
        lambda: parse_ratings(rating_lines(spark, folder), catalog(spark, folder, refresh), dated=True)
        .where(F.col("rated_on").isNotNull())
        .select("movie_id", "customer_id", "rating", "rated_on"),
        refresh,
    )


def combine(ratings_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Ratings with their movie's catalog columns attached (inner join on movie_id).

    Spark's adaptive execution picks a broadcast join when the catalog is
    small and splits the hot movie's partition when it is not.
    """
    cat = catalog_df.select(
        "movie_id", "title", "genres", "popularity", "vote_average", "vote_count", "overview", "release_year_bins"
    )
    return ratings_df.join(cat, "movie_id", "inner").select(
        "movie_id",
        "customer_id",
        "rating",
        "month",
        "year",
        "weekday",
        "is_weekday",
        "title",
        "genres",
        "popularity",
        "vote_average",
        "vote_count",
        "overview",
        "release_year_bins",
    )


def combined(spark: SparkSession, folder: str, refresh: bool = False, refresh_inputs: bool | None = None) -> DataFrame:
    """The combined ratings-with-catalog table (``prepare_dataset``), written once and reused.

    ``refresh`` rebuilds it; ``refresh_inputs`` (default: the same) also
    rebuilds the ratings and the catalog.
    """
    again = refresh if refresh_inputs is None else refresh_inputs
    return materialize(
        spark,
        work_path(spark, folder, "combined"),
        lambda: combine(ratings(spark, folder, again), catalog(spark, folder, again)),
        refresh,
    )


def title_queries(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.TITLE_QUERIES)


def user_queries(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.USER_QUERIES)


def rating_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The three columns the models read from the combined table."""
    return combined(spark, folder).select("customer_id", "movie_id", "rating")

