"""Input tables: one Parquet file or folder per table, named after the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TITLE_LINES = "title_lines"
MOVIE_DETAILS = "movie_details"
RATING_LINES = "rating_lines"
TITLE_QUERIES = "title_queries"
USER_QUERIES = "user_queries"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet``; Catalyst prunes columns and pushes filters into it."""
    return spark.read.parquet(table_path(folder, name))
