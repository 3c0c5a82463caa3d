"""The semicolon-separated movie details file, one row per data line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import MISSING_MARKERS, null_if_missing, parse_decimal, parse_decimal_comma

# The ten details columns the catalog keeps, in file order.
DETAIL_COLUMNS = (
    "title",
    "original_title",
    "genres",
    "overview",
    "vote_average",
    "vote_count",
    "popularity",
    "budget",
    "production_companies",
    "production_countries",
)

NUMBER_COLUMNS = ("vote_average", "vote_count", "popularity", "budget")


def read_details(
    movie_details: DataFrame, columns: tuple[str, ...] = DETAIL_COLUMNS, null_values: tuple[str, ...] = MISSING_MARKERS
) -> DataFrame:
    """Keep ``line_no`` and the named columns as text; a value in ``null_values`` becomes null.

    By default empty and ``NULL`` are missing. Nothing else changes: no
    trimming, embedded newlines and quotes kept.
    """
    return movie_details.select(
        "line_no", *[null_if_missing(F.col(c).cast("string"), null_values).alias(c) for c in columns]
    )


def coerce_numbers(details: DataFrame) -> DataFrame:
    """Replace the four numeric text columns by doubles.

    ``popularity`` is written with a decimal comma, so every comma becomes a
    point first. Unparseable text, NaN and infinity become null.
    """
    return details.withColumns(
        {
            "vote_average": parse_decimal(F.col("vote_average")),
            "vote_count": parse_decimal(F.col("vote_count")),
            "popularity": parse_decimal_comma(F.col("popularity")),
            "budget": parse_decimal(F.col("budget")),
        }
    )


def coerce_detail_numbers(details: DataFrame) -> DataFrame:
    """``line_no, title`` and the four numbers as doubles."""
    return coerce_numbers(details).select("line_no", "title", *NUMBER_COLUMNS)
