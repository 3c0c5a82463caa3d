"""The movie titles file: ``movie_id,release_year,title`` lines in latin-1.

Only the first two commas separate fields, so a title keeps its own commas and
double quotes. The lines arrive as raw bytes (one row per line); decoding them
here, rather than trusting a text reader's charset, keeps accented titles intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import MISSING_MARKERS, null_if_missing, parse_whole_number, strip


def read_titles(
    title_lines: DataFrame,
    raw_col: str = "raw",
    line_col: str = "line_no",
    null_values: tuple[str, ...] = MISSING_MARKERS,
) -> DataFrame:
    """Parse title lines into ``line_no, movie_id, release_year, title``.

    Each line is decoded as latin-1 and stripped; blank lines give no row.
    Missing fields and fields in ``null_values`` (by default empty and
    ``NULL``) are null. Ids and years accept whole decimals such as
    ``1994.0``; anything else unparseable is null. Repeated titles all stay.
    """
    text = strip(F.decode(F.col(raw_col), "ISO-8859-1"))
    parts = F.split(F.col("_text"), ",", 3)
    return (
        title_lines.select(F.col(line_col).alias("line_no"), text.alias("_text"))
        .where(F.col("_text") != "")
        .select(
            "line_no",
            parse_whole_number(null_if_missing(F.get(parts, 0), null_values), "bigint").alias("movie_id"),
            parse_whole_number(null_if_missing(F.get(parts, 1), null_values), "int").alias("release_year"),
            null_if_missing(F.get(parts, 2), null_values).alias("title"),
        )
    )
