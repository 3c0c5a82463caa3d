"""Pipe-delimited multi-valued labels (genres, companies, countries)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The separator as a regular expression: a bare "|" would split every character.
PIPE = "[|]"

# Genre keywords whose presence anywhere in a row's genres drops the row.
BLOCKED_GENRE_KEYWORDS = ("experimental films", "sports", "sport", "unknown")


def split_labels(c: Column) -> Column:
    """Pieces of a pipe-delimited value, untrimmed, empty pieces kept; null stays null."""
    return F.split(c, PIPE, -1)


def explode_labels(df: DataFrame, col: str = "genres", out: str = "genre", position: str | None = "position") -> DataFrame:
    """One row per pipe-separated piece of ``col``; null values give no rows.

    Pieces keep their case and spaces; a piece repeated in one value gives
    repeated rows, and empty pieces are kept.
    """
    others = [c for c in df.columns if c != col]
    if position:
        return df.select(*others, F.posexplode(split_labels(F.col(col))).alias(position, out))
    return df.select(*others, F.explode(split_labels(F.col(col))).alias(out))


def mentions_blocked(c: Column, keywords: tuple[str, ...] = BLOCKED_GENRE_KEYWORDS) -> Column:
    """True when the trimmed, lower-cased value contains any keyword as a substring.

    Null values give false, so rows without genres are kept by a filter on it.
    """
    low = F.lower(F.trim(c))
    hit = F.lit(False)
    for kw in keywords:
        hit = hit | F.contains(low, F.lit(kw))
    return F.coalesce(hit, F.lit(False))
