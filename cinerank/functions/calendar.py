"""Calendar columns from a rating's date text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(c):
    """Date of exact ``YYYY-MM-DD`` text naming a real day, else null.

    The shape check rejects other layouts; the cast rejects days that do not
    exist, such as 2005-02-30, and is much faster than a parser for patterns.
    """
    return F.when(c.rlike(_DATE_SHAPE), c.try_cast("date"))


def calendar_features(df: DataFrame, col: str = "date", weekend_start: int = 6) -> DataFrame:
    """Add ``month``, ``year``, ISO ``weekday`` (Monday 1) and ``is_weekday``; drop ``col``.

    ``is_weekday`` is true for ISO weekdays below ``weekend_start``: the
    default 6 makes Monday to Friday weekdays. An invalid date gives null in
    all four columns and the row is kept.
    """
    wd = F.weekday(F.col("_d")) + F.lit(1)
    return (
        df.withColumn("_d", parse_iso_date(F.col(col)))
        .withColumns(
            {
                "month": F.month("_d"),
                "year": F.year("_d"),
                "weekday": wd.cast("int"),
                "is_weekday": wd < F.lit(weekend_start),
            }
        )
        .drop("_d", col)
    )
