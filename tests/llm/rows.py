"""Small tables built for tests; all texts in them are made up."""

from __future__ import annotations

# Columns named like the operators' own, to show that they do not clash.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, digest string, score double, label int, tree int"


def docs_of(spark, rows):
    """Documents from (doc_id, text) or (doc_id, text, lang, source), with clashing extra columns."""
    full = [(*r, *[None] * (4 - len(r)), len(r[1] or ""), "r", "d", 0.5, 1, 2) for r in rows]
    return spark.createDataFrame(full, SCHEMA)


ODD = [
    (1, "plain words here"),
    (1, "plain words here"),  # repeated row
    (2, None),
    (3, ""),
    (4, " \t\n\x0b\x0c\r "),
    (None, "a row without an id"),
    (5, "plain  words\nhere"),
    (6, "naïve Straße 東京 😀 \x00\x1c end"),
    (7, "word " * 30000),
    (8, "x" * 100000),
]
