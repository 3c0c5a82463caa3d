"""A hand-made catalog and rating files with known answers.

The titles, details and ratings below are made up for the tests. They hold
one of each awkward case: a title with a comma, a remake, a missing year, a
missing overview, a blocked genre, a short line, a rating before any header
and a second file that must not inherit the first file's last movie.
"""

from __future__ import annotations

TITLE_LINES = [
    "1,1990,Alpha, The",
    "2,1995,Beta",
    "3,2005,Gamma",
    "4,1925,Délta",
    "5,1995,Epsilon",
    "6,2001,Beta",
    "7,NULL,Zeta",
    "8,1999,Eta",
    "9,2000,Theta",
    "10,2002",
]

DETAIL_HEADER = (
    "title", "original_title", "genres", "overview", "vote_average", "vote_count",
    "popularity", "budget", "production_companies", "production_countries",
)

DETAIL_ROWS = [
    ("Alpha, The", "Alpha", "Action|Drama", "Space war hero", "8.0", "99", "1,5", "1000", "Acme", "USA"),
    ("Beta", "Beta", "Action", "space war", "6.0", "9", "0,25", "0", "Acme", "USA"),
    ("Beta", "Beta II", "Horror", "a remake", "2.0", "1", "0,1", "0", "Bolt", "UK"),
    ("Gamma", "Gamma", "Comedy", "The love story", "4.0", "0", "0", "0", "", "France"),
    ("Délta", "Délta", "Comedy|Drama", "the", "7.0", "999", "12", "0", "Bolt", "USA"),
    ("Epsilon", "Epsilon", "", "space war", "6.0", "9", "0,25", "0", "Acme", "USA"),
    ("Zeta", "Zeta", "Drama", "no year", "5.0", "3", "1", "0", "Acme", "USA"),
    ("Eta", "Eta", "Drama", "", "5.0", "3", "1", "0", "Acme", "USA"),
    ("Theta", "Theta", "Sports|Drama", "a match", "5.0", "3", "1", "0", "Acme", "USA"),
]

RATING_FILES = {
    "ratings_1.txt": ["99,5,2005-01-01", "1:", "10,5,2005-09-05", "12,3,2005-09-09", "", "2:", "11,4,2005-09-10", "12,5,2004-12-26", "13,4"],
    "ratings_2.txt": ["98,1,2005-01-01", "3:", "10,2,2004-02-26", "4:", "12,1,2005-01-04", "9:", "11,5,2005-01-04"],
}


def frames(spark):
    """(title_lines, movie_details, rating_lines) DataFrames shaped like the input tables."""
    tl = spark.createDataFrame(
        [(i + 1, bytearray(line.encode("latin-1"))) for i, line in enumerate(TITLE_LINES)], "line_no BIGINT, raw BINARY"
    )
    md = spark.createDataFrame(
        [(i + 2, *row) for i, row in enumerate(DETAIL_ROWS)],
        "line_no BIGINT, " + ", ".join(f"{c} STRING" for c in DETAIL_HEADER),
    )
    rows, lid = [], 0
    for name, lines in RATING_FILES.items():
        for n, line in enumerate(lines, start=1):
            lid += 1
            rows.append((lid, name, n, line))
    rl = spark.createDataFrame(rows, "line_id BIGINT, file_name STRING, line_no BIGINT, line STRING")
    return tl, md, rl
