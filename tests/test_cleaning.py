"""General cleaning helpers on made-up rows."""

from __future__ import annotations


def test_custom_missing_markers(spark):
    from cinerank.sources.details import read_details
    from cinerank.sources.titles import read_titles

    md = spark.createDataFrame([(2, "A", "NA")], "line_no BIGINT, title STRING, genres STRING")
    r = read_details(md, ("title", "genres"), null_values=("", "NULL", "NA")).first()
    assert r.genres is None and r.title == "A"
    tl = spark.createDataFrame([(1, bytearray(b"3,NA,X")), (2, bytearray(b"4,NULL,Y"))], "line_no BIGINT, raw BINARY")
    rows = {r.movie_id: (r.release_year, r.title) for r in read_titles(tl, null_values=("NA",)).collect()}
    assert rows == {3: (None, "X"), 4: (None, "Y")}


def test_large_movie_ids_are_read_exactly(spark):
    from cinerank.sources.titles import read_titles

    lines = [b"9007199254740993,1994.0,Odd Id", b"12.0,1999,Whole", b"9223372036854775808,2000,Too large"]
    tl = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_no long, raw binary")
    assert [r.movie_id for r in read_titles(tl).orderBy("line_no").collect()] == [9007199254740993, 12, None]
