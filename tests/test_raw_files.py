"""Raw-file readers: line numbering across splits, and the same rows as the line tables."""

from __future__ import annotations

import os
import tempfile

from cinerank.sources.details import read_details
from cinerank.sources.rating_blocks import read_rating_blocks
from cinerank.sources.raw_files import read_details_file, read_rating_files, read_title_file
from cinerank.sources.titles import read_titles

from .fixture_tables import DETAIL_HEADER, DETAIL_ROWS, RATING_FILES, TITLE_LINES, frames


def _write_fixture(base: str) -> dict[str, str]:
    paths = {"titles": os.path.join(base, "titles.csv"), "details": os.path.join(base, "details.csv")}
    with open(paths["titles"], "wb") as fh:
        fh.write(("\r\n".join(TITLE_LINES) + "\r\n").encode("latin-1"))

    def q(v: str) -> str:
        return '"' + v.replace('"', '""') + '"' if any(ch in v for ch in ';"\n') else v

    with open(paths["details"], "w", encoding="utf-8") as fh:
        fh.write(";".join(DETAIL_HEADER) + "\n")
        for row in DETAIL_ROWS:
            fh.write(";".join(q(v) for v in row) + "\n")
    rdir = os.path.join(base, "ratings")
    os.makedirs(rdir)
    for name, lines in RATING_FILES.items():
        with open(os.path.join(rdir, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")
    paths["ratings"] = rdir
    return paths


def test_raw_files_match_line_tables(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = _write_fixture(base)
    tl, md, rl = frames(spark)
    got_t = sorted(tuple(r)[1:] for r in read_titles(read_title_file(spark, paths["titles"])).collect())
    want_t = sorted(tuple(r)[1:] for r in read_titles(tl).collect())
    assert got_t == want_t
    with open(os.path.join(base, "gaps.txt"), "wb") as fh:
        fh.write("1,2001,A\n\n\n2,2002,É\r\n".encode("latin-1"))
    numbered = read_title_file(spark, os.path.join(base, "gaps.txt")).orderBy("line_no").collect()
    assert [(r.line_no, bytes(r.raw)) for r in numbered] == [(1, b"1,2001,A"), (2, b""), (3, b""), (4, b"2,2002,\xc9\r")]
    got_d = sorted(tuple(r) for r in read_details(read_details_file(spark, paths["details"])).collect())
    want_d = sorted(tuple(r) for r in read_details(md).collect())
    assert got_d == want_d
    got_r = sorted(tuple(r) for r in read_rating_blocks(read_rating_files(spark, paths["ratings"])).collect())
    want_r = sorted(tuple(r) for r in read_rating_blocks(rl).collect())
    assert got_r == want_r and len(got_r) == 7


def test_line_numbers_survive_many_splits(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(base, "big.txt")
    # Made-up lines: a header every 97 lines so blocks cross split borders.
    with open(path, "w") as fh:
        for i in range(1, 6001):
            fh.write(f"{i // 97 + 1}:\n" if i % 97 == 1 else f"{i},3,2005-01-01\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.text(path).rdd.getNumPartitions() > 5
        lines = read_rating_files(spark, path)
        rows = {r.line_no: r.line for r in lines.collect()}
        assert sorted(rows) == list(range(1, 6001))
        assert all(rows[i] == (f"{i // 97 + 1}:" if i % 97 == 1 else f"{i},3,2005-01-01") for i in rows)
        parsed = {r.customer_id: r.movie_id for r in read_rating_blocks(lines, chunk_lines=333).collect()}
        assert all(parsed[i] == (i - 1) // 97 + 1 for i in parsed) and len(parsed) == 6000 - 62
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_fields_are_read_once_for_each_line(spark):
    """What travels with a line to its block is numbers; its text is not taken apart again afterwards."""
    lines = spark.createDataFrame([(1, "f", 1, "7:"), (2, "f", 2, "5,4,2005-01-02")], "line_id long, file_name string, line_no long, line string")
    ratings = read_rating_blocks(lines)
    assert [tuple(r) for r in ratings.collect()] == [(7, 5, 4, "2005-01-02")]
    plan = ratings._jdf.queryExecution().optimizedPlan().toString()
    assert "split(" not in plan[: plan.index("Window ")]
