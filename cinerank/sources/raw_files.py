"""Readers for the original raw files, producing the line tables the jobs read.

* rating files (text) → ``line_id, file_name, line_no, line``
* the titles file (latin-1 text) → ``line_no, raw`` (the line's latin-1 bytes)
* the details file (semicolon CSV with a header) → ``line_no`` and its columns as text

A text scan gives no line numbers, and a window over a whole file would put
that file on one task. Lines are numbered in two levels instead: within each
file split (whose lines are contiguous and read in order), by a window over
that split only; and across splits, by a running total of per-split line
counts, a table of one row per split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .details import DETAIL_COLUMNS


def number_lines(scan: DataFrame, value: str = "value") -> DataFrame:
    """``line_id, file_name, line_no, line`` for a file scan with one row per line.

    ``scan`` must come straight from a file source so that ``_metadata`` and
    the per-split read order are available.
    """
    return number_tagged_lines(
        scan.select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.col(value).alias("line"),
        )
    )


def number_tagged_lines(tagged: DataFrame) -> DataFrame:
    """Number lines that carry ``file_name``, ``split`` (the split's start) and ``line``.

    Rows must still be in read order within each partition (no shuffle since
    the scan), which is what the increasing id relies on.
    """
    tagged = tagged.withColumn("line_id", F.monotonically_increasing_id())
    in_split = tagged.withColumn(
        "pos", F.row_number().over(Window.partitionBy("file_name", "split").orderBy("line_id"))
    )
    counts = tagged.groupBy("file_name", "split").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("file_name", "split", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("off"))
    return in_split.join(offsets, ["file_name", "split"]).select(
        "line_id", "file_name", (F.col("off") + F.col("pos")).cast("bigint").alias("line_no"), "line"
    )


def read_rating_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Block-formatted rating text files as a ``rating_lines`` table; blank lines kept."""
    scan = spark.read.text(paths if isinstance(paths, list) else [paths])
    return number_lines(scan)


def read_title_file(spark: SparkSession, path: str) -> DataFrame:
    """The latin-1 titles file as ``line_no, raw`` (each line's latin-1 bytes).

    The text reader hands on a line's bytes as they are, blank lines included,
    so nothing needs decoding here.
    """
    lines = number_lines(spark.read.option("lineSep", "\n").text(path))
    return lines.select("line_no", F.col("line").cast("binary").alias("raw"))


def read_details_file(spark: SparkSession, path: str, columns: tuple[str, ...] = DETAIL_COLUMNS) -> DataFrame:
    """The semicolon details file as ``line_no`` (data rows from 2) and the named columns as text.

    Quoted fields may hold semicolons, quotes and line breaks, so the file is
    read as multi-line CSV, which does not split a file; rows are numbered in
    read order within each file.
    """
    scan = (
        spark.read.option("header", True)
        .option("sep", ";")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("inferSchema", False)
        .csv(path)
    )
    tagged = scan.select(
        F.col("_metadata.file_path").alias("_file"),
        F.monotonically_increasing_id().alias("_order"),
        *[F.col(c).cast("string").alias(c) for c in columns],
    )
    # One task reads each file in multi-line mode, so this window adds no
    # shuffle of a whole file that was not already in one task.
    w = Window.partitionBy("_file").orderBy("_order")
    return tagged.select((F.row_number().over(w) + F.lit(1)).cast("bigint").alias("line_no"), *columns)
