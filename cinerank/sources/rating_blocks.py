"""Block-formatted rating files.

A line ``MOVIE_ID:`` starts a block; the ``CUSTOMER_ID,RATING,YYYY-MM-DD``
lines after it rate that movie until the next header. Each row's movie id sits
on an earlier line, possibly far earlier: one movie can hold a tenth of all
lines, and one file a third of them.

A window over a whole file would put that file on one task. Instead each
file is cut into chunks of ``chunk_lines`` consecutive lines:

1. within a chunk, forward-fill the last header (a window over at most
   ``chunk_lines`` rows);
2. per chunk, take the chunk's last header; over that small table (one row
   per chunk), forward-fill across the chunks of each file to get, for every
   chunk, the header in force when it starts;
3. join that carry back on (file, chunk) and use it for lines above the
   chunk's first header.

The only shuffle of all lines is one hash exchange on (file, chunk), balanced
whatever the skew of files or movies; step 2 shuffles only header lines and
one count per file. A bad header voids its block: the carried state records
the header line, so a void block never inherits the previous movie id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import INTEGER_PATTERN, strip

# Lines per chunk: the unit of parallel forward-filling. The carry table has
# one row per chunk, 1/65536 of the lines.
DEFAULT_CHUNK_LINES = 1 << 16

# Reasons a non-empty line yields no rating, in the order they are checked.
REJECT_REASONS = ("bad_header", "before_header", "void_block", "field_count", "bad_number")


def classify_rating_lines(rating_lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Every input line with its stripped text, its block header and a ``kind``.

    ``kind`` is ``rating`` for a line that gives a rating, ``header`` for a
    valid header, ``empty`` for a blank line, or one of ``REJECT_REASONS``.
    Columns: line_id, file_name, line_no, line, kind, movie_id,
    customer_id, rating, date (the last four only for ``rating`` lines).
    """
    if chunk_lines < 1:
        raise ValueError("chunk_lines must be positive")
    s = strip(F.col("line"))
    lines = rating_lines.select(
        "line_id", "file_name", "line_no", "line", s.alias("s")
    ).withColumn("chunk", F.floor((F.col("line_no") - 1) / F.lit(chunk_lines)).cast("bigint"))

    is_header = F.col("s").endswith(":")
    id_text = F.expr("substring(s, 1, length(s) - 1)")
    header_id = F.when(id_text.rlike(INTEGER_PATTERN), id_text.try_cast("bigint"))
    hdr = F.when(is_header, F.struct(F.col("line_no").alias("h_line"), header_id.alias("h_movie")))
    # Fields are read before the lines are dealt out, so numbers travel instead of text. Each
    # step has columns of its own: an expression written into several others runs once in each.
    fields = F.col("fields")
    customer, stars = (F.when(F.get(fields, i).rlike(INTEGER_PATTERN), F.get(fields, i).try_cast(kind)) for i, kind in ((0, "bigint"), (1, "int")))
    own_kind = (
        F.when(F.col("s") == "", "empty")
        .when(F.col("hdr.h_movie").isNotNull(), "header")
        .when(F.col("hdr").isNotNull(), "bad_header")
        .when(F.size(fields) != 3, "field_count")
        .when(F.col("customer").isNull() | F.col("stars").isNull(), "bad_number")
        .otherwise("rating")
    )
    lines = (
        lines.withColumns({"hdr": hdr, "fields": F.split("s", ",", -1)})
        .withColumns({"customer": customer, "stars": stars, "day": F.get(fields, 2)})
        .withColumn("own_kind", own_kind)
        .drop("s", "fields")
    )

    # 1. Header in force within the chunk.
    w_in = (
        Window.partitionBy("file_name", "chunk")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = lines.withColumn("in_chunk", F.last("hdr", ignorenulls=True).over(w_in))

    # 2. Header in force at the start of each chunk, from a table of one row per chunk.
    #    Only header lines and per-file line counts are shuffled here: both are tiny.
    last_in_chunk = (
        lines.where(F.col("hdr").isNotNull())
        .groupBy("file_name", "chunk")
        .agg(F.max_by("hdr", "line_no").alias("last_hdr"))
    )
    all_chunks = (
        rating_lines.groupBy("file_name")
        .agg(F.max("line_no").alias("n"))
        .select("file_name", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("n") - 1) / F.lit(chunk_lines)).cast("bigint"))).alias("chunk"))
    )
    per_chunk = all_chunks.join(last_in_chunk, ["file_name", "chunk"], "left")
    w_files = (
        Window.partitionBy("file_name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = per_chunk.select(
        "file_name", "chunk", F.last("last_hdr", ignorenulls=True).over(w_files).alias("carry")
    )

    # 3. Lines above a chunk's first header take the carried state.
    state = F.coalesce(F.col("in_chunk"), F.col("carry"))
    kind = (
        F.when(F.col("own_kind").isin("empty", "header", "bad_header"), F.col("own_kind"))
        .when(state.isNull(), "before_header")
        .when(state["h_movie"].isNull(), "void_block")
        .otherwise(F.col("own_kind"))
    )
    good = F.col("kind") == "rating"
    return (
        filled.join(carry, ["file_name", "chunk"], "left")
        .withColumn("kind", kind)
        .select(
            "line_id",
            "file_name",
            "line_no",
            "line",
            "kind",
            F.when(good, state["h_movie"]).alias("movie_id"),
            F.when(good, F.col("customer")).alias("customer_id"),
            F.when(good, F.col("stars")).alias("rating"),
            F.when(good, F.col("day")).alias("date"),
        )
    )


def read_rating_blocks(
    rating_lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per valid rating line: ``movie_id, customer_id, rating, date`` (date text verbatim).

    Blank lines, lines above a file's first header, lines of a block whose
    header id is not an integer, and lines without exactly three fields or
    with a non-integer customer or rating give no row. Repeated lines give
    repeated rows. Block state never passes from one file to another. ``keep``
    names further line columns to keep, such as ``file_name``.
    """
    return (
        classify_rating_lines(rating_lines, chunk_lines)
        .where(F.col("kind") == "rating")
        .select("movie_id", "customer_id", "rating", "date", *keep)
    )


def rating_line_rejects(rating_lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Every non-blank line that yields no rating, with the first reason that applies.

    Valid headers and rating lines with a bad date are not rejects.
    Columns: line_id, file_name, line_no, line, reason.
    """
    return (
        classify_rating_lines(rating_lines, chunk_lines)
        .where(F.col("kind").isin(*REJECT_REASONS))
        .select("line_id", "file_name", "line_no", "line", F.col("kind").alias("reason"))
    )
