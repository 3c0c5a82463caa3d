"""Exact deduplication: Bloom filtering singles out the rows that may repeat.

Texts are equal when their characters other than white space are. A first pass
counts, over all rows, how many fall on each slot of a Bloom filter with two
slots per row; slots hit more than once form a second filter. A row whose two
slots are both in that filter may be repeated, and only such rows are shuffled
and grouped; all others pass straight through. The filter never misses a
repeated row, and the grouping compares full SHA-256 digests, so filter errors
cost a little shuffling and never change the result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.staging import staged

WHITE_SPACE = " \t\n\x0b\x0c\r"
SLOTS_PER_ROW = 16
#: The filter's size follows the number of rows up to this many slots (64 MB of bits).
#: Beyond, it fills up: more rows are shuffled, with the same result.
MAX_SLOTS = 1 << 29
BITMAP_SLOTS = 32768


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of the text without white space; null counts as empty."""
    bare = F.coalesce(text, F.lit(""))
    for space in WHITE_SPACE:
        bare = F.replace(bare, F.lit(space), F.lit(""))
    return F.sha2(bare, 256)


def _slots(digest: Column, n_slots: int) -> list[Column]:
    """Two slots of a digest, one in each half of the filter."""
    half = n_slots // 2
    at = [F.conv(F.substring(digest, start, 15), 16, 10).cast("bigint") % half for start in (1, 16)]
    return [at[0], at[1] + half]


def repeated_filter(digests: DataFrame, n_rows: int) -> tuple[np.ndarray, int]:
    """Bits of the slots that more than one row falls on, and the number of slots.

    ``digests`` holds a ``digest`` column. What reaches the driver is at most
    ``MAX_SLOTS`` bits.
    """
    n_slots = 2 * BITMAP_SLOTS
    while n_slots < min(SLOTS_PER_ROW * n_rows, MAX_SLOTS):
        n_slots *= 2
    again = (
        digests.select(F.explode(F.array(*_slots(F.col("digest"), n_slots))).alias("slot"))
        .groupBy("slot")
        .count()
        .filter("count > 1")
        .groupBy((F.col("slot") / BITMAP_SLOTS).cast("int").alias("bitmap"))
        .agg(F.bitmap_construct_agg(F.col("slot") % BITMAP_SLOTS).alias("bits"))
    )
    bits = np.zeros(n_slots // 8, np.uint8)
    for row in again.toLocalIterator():
        bits[row.bitmap * BITMAP_SLOTS // 8 :][: BITMAP_SLOTS // 8] = np.frombuffer(row.bits, np.uint8)
    return bits, n_slots


def may_repeat(digests: DataFrame, n_rows: int) -> Callable[[Column], Column]:
    """A condition on a digest column: true for every repeated digest and few others."""
    bits, n_slots = repeated_filter(digests, n_rows)
    shared = digests.sparkSession.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def hit(a: pd.Series, b: pd.Series) -> pd.Series:
        found = np.ones(len(a), bool)
        for slots in (a.to_numpy(), b.to_numpy()):
            found &= (shared.value[slots >> 3] >> (slots & 7) & 1).astype(bool)
        return pd.Series(found)

    return lambda digest: hit(*_slots(digest, n_slots))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row with the row that stands for its text.

    Returns one row per input row: ``doc_id``, ``keep_id`` (of equal texts the
    longest original, then the smallest id), ``group_size``, ``kept`` and
    ``text_sha256``. Null texts count as empty, so they equal empty and blank
    ones. A null id sorts last. Rows repeated with the same id are all marked
    kept when that id stays. Other columns are ignored; an empty table gives
    an empty result.
    """
    digests = staged(
        docs.select(
            F.col(id_col).alias("doc_id"),
            text_digest(F.col(text_col)).alias("digest"),
            F.char_length(F.coalesce(F.col(text_col), F.lit(""))).alias("length"),
        )
    )
    flagged = may_repeat(digests, digests.count())
    marked = digests.withColumn("repeats", flagged(F.col("digest")))
    order = F.struct(-F.col("length"), F.col("doc_id").isNull(), F.col("doc_id"))
    suspects = staged(marked.filter("repeats").drop("repeats"))
    groups = staged(suspects.groupBy("digest").agg(F.min(order).alias("best"), F.count(F.lit(1)).alias("group_size")))
    grouped = suspects.join(groups, "digest").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", F.col("doc_id").eqNullSafe(F.col("best.doc_id")).alias("kept"), "digest"
    )
    single = marked.filter(~F.col("repeats")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest"
    )
    return single.unionByName(grouped).withColumnRenamed("digest", "text_sha256")


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One whole row per distinct text, with all its columns.

    Keeps the row that ``duplicate_groups`` names; of rows that also share the
    id, the one with the smallest text. Only rows that may be repeated are
    shuffled. Column names of ``docs`` cannot clash with the operator's own.
    """
    digest = text_digest(F.col(text_col))
    digests = staged(docs.select(digest.alias("digest")))
    flagged = may_repeat(digests, digests.count())
    text, doc_id = F.coalesce(F.col(text_col), F.lit("")), F.col(id_col)
    rows = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
        digest.alias("digest"),
        F.struct(-F.char_length(text), doc_id.isNull(), doc_id, text).alias("rank"),
    ).withColumn("repeats", flagged(F.col("digest")))
    best = rows.filter("repeats").groupBy("digest").agg(F.min_by("row", "rank").alias("row"))
    return rows.filter(~F.col("repeats")).select("row.*").unionByName(best.select("row.*"))
