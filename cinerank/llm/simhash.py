"""SimHash near-duplicates: an inverted index over the bytes of fingerprints.

Two 64-bit fingerprints that differ in at most ``d`` bits differ in at most
``d`` of their eight bytes, so they share at least ``8 - d`` bytes in place.
The index keeps one posting list per set of ``8 - d`` byte positions and the
bytes found there: exactly the pairs whose count of shared bytes reaches that
minimum meet in a list, and lists stay short because all but ``d`` bytes of
their members agree. Pairs in a list are then verified bit by bit. Each list
reports one link per member to the smallest fingerprint it is connected to, so
a group of near copies never turns into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.components import connected_components
from cinerank.llm.staging import staged

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 2

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# Bits of every byte value, and where each of a hash's eight bytes counts its values.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_LANES = np.arange(8, dtype=np.uint16) * 256


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash over word shingles, repeats included; zero for a text without words.

    Words are what white space separates, A-Z in lower case. A text with fewer
    words than a shingle counts as one shingle.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, grams, repeat(HASH_SEED))), np.uint8).reshape(-1, 8)
    values = np.bincount((hashes + _LANES).ravel(), minlength=2048).reshape(8, 256)
    return int.from_bytes(np.packbits(values @ _BITS * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit value) of every row; null texts count as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t or b"", shingle_words) for t in batch.column(1).cast(pa.binary()).to_pylist()), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(compute, "doc_id long, fingerprint long")


def _posting_links(lists: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each member of a posting list with the smallest member it is connected to inside the list.

    ``lists`` numbers the list of every entry; entries of a list are adjacent
    and sorted by fingerprint.
    """
    near, lag, at = [], 0, np.arange(len(prints))
    while len(at):
        lag += 1
        at = at[at + lag < len(prints)]
        at = at[lists[at] == lists[at + lag]]
        hit = at[np.bitwise_count(prints[at] ^ prints[at + lag]) <= max_bits]
        near.append(np.stack([hit, hit + lag]))
    a, b = np.concatenate(near, axis=1) if near else np.zeros((2, 0), np.int64)
    root = np.arange(len(prints))
    while len(a) and (root[a] != root[b]).any():
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], least)
        np.minimum.at(root, root[b], least)
        root = root[root]
    linked = np.flatnonzero(root != np.arange(len(prints)))
    return prints[linked], prints[root[linked]]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` holds distinct values in ``fingerprint``. A link need not be
    within ``max_bits`` itself, but its ends are joined by a chain that is.
    """
    keys = [(1 << 64) - 1 - sum(255 << 8 * p for p in skipped) for skipped in combinations(range(8), max_bits)]
    signed = [k - (1 << 64) if k >> 63 else k for k in keys]
    postings = prints.select(
        "fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(k)) for k in signed])).alias("positions", "bytes")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([held, np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])], axis=1)
            new_list = np.flatnonzero((np.diff(rows[0]) != 0) | (np.diff(rows[1]) != 0)) + 1
            whole = new_list[-1] if len(new_list) else 0
            held = rows[:, whole:]  # the last list may go on in the next batch
            yield from linked(rows[:, :whole])
        yield from linked(held)

    def linked(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        if rows.shape[1]:
            starts = np.concatenate([[False], (np.diff(rows[0]) != 0) | (np.diff(rows[1]) != 0)])
            a, b = _posting_links(np.cumsum(starts), rows[2].view(np.uint64), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return (
        postings.repartition("positions", "bytes")
        .sortWithinPartitions("positions", "bytes", "fingerprint")
        .select("positions", "bytes", "fingerprint")
        .mapInArrow(link, "a long, b long")
        .distinct()
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every row with its fingerprint and near-duplicate group.

    Returns ``doc_id``, ``fingerprint`` (16 lowercase hex digits) and
    ``component_id``, the smallest id reachable over links of at most
    ``max_bits`` differing bits, the row's own id included. Texts without
    words share the fingerprint zero and are linked like others. Rows without
    an id get the group of their fingerprint. Other columns are ignored; an
    empty table gives an empty result.
    """
    rows = staged(fingerprints(docs, id_col, text_col, shingle_words))
    prints = staged(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(near_links(prints.select("fingerprint"), max_bits))
    rooted = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = staged(rooted.join(smallest, "root").select("fingerprint", "component_id"))
    return rows.join(groups, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs``, all columns kept, whose id is the smallest of their near-duplicate group.

    Rows without an id stay; rows that share an id stay or go together.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    dropped = groups.filter("doc_id != component_id").select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(dropped, docs[id_col] == dropped["dropped_id"], "left_anti")
