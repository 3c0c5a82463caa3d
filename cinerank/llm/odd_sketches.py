"""MinHash near-duplicates: documents whose sets of word shingles largely agree.

MinHash samples of every distinct shingle set serve twice. Bands of four
samples name the documents worth comparing: a pair at the threshold shares none
of the 32 bands about five times in a hundred million. All samples are also
folded into an odd sketch, a bitmap of parities. The bits in which two sketches
differ estimate high similarities closely, so most chance meetings in a band
end there. What remains is decided on the full sets.

A band may hold any number of documents, so its pairs are never listed. Members
are compared with one hub first, and with many more in every further round, but
only as long as the band spans more than one group of linked documents. Before
each further round, a document's shingles that occur in other groups too are
counted. They bound its similarity to any document there, which settles most
members of a crowded band without a comparison. In the last round every member
is a hub, so no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.components import connected_components
from cinerank.llm.staging import staged
from cinerank.llm.words import BASE, distinct, mixed, split_words, text_blocks

SHINGLE_WORDS = 4
SIMILAR_PERCENT = 80
BANDS, BAND_SAMPLES = 32, 4
SAMPLES = BANDS * BAND_SAMPLES
SKETCH_BITS = 512
#: Sketches may underestimate a similarity by this much, five standard errors at the threshold.
SKETCH_MARGIN = 0.2
HUB_GROWTH = 16

_STEP = np.uint64(BASE)
_FACTORS = mixed(np.arange(1, SAMPLES + 1, dtype=np.uint64) * _STEP) | np.uint64(1)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, shingle_words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text of a block, one text after the other, and where each text's begin.

    A text with fewer words than a shingle has its whole sequence as its only one.
    """
    words = split_words(data, bounds)
    rolled = np.zeros(max(len(words.hashes) - shingle_words + 1, 0), np.uint64)
    for i in range(shingle_words):
        rolled = rolled * _STEP + words.hashes[i : i + len(rolled)]
    rolled = mixed(rolled)
    sets = []
    for first, last in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if last - first >= shingle_words:
            sets.append(distinct(rolled[first : last - shingle_words + 1]))
        else:
            value = np.full(min(last - first, 1), last - first, np.uint64)
            for i in range(first, last):
                value = mixed(value * _STEP + words.hashes[i : i + 1])
            sets.append(value)
    return np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def min_samples(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The least value of each non-empty set under every hash function; one row per set."""
    return np.stack([np.minimum.reduceat(shingles * factor, first) for factor in _FACTORS], axis=1)


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One 64-bit key per set and band."""
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(samples), BANDS))
    for i in range(BAND_SAMPLES):
        keys = mixed(keys * _STEP + samples[:, i::BAND_SAMPLES])
    return keys


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parities of the numbered samples that fall on each bit, as 64-bit values; one row per set."""
    bit = (mixed(samples + np.arange(SAMPLES, dtype=np.uint64) * _STEP) % np.uint64(SKETCH_BITS)).astype(np.int64)
    cells = np.bincount((bit + np.arange(len(samples))[:, None] * SKETCH_BITS).ravel(), minlength=len(samples) * SKETCH_BITS)
    return np.packbits((cells & 1).astype(np.uint8)).view(np.uint64).reshape(len(samples), SKETCH_BITS // 64)


def most_differing_bits(similarity: float) -> float:
    """Expected number of differing sketch bits of two sets with this Jaccard similarity."""
    return SKETCH_BITS / 2 * (1 - np.exp(-4 * SAMPLES * (1 - similarity) / SKETCH_BITS))


def _lists(values: np.ndarray) -> pa.Array:
    """A list array with one list per row of 64-bit values."""
    offsets = pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(values).view(np.int64).ravel()))


def signatures(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Size, digest, band keys and odd sketch of every row's shingle set; the last three are null for empty sets.

    ``docs`` holds ``doc_id`` and ``text``.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in text_blocks(batch.column(1)):
                shingles, at = shingle_sets(data, bounds, shingle_words)
                sizes = np.diff(at)
                full = np.flatnonzero(sizes)
                samples = min_samples(shingles, at[:-1][full]) if len(full) else np.zeros((0, SAMPLES), np.uint64)
                digests = [xxhash.xxh3_128_digest(shingles[a:b].data) if b > a else None for a, b in zip(at[:-1], at[1:])]
                place = pa.array(np.where(sizes > 0, np.cumsum(sizes > 0) - 1, 0), mask=sizes == 0)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, last - first),
                        pa.array(sizes),
                        pa.array(digests, pa.binary()),
                        _lists(band_keys(samples)).take(place),
                        _lists(odd_sketch(samples)).take(place),
                    ],
                    ["doc_id", "n_shingles", "digest", "bands", "sketch"],
                )

    return docs.mapInArrow(compute, "doc_id long, n_shingles long, digest binary, bands array<long>, sketch array<long>")


def _full_sets(docs: DataFrame, nodes: DataFrame, shingle_words: int) -> DataFrame:
    """(node, shingles) of the given nodes (node, digest, doc_id), read again from their documents' texts."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, bounds in text_blocks(batch.column(0)):
                shingles, at = shingle_sets(data, bounds, shingle_words)
                digests = [xxhash.xxh3_128_digest(shingles[a:b].data) for a, b in zip(at[:-1], at[1:])]
                sets = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(shingles.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), sets], ["digest", "shingles"])

    wanted = nodes.select(F.col("doc_id").alias("wanted_id")).distinct()
    found = docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["wanted_id"]), "left_semi").select("text").mapInArrow(compute, "digest binary, shingles array<long>")
    return found.join(nodes.select("node", "digest"), "digest").select("node", "shingles").dropDuplicates(["node"])


def _similar(pairs: DataFrame, sets: DataFrame, similar_percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            values, offsets = zip(*((c.values.to_numpy(), c.offsets.to_numpy()) for c in (batch.column(2), batch.column(3))))
            for i in range(len(batch)):
                x, y = (v[at[i] : at[i + 1]] for v, at in zip(values, offsets))
                common = len(x) + len(y) - len(distinct(np.concatenate([x, y])))
                keep.append(100 * common >= similar_percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column(i).filter(pa.array(keep, pa.bool_())) for i in (0, 1)], ["a", "b"])

    one, other = (sets.select(F.col("node").alias(c), F.col("shingles").alias(f"{c}_set")) for c in ("a", "b"))
    return pairs.join(other, "b").join(one, "a").select("a", "b", "a_set", "b_set").mapInArrow(verify, "a long, b long")


def _close_sketches(nodes: DataFrame, pairs: DataFrame, similar_percent: int) -> DataFrame:
    """The pairs (a, b) whose sizes and odd sketches allow the similarity."""
    one, other = (nodes.select(F.col("node").alias(c), F.col("n_shingles").alias(f"{c}_n"), F.col("sketch").alias(f"{c}_sketch")) for c in ("a", "b"))
    differing = sum(F.bit_count(F.col("a_sketch")[i].bitwiseXOR(F.col("b_sketch")[i])) for i in range(SKETCH_BITS // 64))
    sizes_fit = 100 * F.least("a_n", "b_n") >= similar_percent * F.greatest("a_n", "b_n")
    likely = differing <= float(most_differing_bits(similar_percent / 100 - SKETCH_MARGIN))
    return pairs.join(other, "b").join(one, "a").filter(sizes_fit & likely).select("a", "b")


def _reachable(sets: DataFrame, rooted: DataFrame, similar_percent: int) -> DataFrame:
    """Nodes that may still be similar to a node of another group: ``node``, ``n`` (set size) and ``common``.

    ``rooted`` holds distinct (node, root). ``common`` counts the shingles that
    occur under other roots too, the most that a set there can share.
    """
    shingles = sets.join(rooted, "node").select("node", "root", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    bridges = shingles.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high").select("shingle")
    common = shingles.join(bridges, "shingle").groupBy("node").agg(F.first("n").alias("n"), F.count(F.lit(1)).alias("common"))
    return common.filter(100 * F.col("common") >= similar_percent * F.col("n"))


def _between_groups(bands: DataFrame) -> DataFrame:
    """The rows of bands whose members have different roots."""
    spread = bands.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high")
    return bands.join(spread.select("band"), "band", "left_semi")


def _hub_pairs(members: DataFrame, hubs: int, similar_percent: int) -> DataFrame:
    """Distinct pairs (a, b) of a band's members with its hubs: the least member and about ``hubs`` others.

    Members have ``n`` and ``common`` as ``_reachable`` gives them; pairs that these rule out are not made.
    Where ``bands`` lists all bands of a member, a pair is made only in the first one it shares.
    """
    is_hub = (F.col("node") == F.col("least")) | (F.pmod(F.xxhash64("node"), F.lit(1 << 20)) * F.col("size") < hubs * (1 << 20))
    centres = members.filter(is_hub).select(*[F.col(c).alias(f"hub_{c}") for c in ("band", "node", "root", "n", "common", "bands")])
    common = F.least("common", "hub_common")
    possible = 100 * common >= similar_percent * (F.col("n") + F.col("hub_n") - common)
    first_met = F.coalesce(F.array_min(F.array_intersect("bands", "hub_bands")) == F.col("band"), F.lit(True))
    pairs = members.join(centres, (F.col("band") == F.col("hub_band")) & (F.col("root") != F.col("hub_root")) & possible & first_met)
    return pairs.select(F.least("node", "hub_node").alias("a"), F.greatest("node", "hub_node").alias("b")).distinct()


def linked_sets(docs: DataFrame, nodes: DataFrame, shingle_words: int, similar_percent: int) -> DataFrame:
    """(node, root) of every distinct set that similar sets link to a smaller node.

    ``nodes`` holds one row per distinct set: ``node``, ``digest``, ``doc_id``
    of one of its documents, ``n_shingles``, ``bands`` and ``sketch``.
    """
    banded = nodes.select("node", F.col("n_shingles").alias("n"), F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("least"), F.count(F.lit(1)).alias("size")).filter("size > 1")
    members = staged(banded.join(shared, "band").select("*", F.col("node").alias("root"), F.col("n").alias("common"), F.lit(None).cast("array<long>").alias("bands")))
    met = staged(nodes.join(members.select("node").distinct(), "node", "left_semi"))
    sets = staged(_full_sets(docs, met, shingle_words))
    tested = links = met.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    hubs = 0
    while True:
        pairs = _hub_pairs(members, hubs, similar_percent).join(tested, ["a", "b"], "left_anti")
        pairs = staged(_close_sketches(met, pairs, similar_percent))
        tested, links = tested.union(pairs), links.union(staged(_similar(pairs, sets, similar_percent)))
        roots = connected_components(links)
        largest = members.agg(F.max("size")).first()[0]
        if largest is None or hubs >= largest:
            return roots
        hubs = max(hubs, 1) * HUB_GROWTH
        members = members.select("node", "band", "least", "size").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        members = staged(_between_groups(members))
        reachable = _reachable(sets, members.select("node", "root").distinct(), similar_percent)
        members = staged(_between_groups(members.join(reachable.join(met.select("node", "bands"), "node"), "node")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, similar_percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Every row with its number of distinct shingles and its near-duplicate group.

    Words are what white space separates, A-Z in lower case. Two rows are linked
    when they share at least ``similar_percent`` of the shingles that either
    has. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links, the row's own included) and ``kept`` (whether that
    is the row's id). Texts without words, null ones too, are linked with
    nothing. Rows without an id join groups but never name them, unless all of
    a group lack one. Other columns are ignored; an empty table gives an empty
    result.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = staged(signatures(docs, shingle_words))
    same = rows.filter("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("n_shingles", "bands", "sketch")])
    nodes = staged(same.withColumn("node", F.monotonically_increasing_id()))
    roots = linked_sets(docs, nodes, shingle_words, similar_percent)
    rooted = nodes.select("node", "digest", "doc_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = staged(rooted.join(least, "root").select("digest", "component_id"))
    grouped = rows.filter("n_shingles > 0").select("doc_id", "n_shingles", "digest").join(groups, "digest").drop("digest")
    alone = rows.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
