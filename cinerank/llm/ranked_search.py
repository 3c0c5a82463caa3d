"""Exact ranked search of many items in all documents, over two trees.

Items and documents are points whose coordinates are term weights. Both are put
into trees whose nodes hold the maxima of their members' coordinates. The
product of two nodes' maxima bounds the score of every item of one node in
every document of the other. A pair of nodes is skipped when that bound stays
below the weakest of the items' current twentieth scores, so whole batches go
unscored and no result is lost.

Items come in blocks with a bounded vocabulary, which every task gets.
Documents are reduced to their counts of a block's terms once, in place; each
task then keeps only its best documents per item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from cinerank.llm.staging import staged
from cinerank.llm.words import code_table, distinct_counts, split_words, text_blocks

TOP = 20
#: Terms that the items of one block may have together, unless a single item has more.
BLOCK_TERMS = 16384
ITEM_LEAF, DOCUMENT_LEAF = 8, 32
#: Documents and matched terms that are put into one tree.
TREE_DOCUMENTS, TREE_ENTRIES = 4096, 1 << 20
#: How far document length counts, in hundredths.
LENGTH_PERCENT = 25
#: Sums below this are exact as doubles.
EXACT_DOUBLES = 2**53


def _term_codes() -> np.ndarray:
    """Terms are runs of ASCII letters and digits and of all characters beyond ASCII."""
    separates = np.zeros(256, bool)
    separates[:128] = [not chr(b).isalnum() for b in range(128)]
    return code_table(separates)


TERMS = _term_codes()


class Tree(NamedTuple):
    """A binary tree over rows; every node is a range of ``order`` with its rows' coordinate maxima."""

    order: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    children: np.ndarray  # two node numbers, or -1 for leaves
    maxima: np.ndarray


def build_tree(rows: np.ndarray, terms: np.ndarray, values: np.ndarray, n_rows: int, n_terms: int, leaf_size: int) -> Tree:
    """A tree over sparse rows, split where the heaviest evenly spread term parts them."""
    order, start, stop, children, leaves = [], [], [], [], []
    waiting = [(np.arange(n_rows), np.arange(len(rows)), -1, 0)]
    while waiting:
        members, entries, parent, side = waiting.pop()
        node = len(start)
        start.append(sum(map(len, order)))
        stop.append(start[node] + len(members))
        children.append([-1, -1])
        if parent >= 0:
            children[parent][side] = node
        if len(members) <= leaf_size:
            leaves.append((node, entries))
            order.append(members)
            continue
        have = np.bincount(terms[entries], minlength=n_terms)
        weight = np.bincount(terms[entries], values[entries], n_terms)
        parts = weight / np.maximum(have, 1) * np.minimum(have, len(members) - have)
        inside = np.zeros(n_rows, bool)
        if parts.max(initial=0) > 0:
            inside[rows[entries[terms[entries] == parts.argmax()]]] = True
        else:
            inside[members[: len(members) // 2]] = True
        here, held = inside[members], inside[rows[entries]]
        waiting += [(members[~here], entries[~held], node, 1), (members[here], entries[held], node, 0)]
    maxima = np.zeros((len(start), n_terms))
    for node, entries in leaves:
        np.maximum.at(maxima[node], terms[entries], values[entries])
    for node in range(len(start) - 1, -1, -1):  # children come after their parents
        left, right = children[node]
        if left >= 0:
            maxima[node] = np.maximum(maxima[left], maxima[right])
    return Tree(np.concatenate(order), np.array(start), np.array(stop), np.array(children), maxima)


class ItemBlock:
    """Items to search for, as a matrix of term weights and a tree over its rows."""

    def __init__(self, items: list[Row], terms: np.ndarray, weights: np.ndarray) -> None:
        self.ids = [item.item_id for item in items]
        rows = np.repeat(np.arange(len(items)), [len(item.terms) for item in items])
        columns = np.searchsorted(terms, np.concatenate([np.array(item.terms, np.int64) for item in items]).view(np.uint64))
        values = np.concatenate([np.array(item.counts, np.int64) for item in items]) * weights[columns]
        self.tree = build_tree(rows, columns, values, len(items), len(terms), ITEM_LEAF)
        self.weights = np.zeros((len(items), len(terms)), np.int64)
        self.weights[rows, columns] = values
        self.leaves = np.flatnonzero(self.tree.children[:, 0] < 0)


class Search:
    """The best documents seen so far for every item of a block."""

    def __init__(self, block: ItemBlock, top: int) -> None:
        self.block = block
        self.scores, self.docs = np.zeros((len(block.ids), top), np.int64), np.full((len(block.ids), top), np.iinfo(np.int64).max)

    def weakest(self, nodes: np.ndarray) -> np.ndarray:
        """The least last score among the items of each node."""
        tree, last = self.block.tree, self.scores[:, -1]
        return np.array([last[tree.order[tree.start[n] : tree.stop[n]]].min() for n in nodes])

    def add(self, ids: np.ndarray, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        """Search documents given as sparse rows of term impacts, sorted by row."""
        items = self.block.tree
        docs = build_tree(rows, terms, impacts, len(ids), items.maxima.shape[1], DOCUMENT_LEAF)
        bounds = items.maxima @ docs.maxima.T
        bounds *= 1 + 1e-9  # rounding never hides a document
        least = self.weakest(np.arange(len(items.start)))
        pairs, found = np.zeros((1, 2), np.int64), []
        while len(pairs):
            item, doc = pairs[(bounds[pairs[:, 0], pairs[:, 1]] >= np.maximum(least[pairs[:, 0]], 1))].T
            split_item = (items.children[item, 0] >= 0) & ((docs.children[doc, 0] < 0) | (items.stop[item] - items.start[item] >= docs.stop[doc] - docs.start[doc]))
            split_doc = ~split_item & (docs.children[doc, 0] >= 0)
            found.append(np.stack([item, doc], 1)[~split_item & ~split_doc])
            pairs = np.concatenate(
                [np.stack([items.children[item[split_item], side], doc[split_item]], 1) for side in (0, 1)]
                + [np.stack([item[split_doc], docs.children[doc[split_doc], side]], 1) for side in (0, 1)]
            )
        leaf_pairs = np.concatenate(found)
        best = np.zeros(len(docs.start))
        np.maximum.at(best, leaf_pairs[:, 1], bounds[leaf_pairs[:, 0], leaf_pairs[:, 1]])
        first = np.searchsorted(rows, np.arange(len(ids) + 1))
        for leaf in np.argsort(-best)[: np.count_nonzero(best)]:
            near = leaf_pairs[leaf_pairs[:, 1] == leaf, 0]
            near = near[bounds[near, leaf] >= np.maximum(self.weakest(near), 1)]
            if len(near):
                asked = np.concatenate([items.order[items.start[n] : items.stop[n]] for n in near])
                self._score(asked, docs.order[docs.start[leaf] : docs.stop[leaf]], ids, first, terms, impacts, bounds[near, leaf].max())

    def _score(self, asked: np.ndarray, members: np.ndarray, ids: np.ndarray, first: np.ndarray, terms: np.ndarray, impacts: np.ndarray, bound: float) -> None:
        """Score some items in some documents and keep the best, equal scores by ascending id."""
        entries = np.concatenate([np.arange(first[m], first[m + 1]) for m in members])
        used, column = np.unique(terms[entries], return_inverse=True)
        kind = np.float64 if bound < EXACT_DOUBLES else np.int64
        impact = np.zeros((len(used), len(members)), kind)
        impact[column, np.repeat(np.arange(len(members)), first[members + 1] - first[members])] = impacts[entries]
        scores = (self.block.weights[np.ix_(asked, used)].astype(kind) @ impact).astype(np.int64)
        scores = np.concatenate([self.scores[asked], scores], 1)
        docs = np.concatenate([self.docs[asked], np.broadcast_to(ids[members], (len(asked), len(members)))], 1)
        best = np.lexsort((docs, -scores), axis=-1)[:, : self.scores.shape[1]]
        self.scores[asked], self.docs[asked] = np.take_along_axis(scores, best, 1), np.take_along_axis(docs, best, 1)


def _item_terms(items: DataFrame) -> DataFrame:
    """Term hashes of every item with how often each occurs; items without terms are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in text_blocks(batch.column(1)):
                words = split_words(data, bounds, TERMS)
                found = [distinct_counts(words.hashes[a:b]) for a, b in zip(words.first[:-1], words.first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, last - first),
                        pa.array([t.view(np.int64) for t, _ in found], pa.list_(pa.int64())),
                        pa.array([n for _, n in found], pa.list_(pa.int64())),
                    ],
                    ["item_id", "terms", "counts"],
                )

    return items.mapInArrow(count, "item_id long, terms array<long>, counts array<long>").filter(F.size("terms") > 0)


def item_blocks(items: DataFrame) -> Iterator[list[Row]]:
    """Items in blocks of at most ``BLOCK_TERMS`` terms, so that no block outgrows a task."""
    block, held = [], 0
    for item in _item_terms(items).toLocalIterator():
        if block and held + len(item.terms) > BLOCK_TERMS:
            yield block
            block, held = [], 0
        block.append(item)
        held += len(item.terms)
    if block:
        yield block


def term_counts(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Every document's number of terms, and its counts of the given (sorted) ones by their place."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for first, last, data, bounds in text_blocks(batch.column(1)):
                words = split_words(data, bounds, TERMS)
                place = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
                hit = np.flatnonzero(known[place] == words.hashes)
                keys, counts = distinct_counts(words.text_of_word()[hit] * len(known) + place[hit])
                offsets = pa.array(np.searchsorted(keys, np.arange(last - first + 1) * len(known)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, last - first),
                        pa.array(np.diff(words.first)),
                        pa.ListArray.from_arrays(offsets, pa.array(keys % len(known), pa.int32())),
                        pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32())),
                    ],
                    ["doc_id", "n_terms", "places", "counts"],
                )

    return docs.mapInArrow(count, "doc_id long, n_terms long, places array<int>, counts array<int>")


def _search_block(docs: DataFrame, items: list[Row], top: int) -> DataFrame:
    """The best documents of every task for every item of a block."""
    terms = np.unique(np.concatenate([np.array(item.terms, np.int64) for item in items]).view(np.uint64))
    counted = staged(term_counts(docs, terms))
    total = counted.agg(F.count(F.when(F.col("n_terms") > 0, 1)).alias("docs"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("terms")).first()
    holding = np.zeros(len(terms), np.int64)
    for row in counted.select(F.explode("places").alias("place")).groupBy("place").count().collect():  # one row per term of the block
        holding[row.place] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * total.docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(ItemBlock(items, terms, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        state = Search(block, top)
        for batch in batches:
            ids, length, places, counts = batch.columns
            ids, offsets = ids.to_numpy(), places.offsets.to_numpy()
            at = 0
            while at < len(ids):
                end = min(at + TREE_DOCUMENTS, max(at + 1, int(np.searchsorted(offsets, offsets[at] + TREE_ENTRIES)) - 1), len(ids))
                rows = np.repeat(np.arange(end - at), np.diff(offsets[at : end + 1]))
                tf = counts.values.to_numpy()[offsets[at] : offsets[end]].astype(np.int64)
                size = 100 - LENGTH_PERCENT + LENGTH_PERCENT * length.to_numpy()[at:end] * total.docs // total.terms
                state.add(ids[at:end], rows, places.values.to_numpy()[offsets[at] : offsets[end]], 1000000000 * tf // (1000 * tf + 12 * size[rows]))
                at = end
        item, rank = np.nonzero(state.scores > 0)
        found = [pa.array(item, pa.int32()), pa.array([block.ids[i] for i in item], pa.int64()), pa.array(state.docs[item, rank]), pa.array(state.scores[item, rank])]
        yield pa.RecordBatch.from_arrays(found, ["item", "item_id", "doc_id", "score"])

    return counted.filter((F.size("places") > 0) & F.col("doc_id").isNotNull()).mapInArrow(search, "item int, item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``top`` documents that best match each item's terms, by an integer form of BM25.

    Terms are runs of ASCII letters (A-Z in lower case), digits and characters
    beyond ASCII. Rare terms weigh more, repeats in a document less and less,
    and long documents are marked down. Returns ``item_id``, ``rank`` (from 1),
    ``doc_id`` and ``score`` (above 0), equal scores by ascending id. Items with
    null, empty or wordless texts have no rows, and neither has any item when
    there are no documents. An item repeated with the same text is answered
    once. Documents without an id count in the statistics but are not listed.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text")).distinct()
    found = [_search_block(docs, block, top).withColumn("block", F.lit(i)) for i, block in enumerate(item_blocks(items))]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    best_first = Window.partitionBy("block", "item").orderBy(F.desc("score"), "doc_id")
    return every.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
