"""Exact top-k search by inner product with M-trees.

Adding one coordinate to every vector turns the largest inner product into the
smallest Euclidean distance, so metric trees apply. Vectors are dealt to trees
by their nearest pivot. A tree's nodes are pages around a routing vector, with
a covering radius and each entry's distance to the routing vector. A search
takes the most promising page first and uses the triangle inequality twice: to
skip pages that cannot hold a better match, and entries whose stored distance
already rules them out.

Queries travel in blocks. Each block first searches the tree its queries are
nearest to; the scores found there prune the search of all other trees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.staging import staged

SCALE = 64
#: Bounds on the vectors of one tree and of one page, and on the queries of a block.
TREE_SIZE = 4096
PAGE_SIZE = 64
BLOCK_SIZE = 512
#: Bound on the pivots, which every task gets.
MAX_PIVOTS = 1024
#: Slack for rounding in distances, as a share of the vectors' lengths, so that equal scores are never pruned.
SLACK = 1e-6
#: Inner products up to here are exact as doubles; larger ones are computed in integers.
EXACT_DOUBLES = 2.0**53
NO_SCORE = np.iinfo(np.int64).min + 1


def _reach(norms: np.ndarray, longest: float, least: np.ndarray) -> np.ndarray:
    """How far from each query (by squared length) a vector may lie to score at least ``least``."""
    return np.sqrt(np.maximum(norms + longest - 2 * least, 0)) * (1 + SLACK) + SLACK * np.sqrt(norms + longest + 1)


class Tree:
    """Pages of vectors around routing vectors, built over at most ``TREE_SIZE`` vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lift: np.ndarray) -> None:
        """``lift`` is the added coordinate of each vector."""
        points = np.column_stack([vectors, lift])
        self.routes, self.radii, self.pages = [], [], []
        self._split(np.arange(len(ids)), points, ids, vectors)
        self.routes, self.radii = np.array(self.routes), np.array(self.radii)

    def _split(self, rows: np.ndarray, points: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Halve a page between two distant entries until it fits; equal vectors are simply cut."""
        waiting = [rows]
        while waiting:
            rows = waiting.pop()
            here = points[rows]
            route = here[np.linalg.norm(here - here.mean(0), axis=1).argmin()]
            away = np.linalg.norm(here - route, axis=1)
            if len(rows) <= PAGE_SIZE:
                order = np.argsort(away)
                self.routes.append(route)
                self.radii.append(away[order[-1]])
                self.pages.append((away[order], ids[rows[order]], vectors[rows[order]]))
                continue
            far = here[away.argmax()]
            other = here[np.linalg.norm(here - far, axis=1).argmax()]
            nearer = np.argsort(np.linalg.norm(here - far, axis=1) - np.linalg.norm(here - other, axis=1), kind="stable")
            waiting += [rows[nearer[: len(rows) // 2]], rows[nearer[len(rows) // 2 :]]]

    def search(self, queries: np.ndarray, own: np.ndarray, top: int, longest: float, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best ids and scores per query, at least as good as ``floor``; -1 marks empty places.

        ``longest`` is the squared length that all lifted vectors share.
        """
        norms = (queries**2).sum(1)
        to_route = np.sqrt(np.maximum(norms[:, None] - 2 * queries @ self.routes[:, :-1].T + (self.routes**2).sum(1), 0))
        nearest = np.maximum(to_route - self.radii, 0)
        kind = np.int64 if max(longest, norms.max(initial=0)) >= EXACT_DOUBLES else np.float64
        best_ids, best = np.full((len(queries), top), -1), np.full((len(queries), top), NO_SCORE)
        for page in np.argsort(nearest.min(0)):
            least = best[:, -1]
            reach = _reach(norms, longest, np.maximum(np.where(least == NO_SCORE, -np.inf, least), floor))  # infinite until the list is full
            asking = np.flatnonzero(nearest[:, page] <= reach)
            if not len(asking):
                continue
            away, ids, vectors = self.pages[page]
            low = np.searchsorted(away, (to_route[asking, page] - reach[asking]).min())
            high = np.searchsorted(away, (to_route[asking, page] + reach[asking]).max(), "right")
            scores = (queries[asking].astype(kind) @ vectors[low:high].T.astype(kind)).astype(np.int64)
            ids = np.broadcast_to(ids[low:high], scores.shape)
            scores = np.where((ids == own[asking, None]) | (scores < least[asking, None]) | (scores < floor[asking, None]), NO_SCORE, scores)
            better = np.flatnonzero((scores > NO_SCORE).any(1))
            asking = asking[better]
            all_ids, all_scores = np.concatenate([best_ids[asking], ids[better]], 1), np.concatenate([best[asking], scores[better]], 1)
            order = np.lexsort((all_ids, -all_scores))[:, :top]
            best_ids[asking], best[asking] = np.take_along_axis(all_ids, order, 1), np.take_along_axis(all_scores, order, 1)
        return best_ids, best


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _search(requests: DataFrame, trees: DataFrame, top: int, longest: float) -> DataFrame:
    """Run (tree, query_id, v, floor) requests against the vectors (tree, vec_id, v, lift) of their trees.

    Vectors and requests of a tree meet in one task, the vectors first.
    """
    nothing = F.lit(None).cast("double")
    both = trees.select("tree", F.lit(0).alias("kind"), F.col("vec_id").alias("id"), "v", F.col("lift").alias("x")).unionByName(
        requests.select("tree", F.lit(1).alias("kind"), F.col("query_id").alias("id"), "v", F.coalesce(F.col("floor"), nothing).alias("x"))
    )

    def answer(tree: Tree | None, ids: np.ndarray, queries: np.ndarray, floor: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(ids) if tree else 0, BLOCK_SIZE):
            at = slice(start, start + BLOCK_SIZE)
            found, scores = tree.search(queries[at], ids[at], top, longest, floor[at])
            some = scores > NO_SCORE
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids[at], some.sum(1))), pa.array(found[some]), pa.array(scores[some])], ["query_id", "vec_id", "score"]
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, tree, entries = None, None, []
        for batch in batches:
            trees, kinds, ids = (batch.column(i).to_numpy() for i in range(3))
            vectors, x = _matrix(batch.column(3)), batch.column(4).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(trees) != 0) | (np.diff(kinds) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(trees)]):
                if a == b:
                    continue
                if trees[a] != current:
                    current, tree, entries = trees[a], None, []
                if kinds[a] == 0:
                    entries.append((ids[a:b], vectors[a:b], x[a:b]))
                    continue
                if entries:
                    tree, entries = Tree(*(np.concatenate(e) for e in zip(*entries))), []
                yield from answer(tree, ids[a:b], vectors[a:b], np.where(np.isnan(x[a:b]), -np.inf, x[a:b]))

    return both.repartition("tree").sortWithinPartitions("tree", "kind").mapInArrow(run, "query_id long, vec_id long, score long")


def _nearest_pivots(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add the nearest pivot and the distance to it to (vec_id, v, asks, lift)."""
    shared = rows.sparkSession.sparkContext.broadcast(pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots = shared.value
        for batch in batches:
            points = np.column_stack([_matrix(batch.column(1)), batch.column(3).to_numpy()])
            squares = np.maximum((points**2).sum(1)[:, None] - 2 * points @ pivots.T + (pivots**2).sum(1), 0)
            nearest = squares.argmin(1)
            away = np.sqrt(squares[np.arange(len(points)), nearest])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest), pa.array(away)], [*batch.schema.names, "pivot", "away"])

    return rows.mapInArrow(assign, "vec_id long, v array<long>, asks boolean, lift double, pivot long, away double")


def _promising(queries: DataFrame, pivots: np.ndarray, radii: np.ndarray, longest: float) -> DataFrame:
    """Pivots whose trees may hold a match as good as the query's floor, from (query_id, v, floor, home)."""
    shared = queries.sparkSession.sparkContext.broadcast((pivots, radii))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots, radii = shared.value
        for batch in batches:
            v, floor = _matrix(batch.column(1)), batch.column(2).to_numpy(zero_copy_only=False)
            norms = (v**2).sum(1)
            away = np.sqrt(np.maximum(norms[:, None] - 2 * v @ pivots[:, :-1].T + (pivots**2).sum(1), 0))
            reach = _reach(norms, longest, np.where(np.isnan(floor), -np.inf, floor))
            query, pivot = np.nonzero(away - radii <= reach[:, None])
            yield pa.RecordBatch.from_arrays([*(c.take(pa.array(query)) for c in batch.columns), pa.array(pivot)], [*batch.schema.names, "pivot"])

    return queries.mapInArrow(choose, "query_id long, v array<long>, floor double, home long, pivot long")


def search_top(vectors: DataFrame, is_query: Column, top: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``top`` largest inner products of each query with every other row.

    ``is_query`` is a condition on ``vectors``. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``, the integer inner product of the
    components as floor(64 x); ties go to the smaller id. Rows whose vector is
    null, empty or holds null or non-finite components take no part, nor do
    rows without an id; rows that share a query's id are not its matches. All
    vectors need the same length.
    """
    x = F.col(vector_col)
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < float("inf")))
    rows = staged(
        vectors.filter(F.col(id_col).isNotNull() & (F.size(x) > 0) & finite).select(
            F.col(id_col).cast("long").alias("vec_id"), F.transform(x, lambda c: F.floor(c.cast("double") * SCALE)).alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks")
        )
    )
    square = F.aggregate("v", F.lit(0.0), lambda total, c: total + F.pow(c.cast("double"), F.lit(2.0)))  # too large for integers
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.max(square), F.lit(0.0)).alias("longest")).first()
    longest = float(size.longest)
    rows = rows.withColumn("lift", F.sqrt(F.greatest(longest - square, F.lit(0.0))))
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(MAX_PIVOTS, 1 + size.n // TREE_SIZE)).collect()
    if not chosen:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.col("vec_id").alias("score"))
    pivots = np.array([[*row.v, row.lift] for row in chosen], float)

    # A pivot with more vectors than a tree may hold gets several trees.
    rows = staged(_nearest_pivots(rows, pivots))
    held = rows.groupBy("pivot").agg(F.count(F.lit(1)).alias("n"), F.max("away").alias("radius")).toPandas().set_index("pivot").reindex(range(len(pivots)))
    parts = (held.n.fillna(0).to_numpy(np.int64) + TREE_SIZE - 1) // TREE_SIZE
    first_tree = np.cumsum(parts) - parts
    radii = held.radius.fillna(-np.inf).to_numpy()
    n_trees, first = F.array(*map(F.lit, parts.tolist())), F.array(*map(F.lit, first_tree.tolist()))
    own_tree = F.get(first, F.col("pivot")) + F.pmod(F.xxhash64("vec_id"), F.get(n_trees, F.col("pivot")))
    trees = staged(rows.withColumn("tree", own_tree))

    queries = trees.filter("asks").select(F.col("vec_id").alias("query_id"), "v", F.col("tree").alias("home")).dropDuplicates(["query_id"])
    near = staged(_search(queries.select("query_id", "v", F.col("home").alias("tree"), F.lit(None).cast("double").alias("floor")), trees, top, longest))
    # With a full list from the first tree, other trees must reach its last score.
    last = F.min("score").cast("double")
    floors = near.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= top, last - F.abs(last) * 1e-15).alias("floor"))
    ready = queries.join(floors, "query_id", "left").select("query_id", "v", "floor", "home")
    requests = (
        _promising(ready, pivots, radii, longest)
        .withColumn("tree", F.explode(F.sequence(F.get(first, F.col("pivot")), F.get(first, F.col("pivot")) + F.get(n_trees, F.col("pivot")) - 1)))
        .filter("tree != home")
    )
    found = near.unionByName(_search(requests, trees, top, longest))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
