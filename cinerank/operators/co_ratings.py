"""Movies whose raters overlap: counts of common raters for all pairs of movies.

Counting pairs customer by customer would emit the square of each customer's
history, so the counts come from matrix products instead. Movies are dealt to
tiles and customers to parts; a task holds the ratings of two tiles by one part
of the customers, as a 0/1 matrix per tile, and multiplies the two. What leaves
a task is one row per pair of movies with a common rater, however many
customers share it. Parts bound a task's rows even when all ratings fall on two
tiles, so a very popular movie is spread over all parts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .numbering import numbered
from .similarity import top_candidates

TILE_MOVIES = 1024
#: Bound on the ratings that meet in one task.
PART_ROWS = 8_000_000
_CUSTOMERS_AT_ONCE = 4096
#: Bound on the places in customers' lists that meet in one tile, on average.
TILE_PLACES = 64_000_000
#: A movie with more raters is counted in parts.
MOST_RATERS = 2_000_000
#: A function of the lists that touch a tile, all movies, the number of tiles and that of movies left out as too popular.
_InTile = Callable[[pa.Table, pa.Table, int, int], pa.Table]


def _tally(rows: pd.DataFrame) -> pd.DataFrame:
    """Common raters of every movie of the first tile with every one of the second."""
    customer = np.unique(rows["customer_id"].to_numpy(), return_inverse=True)[1]
    order = np.argsort(customer, kind="stable")
    customer, movie, tile = customer[order], rows["movie_id"].to_numpy()[order], rows["tile"].to_numpy()[order]
    sides = []
    for own in (rows["first"].iloc[0], rows["second"].iloc[0]):
        mine = tile == own
        movies, at = np.unique(movie[mine], return_inverse=True)
        sides.append((customer[mine], movies, at))
    (_, left, _), (_, right, _) = sides
    common = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, int(customer[-1]) + 1, _CUSTOMERS_AT_ONCE):
        rated = []
        for who, movies, at in sides:
            a, b = np.searchsorted(who, [start, start + _CUSTOMERS_AT_ONCE])
            matrix = np.zeros((_CUSTOMERS_AT_ONCE, len(movies)), np.float32)
            matrix[who[a:b] - start, at[a:b]] = 1
            rated.append(matrix)
        common += (rated[0].T @ rated[1]).astype(np.int64)
    i, j = np.nonzero(common)
    pairs = pd.DataFrame({"a": np.minimum(left[i], right[j]), "b": np.maximum(left[i], right[j]), "common": common[i, j]})
    if rows["first"].iloc[0] == rows["second"].iloc[0]:
        pairs = pairs[left[i] < right[j]]  # a tile meets itself: every pair shows up twice
    return pairs


def common_raters(history: DataFrame, tile_movies: int = TILE_MOVIES, part_rows: int = PART_ROWS) -> DataFrame:
    """``a, b, common`` for every pair of movies a < b that some customer rated both of.

    ``history`` holds distinct (customer_id, movie_id) pairs.
    """
    size = history.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("movie_id").alias("movies")).first()
    tiles, parts = max(1, math.ceil(size.movies / tile_movies)), max(1, math.ceil(size.rows / part_rows))
    tile = F.pmod(F.xxhash64("movie_id"), F.lit(tiles)).cast("int")
    dealt = (
        history.select("customer_id", "movie_id", tile.alias("tile"), F.pmod(F.xxhash64("customer_id"), F.lit(parts)).cast("int").alias("part"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
        .select("customer_id", "movie_id", "tile", "part", F.least("tile", "other").alias("first"), F.greatest("tile", "other").alias("second"))
    )
    counted = dealt.groupBy("first", "second", "part").applyInPandas(_tally, "a BIGINT, b BIGINT, common BIGINT")
    return counted.groupBy("a", "b").agg(F.sum("common").alias("common"))


def _shared_raters(lists: pa.Table, tiles: int, popular: int, movies: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each movie of the lists' tile with the places of the others that its raters rated, and how many of them did."""
    size = pc.list_value_length(lists["places"]).to_numpy().astype(np.int64)
    start = np.cumsum(size) - size
    places = pc.list_flatten(lists["places"]).to_numpy()
    mine = np.flatnonzero((places >= popular) & (places % tiles == lists["tile"][0].as_py()))
    mine = mine[np.argsort(places[mine], kind="stable")]
    customers = np.searchsorted(start, mine, "right") - 1
    own, first = np.unique(places[mine], return_index=True)
    for place, who in zip(own, np.split(customers, first[1:]), strict=True):
        common = np.zeros(movies, np.int64) if size[who].sum() > movies // 8 else None
        for some in np.array_split(who, len(who) // _CUSTOMERS_AT_ONCE + 1):
            n = size[some]
            others = places[np.repeat(start[some] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            if common is not None:
                common += np.bincount(others, minlength=movies)
            else:  # a few customers: no table of all movies
                other, shared = np.unique(others, return_counts=True)
        if common is not None:
            other = np.flatnonzero(common)
            shared = common[other]
        yield place, other[other != place], shared[other != place]


def _best_in_tile(top_n: int) -> _InTile:
    """The best ``top_n`` for each movie of a tile."""

    def run(lists: pa.Table, movies: pa.Table, tiles: int, popular: int) -> pa.Table:
        found = {name: [] for name in ("src_id", "movie_id", "common", "score", "rounded")}
        if len(lists):
            movies = movies.sort_by("place")
            ids, raters = movies["movie_id"].to_numpy(), movies["n"].to_numpy()
            for place, other, shared in _shared_raters(lists, tiles, popular, len(ids)):
                score = shared / np.sqrt(raters[place] * raters[other])
                rounded = np.floor(score * 1e9 + 0.5)
                best = top_candidates(rounded, ids[other], top_n)
                for name, values in zip(found, (np.full(len(best), ids[place]), ids[other[best]], shared[best], score[best], rounded[best]), strict=True):
                    found[name].append(values)
        kinds = (np.int64, np.int64, np.int64, np.float64, np.float64)
        return pa.table({name: np.concatenate([np.empty(0, kind), *found[name]]).astype(kind) for name, kind in zip(found, kinds, strict=True)})

    return run


def _links_in_tile(lists: pa.Table, movies: pa.Table, tiles: int, popular: int) -> pa.Table:
    """All links of each movie of a tile, in one row."""
    ids, degrees, others, weights = [], [], [np.empty(0, np.int32)], [np.empty(0, np.int32)]
    if len(lists):
        names = movies.sort_by("place")["movie_id"].to_numpy()
        number = np.empty(len(names), np.int32)
        number[np.argsort(names)] = np.arange(len(names))
        for place, other, shared in _shared_raters(lists, tiles, popular, len(names)):
            order = np.argsort(number[other])
            ids.append(names[place])
            degrees.append(shared.sum())
            others.append(number[other[order]])
            weights.append(shared[order].astype(np.int32))
    at = pa.array(np.cumsum([len(o) for o in others]), pa.int32())
    values = {name: pa.ListArray.from_arrays(at, np.concatenate(v)) for name, v in (("others", others), ("weights", weights))}
    return pa.table({"movie_id": pa.array(ids, pa.int64()), "degree": pa.array(degrees, pa.int64()), **values})


def _in_tiles(history: DataFrame, run: _InTile, schema: str, tile_places: int, most_raters: int) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """What ``run`` finds for the movies of every tile; all movies; and the pairs of movies too popular for a task.

    Movies have ``place, movie_id, n``, the most rated first. Pairs have ``src, place, common``.
    """
    checkpoint_root(history.sparkSession)
    history = history.checkpoint()
    raters = history.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    movies = numbered(raters, [F.desc("n"), F.asc("movie_id")], "place").withColumn("place", (F.col("place") - 1).cast("int")).checkpoint()
    popular = movies.where(F.col("n") > most_raters).count()
    lists = history.join(movies, "movie_id").groupBy("customer_id").agg(F.collect_list("place").alias("places")).where(F.size("places") > 1).select("places").checkpoint()
    size = F.size("places").cast("bigint")
    tiles = math.ceil((lists.agg(F.sum(size * size)).first()[0] or 1) / tile_places)
    touched = F.array_distinct(F.transform(F.filter("places", lambda p: p >= popular), lambda p: p % tiles))
    dealt = lists.select(F.explode(touched).alias("tile"), "places")
    everywhere = movies.select(F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("tile"), "place", "movie_id", "n")
    found = dealt.groupBy("tile").cogroup(everywhere.groupBy("tile")).applyInArrow(lambda mine, every: run(mine, every, tiles, popular), schema)
    if not popular:
        return found, movies, None
    pairs = lists.select(F.explode(F.filter("places", lambda p: p < popular)).alias("src"), "places").select("src", F.explode("places").alias("place")).where("src <> place")
    return found, movies, pairs.groupBy("src", "place").agg(F.count(F.lit(1)).alias("common"))


def linked_movies(history: DataFrame, tile_places: int = TILE_PLACES, most_raters: int = MOST_RATERS) -> DataFrame:
    """``movie_id, degree, others, weights``: each movie's links to the movies that share raters with it.

    ``others`` numbers all movies of ``history`` from 0 in order of id, and is
    sorted; ``weights`` counts the common raters, and ``degree`` is their sum.
    A movie's links stay in one row, so pairs of movies are not shuffled.
    Movies without links have no row.
    """
    found, movies, pairs = _in_tiles(history, _links_in_tile, "movie_id BIGINT, degree BIGINT, others ARRAY<INT>, weights ARRAY<INT>", tile_places, most_raters)
    if pairs is None:
        return found
    number = numbered(movies.select("place", "movie_id"), [F.asc("movie_id")], "number").select("place", (F.col("number") - 1).cast("int").alias("other"))
    source = movies.select(F.col("place").alias("src"), "movie_id")
    link = F.struct("other", F.col("common").cast("int").alias("weight"))
    rows = pairs.join(number, "place").join(source, "src").groupBy("movie_id").agg(F.sum("common").alias("degree"), F.sort_array(F.collect_list(link)).alias("links"))
    return found.unionByName(rows.select("movie_id", "degree", F.col("links.other").alias("others"), F.col("links.weight").alias("weights")))


def co_rated_movies(history: DataFrame, top_n: int = 10, tile_places: int = TILE_PLACES, most_raters: int = MOST_RATERS) -> DataFrame:
    """``src_id, rank, movie_id, common, score``: the movies whose raters overlap most with each movie's.

    The score is the number of common raters over the geometric mean of both
    movies' raters; scores are ranked after rounding to 9 decimals, ties by
    movie id. Movies without a common rater with any other have no rows.

    Movies are dealt to tiles, and each customer's list goes once to every tile
    that it touches. There, the lists of a movie's raters are counted and only
    the best movies leave the task, so pairs of movies are never shuffled.
    Movies with more than ``most_raters`` are too large for one task; they are
    few, and their pairs are counted in parts and summed.
    """
    found, movies, pairs = _in_tiles(history, _best_in_tile(top_n), "src_id BIGINT, movie_id BIGINT, common BIGINT, score DOUBLE, rounded DOUBLE", tile_places, most_raters)
    if pairs is not None:
        source = movies.select(F.col("place").alias("src"), F.col("movie_id").alias("src_id"), F.col("n").alias("n_src"))
        score = F.col("common") / F.sqrt(F.col("n_src") * F.col("n"))
        summed = pairs.join(source, "src").join(movies, "place")
        found = found.unionByName(summed.select("src_id", "movie_id", "common", score.alias("score"), F.floor(score * 1e9 + 0.5).cast("double").alias("rounded")))
    best = Window.partitionBy("src_id").orderBy(F.desc("rounded"), "movie_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_n).select("src_id", "rank", "movie_id", "common", "score")
