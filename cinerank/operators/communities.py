"""Communities of movies that the same customers rate.

Movies are linked by their common raters. A grouping is the better the more
link weight lies within its communities, compared with what the movies'
degrees alone would put there (its modularity):

    Q = Σ over communities of inside/W - (D/W)²

with D a community's summed degrees and W all degrees. Every movie starts
alone and moves to the community where it raises Q most, until hardly any
movie can raise Q by moving.

Movies are dealt to tiles, and a task moves the movies of one tile one after
the other. Tiles work at the same time and do not see each other's moves, so a
round can lower Q. Such a round is undone and repeated with half as many
tiles; a single tile always raises Q. Between rounds, only sums reach the
driver: Q, and the number of movable movies per tile.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .co_ratings import linked_movies
from .numbering import numbered

#: Links that meet in one task, on average. A movie has at most one link to each other one.
TILE_LINKS = 2_000_000
#: Rounds end when at most one in this many movies can still raise Q by moving.
SETTLED = 200
_SWEEPS = 20
_MOVED = "movie_id BIGINT, tile INT, degree BIGINT, community BIGINT, target BIGINT, founded BOOLEAN, within BIGINT, movable BOOLEAN"
_MOVED_ROWS = pa.schema(
    [("movie_id", pa.int64()), ("tile", pa.int32()), ("degree", pa.int64()), ("community", pa.int64()), ("target", pa.int64()), ("founded", pa.bool_()), ("within", pa.int64()), ("movable", pa.bool_())]
)


def _settle(links: pa.Table, movies: pa.Table, all_degrees: int) -> pa.Table:
    """Move the movies of one tile, in order of id, until none gains or the sweeps are used up.

    ``links`` has a row for each movie of the tile, with the numbers of the
    movies it is linked to; ``movies`` has all movies with their degree,
    community and community total, and is numbered in order of id. ``within``
    and ``movable`` describe the movies before any move.
    """
    if not len(links):
        return _MOVED_ROWS.empty_table()
    links, movies = links.sort_by("movie_id").combine_chunks(), movies.sort_by("movie_id")
    names, degree = movies["movie_id"].to_numpy(), movies["degree"].to_numpy().astype(float)
    group = np.searchsorted(names, movies["community"].to_numpy())
    other, weight = pc.list_flatten(links["others"]).to_numpy(), pc.list_flatten(links["weights"]).to_numpy().astype(float)
    bounds = np.cumsum([0, *pc.list_value_length(links["others"]).to_numpy()])
    own = np.searchsorted(names, links["movie_id"].to_numpy())
    source = np.repeat(np.arange(len(own)), np.diff(bounds))
    # One spare community for each movie of the tile, empty until the movie founds it.
    total = np.zeros(len(names) + len(own))
    total[group] = movies["total"].to_numpy()
    shared = np.zeros(len(total))

    def better(i: int) -> int:
        """The community that suits movie i best; its present one unless another raises Q."""
        at, (start, end) = own[i], bounds[i : i + 2]
        if start == end:
            return group[at]
        near, here, share = group[other[start:end]], group[own[i]], degree[own[i]] / all_degrees
        np.add.at(shared, near, weight[start:end])
        gains = np.where(near == here, -np.inf, shared[near] - share * total[near])
        stay = shared[here] - share * (total[here] - degree[at])
        shared[near] = 0
        best = gains.argmax()
        least = stay + 1e-12 * degree[at]
        if gains[best] > max(least, 0):
            return near[best]
        spare = len(names) + i
        return spare if least < 0 and not total[spare] else here

    before = group[own]
    within = np.bincount(source, weight * (group[other] == before[source]), len(own))
    movable = np.array([better(i) != before[i] for i in range(len(own))])
    for _ in range(_SWEEPS if movable.any() else 0):
        moves = 0
        for i, at in enumerate(own):
            target = better(i)
            if target != group[at]:
                total[group[at]] -= degree[at]
                total[target] += degree[at]
                group[at] = target
                moves += 1
        if not moves:
            break
    after = group[own]
    columns = (
        names[own],
        np.full(len(own), links["tile"][0].as_py(), np.int32),
        degree[own].astype(np.int64),
        names[before],
        np.concatenate([names, names[own]])[after],
        after >= len(names),
        within.astype(np.int64),
        movable,
    )
    return pa.table([pa.array(c) for c in columns], schema=_MOVED_ROWS)


def _grouped(movies: DataFrame) -> DataFrame:
    """``movie_id, degree, community, total`` from ``movie_id, degree, key``: communities named by their smallest movie."""
    totals = movies.groupBy("key").agg(F.min("movie_id").alias("community"), F.sum("degree").alias("total"))
    return movies.join(totals, "key").select("movie_id", "degree", "community", "total")


def communities(links: DataFrame, movies: DataFrame, tile_links: int = TILE_LINKS) -> DataFrame:
    """``movie_id, community, members`` for every row of ``movies`` (distinct ``movie_id``).

    ``links`` holds ``a, b, common`` once for each pair of linked movies, with
    a positive whole weight. A community is named by its smallest movie. Movies
    without links are alone. Equal input gives equal communities, however it is
    partitioned.
    """
    ends = F.array(F.struct(F.col("a").alias("src"), F.col("b").alias("dst")), F.struct(F.col("b").alias("src"), F.col("a").alias("dst")))
    both = links.select(F.explode(ends).alias("end"), F.col("common").alias("weight")).select("end.*", "weight")
    number = numbered(movies.select("movie_id"), [F.asc("movie_id")], "number").select(F.col("movie_id").alias("dst"), (F.col("number") - 1).cast("int").alias("other"))
    linked = both.join(number, "dst").groupBy("src").agg(F.sum("weight").alias("degree"), F.sort_array(F.collect_list(F.struct("other", "weight"))).alias("links"))
    return _communities(linked.select(F.col("src").alias("movie_id"), "degree", F.col("links.other").alias("others"), F.col("links.weight").alias("weights")), movies, tile_links)


def _communities(linked: DataFrame, movies: DataFrame, tile_links: int) -> DataFrame:
    """As ``communities``, from one row for each linked movie, as ``linked_movies`` gives them.

    A round sends every movie's links to its tile in one row, and the movies'
    present communities to every tile.
    """
    checkpoint_root(linked.sparkSession)
    linked = linked.checkpoint()
    size = linked.agg(F.sum(F.size("others").cast("bigint")).alias("links"), F.sum("degree").alias("degrees")).first()
    if not size.degrees:
        return movies.select("movie_id", F.col("movie_id").alias("community"), F.lit(1).cast("bigint").alias("members"))
    tiles = math.ceil((size.links + movies.count()) / tile_links)
    alone = movies.join(linked, "movie_id", "left_anti").select("movie_id", F.lit(0).cast("bigint").alias("degree")).checkpoint()
    tile = F.pmod(F.xxhash64("movie_id"), F.lit(tiles)).cast("int")
    none = [F.coalesce(c, F.array().cast(linked.schema[c].dataType)).alias(c) for c in ("others", "weights")]
    dealt = linked.unionByName(alone, allowMissingColumns=True).select(tile.alias("tile"), "movie_id", "degree", *none)

    def round_from(grouped: DataFrame) -> tuple[DataFrame, int, list[int]]:
        """The tiles' moves from a grouping, its quality times W², and its tiles with movable movies, most first."""
        # New names of the same columns: the groupings come from the links themselves.
        present = [F.col(c).alias(c) for c in ("movie_id", "degree", "community", "total")]
        everywhere = grouped.select(F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("tile"), *present)
        settled = dealt.groupBy("tile").cogroup(everywhere.groupBy("tile")).applyInArrow(lambda own, every: _settle(own, every, size.degrees), _MOVED)
        moved = settled.checkpoint()
        whole = F.sum("degree").cast("decimal(19,0)")
        sums = moved.groupBy("community").agg(F.sum("within").alias("inside"), whole.alias("d")).agg(F.sum("inside").alias("inside"), F.sum(F.col("d") * F.col("d")).alias("squares")).first()
        waiting = moved.groupBy("tile").agg(F.count_if("movable").alias("n"), F.count(F.lit(1)).alias("movies")).collect()
        if sum(r.n for r in waiting) * SETTLED <= sum(r.movies for r in waiting):
            waiting = []
        order = [r.tile for r in sorted(waiting, key=lambda r: (-r.n, r.tile)) if r.n]
        return moved, int(sums.inside) * int(size.degrees) - int(sums.squares), order

    moved, quality, waiting = round_from(_grouped(dealt.select("movie_id", "degree", F.col("movie_id").alias("key"))))
    at_once = tiles
    while waiting:
        chosen = waiting[:at_once]
        moves = F.col("tile").isin(chosen)
        key = F.when(moves, F.struct("target", "founded")).otherwise(F.struct(F.col("community").alias("target"), F.lit(False).alias("founded")))
        tried = round_from(_grouped(moved.select("movie_id", "degree", key.alias("key"))))
        if tried[1] > quality:
            moved, quality, waiting = tried
            at_once = min(2 * at_once, tiles)
        elif len(chosen) == 1:
            break  # what is left to gain is lost in rounding
        else:
            at_once = len(chosen) // 2
    members = moved.groupBy("community").agg(F.count(F.lit(1)).alias("members"))
    return moved.select("movie_id", "community").join(members, "community").select("movie_id", "community", "members")


def movie_communities(history: DataFrame, tile_links: int = TILE_LINKS) -> DataFrame:
    """``movie_id, community, members`` of the movies in distinct (customer_id, movie_id) pairs."""
    checkpoint_root(history.sparkSession)
    history = history.checkpoint()
    return _communities(linked_movies(history), history.select("movie_id").distinct(), tile_links)
