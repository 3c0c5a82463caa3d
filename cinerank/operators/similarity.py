"""Blocked dot-product kernel: nearest neighbours without an N×N matrix.

Scores are dot products between a source vector and every destination
vector. Sources and destinations are each hashed into blocks of at most
``block_rows`` rows; every (source block, destination block) pair meets in one
``cogroup().applyInPandas`` task, which multiplies the two blocks with NumPy
and emits only each source's local top candidates. A window then merges the
local lists into the global top k per source.

Exclusions happen before the local cut, so they never cost a result:

* ``self_col``: the source's own destination id is masked out;
* ``seen``: a (source key, destination id) table of pairs that must not be
  listed. Each source keeps ``k + s`` local candidates per destination block,
  where s is how many of its seen items fall in that block; after the seen
  pairs are removed at least k of the block's best unseen items remain.

Ordering is by the score rounded to 9 decimals, descending, then the
destination id: the rounded key is computed once in the task and carried to
the merge, so local and global cuts use the same total order.

Work is quadratic in the number of items, as all-pairs similarity must be,
but memory per task is bounded by the block size and the shuffle carries
only the local top lists. Each side is copied once per block of the other
side, so the input shuffle is about 2·N²·D/R values for N items of width D
and blocks of R rows. A block is scored in chunks of 512 source rows and runs
of 2048 destinations, so R can be large without large matrices, and runs that
cannot reach a source's best list are skipped. Single precision rules out most
of the other pairs; what is left is scored in double precision, so lists are exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_root

#: Sources and destinations that meet in one task. Each side is copied once for every
#: block of the other, so blocks are as large as a task's memory allows.
DEFAULT_BLOCK_ROWS = 1 << 18
# The all-pairs kernel returns every pair of its two blocks in one frame, so
# its blocks are smaller: at most about a million rows per task.
ALL_PAIRS_BLOCK_ROWS = 1024
_CHUNK = 512
_RUN = 2048
# Sources are cut into this many blocks even when fewer would hold them, so that
# searches over small tables run in parallel; blocks do not get smaller than a chunk.
MIN_SOURCE_BLOCKS = 16


def _block_of(cols: list[str], n_blocks: int):
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(n_blocks)).cast("int")


def _n_blocks(df: DataFrame, block_rows: int) -> int:
    return max(1, math.ceil(df.count() / block_rows))


def top_candidates(scores: np.ndarray, ids: np.ndarray, m: int) -> np.ndarray:
    """Indices of the m best entries by (score desc, id asc); -inf entries never chosen."""
    valid = np.isfinite(scores)
    nv = int(valid.sum())
    m = min(m, nv)
    if m <= 0:
        return np.empty(0, dtype=np.int64)
    if m < nv:
        thr = -np.partition(-np.where(valid, scores, -np.inf), m - 1)[m - 1]
        cand = np.nonzero(valid & (scores >= thr))[0]
    else:
        cand = np.nonzero(valid)[0]
    order = np.lexsort((ids[cand], -scores[cand]))[:m]
    return cand[order]


def _upper_bounds(S: np.ndarray, D: np.ndarray) -> tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]:
    """An order of the destinations, and a function: the most that given sources can score in each run of ``_RUN`` of them.

    Every vector is split along the destinations' mean direction; what is left
    of two vectors adds at most the product of its lengths. That product is
    taken at a few ratios of the two parts, each source using the next higher.
    """
    mean = D.mean(axis=0)
    mean /= np.linalg.norm(mean) or 1.0
    (s_along, s_rest), (d_along, d_rest) = ((V @ mean, np.linalg.norm(V - np.outer(V @ mean, mean), axis=1)) for V in (S, D))
    ratio = np.divide(s_rest, s_along, out=np.full(len(S), np.inf), where=s_along > 0)
    usable = ratio[np.isfinite(ratio)]
    if not len(usable) or not np.isfinite(D).all():
        return np.arange(len(D)), lambda rows: np.full((len(rows), -(-len(D) // _RUN)), np.inf)
    steps = np.quantile(usable, np.linspace(0, 1, 33))
    order = np.argsort(-(d_along + steps[16] * d_rest), kind="stable")
    starts = np.arange(0, len(D), _RUN)
    most = np.array([np.maximum.reduceat((d_along + step * d_rest)[order], starts) for step in steps])
    at = np.searchsorted(steps, ratio)

    def bounds(rows: np.ndarray) -> np.ndarray:
        return np.where((at[rows] < len(steps))[:, None], s_along[rows, None] * most[np.minimum(at[rows], len(steps) - 1)], np.inf)

    return order, bounds


def _best(S: np.ndarray, D: np.ndarray, ids: np.ndarray, wanted: np.ndarray, own: np.ndarray | None, digits: int | None) -> list[np.ndarray]:
    """Source row, destination id, score and ranked score of each source's ``wanted`` best destinations.

    Destinations are scored in runs, most promising first; a source skips the
    runs that cannot hold anything as good as what it has. Scores are first
    taken in single precision. Only pairs that may enter a list, given the
    largest error of that, are scored in double precision and ranked.
    """
    usable = np.isfinite(D).all(axis=1)
    D, ids = D[usable], ids[usable]
    order, upper_bounds = _upper_bounds(S, D)
    D, ids = D[order], ids[order]
    # Vectors at most one long, so that the error of a single-precision product has one bound.
    lengths, longest = np.linalg.norm(S, axis=1), np.linalg.norm(D, axis=1).max(initial=0) or 1.0
    lengths[lengths == 0] = 1
    S_single, D_single, unit = (S / lengths[:, None]).astype(np.float32), (D / longest).astype(np.float32), lengths * longest
    error = (S.shape[1] + 8) * float(np.finfo(np.float32).eps)
    found = []
    by_wanted = np.argsort(wanted, kind="stable")
    for start in range(0, len(S), _CHUNK):
        rows = by_wanted[start : start + _CHUNK]
        m, bounds = wanted[rows], upper_bounds(rows)
        slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(bounds), bounds, 0)).max(axis=1, initial=0)) + (0 if digits is None else 10.0**-digits)
        least = np.full(len(rows), -np.inf)
        kept = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), np.empty(0)]
        for run, first in enumerate(range(0, len(D), _RUN)):
            active = np.flatnonzero(bounds[:, run] >= least - slack)
            if not len(active):
                continue
            names, at = ids[first : first + _RUN], rows[active]
            rough = S_single[at] @ D_single[first : first + _RUN].T
            floor = (least[active] - slack[active]) / unit[at] - error
            most = int(m[active].max()) + (own is not None)
            if most < len(names) and np.isneginf(floor).any():
                best = np.partition(rough, len(names) - most, axis=1)[:, len(names) - most]
                floor = np.maximum(floor, best - slack[active] / unit[at] - 2 * error)
            i, j = np.divmod(np.flatnonzero(rough >= floor.astype(np.float32)[:, None]), len(names))
            scores = np.einsum("ij,ij->i", S[at[i]], D[first + j])
            keys = np.round(scores, digits) if digits is not None else scores
            good = np.isfinite(keys) & (keys >= least[active[i]])
            if own is not None:
                good &= names[j] != own[at[i]]
            if not good.any():
                continue
            kept = [np.concatenate(pair) for pair in zip(kept, (active[i[good]], names[j[good]], scores[good], keys[good]), strict=True)]
            sort = np.lexsort((kept[1], -kept[3], kept[0]))
            place = np.arange(len(sort)) - np.searchsorted(kept[0][sort], kept[0][sort])
            keep = place < m[kept[0][sort]]
            kept = [values[sort][keep] for values in kept]
            last = place[keep] == m[kept[0]] - 1
            least[kept[0][last]] = kept[3][last]
        found.append([rows[kept[0]], *kept[1:]])
    return [np.concatenate(parts) for parts in zip(*found, strict=True)]


def _kernel(key_cols: list[str], k: int, self_col: str | None, has_extra: bool, weights: np.ndarray | None, digits: int | None):
    def run(src: pd.DataFrame, dst: pd.DataFrame) -> pd.DataFrame:
        out_cols = key_cols + ["dst_id", "score", "rkey"]
        if src.empty or dst.empty:
            return pd.DataFrame({c: [] for c in out_cols})
        S = np.stack(src["vec"].to_numpy()).astype(np.float64)
        if weights is not None:
            S = S * weights
        D = np.stack(dst["vec"].to_numpy()).astype(np.float64)
        wanted = k + (src["extra"].to_numpy(dtype=np.int64) if has_extra else np.zeros(len(src), dtype=np.int64))
        own = None
        if self_col:
            missing = src[self_col].isna().to_numpy()
            own = np.where(missing, dst["dst_id"].min() - 1, src[self_col].fillna(0).to_numpy(dtype=np.int64))
        row, *columns = _best(S, D, dst["dst_id"].to_numpy(dtype=np.int64), wanted, own, digits)
        return pd.DataFrame({c: src[c].to_numpy()[row] for c in key_cols} | dict(zip(("dst_id", "score", "rkey"), columns, strict=True)))

    return run


def top_k_neighbours(
    src: DataFrame,
    dst: DataFrame,
    k: int,
    key_cols: list[str],
    self_col: str | None = None,
    seen: DataFrame | None = None,
    seen_key: str | None = None,
    weights: list[float] | None = None,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    digits: int | None = 9,
) -> DataFrame:
    """Top ``k`` destinations per source by dot product: ``key_cols…, rank, dst_id, score``.

    ``src`` holds ``key_cols``, ``vec`` (array<double>) and optionally
    ``self_col``; ``dst`` holds ``dst_id`` and ``vec``. ``weights`` scales
    each source vector position-wise. ``seen`` (columns ``seen_key`` and
    ``dst_id``) lists pairs never to return. Scores are ranked after rounding
    to ``digits`` decimals (exactly with ``None``), ties by ``dst_id``. Fewer
    than k rows come back only when fewer than k destinations are allowed.
    """
    # Sources are often derived (profiles, requests joined to vectors); they are
    # counted to size the blocks and then scored, so they are computed once.
    checkpoint_root(src.sparkSession)
    src = src.checkpoint()
    n_src = src.count()
    bs = max(1, math.ceil(n_src / block_rows), min(MIN_SOURCE_BLOCKS, math.ceil(n_src / _CHUNK)))
    bd = _n_blocks(dst, block_rows)
    src_cols = key_cols + ([self_col] if self_col and self_col not in key_cols else [])
    # Fresh column expressions on both sides: the two sides often come from one table.
    s = src.select(*[F.col(c).alias(c) for c in src_cols], F.transform("vec", lambda x: x).alias("vec"))
    s = s.withColumn("sb", _block_of(key_cols, bs)).withColumn(
        "db", F.explode(F.sequence(F.lit(0), F.lit(bd - 1)))
    )
    has_extra = seen is not None
    if has_extra:
        if seen_key not in key_cols:
            raise ValueError("seen_key must be one of key_cols")
        counts = (
            seen.select(F.col(seen_key).alias("_sk"), "dst_id")
            .distinct()
            .select("_sk", _block_of(["dst_id"], bd).alias("_db"))
            .groupBy("_sk", "_db")
            .agg(F.count(F.lit(1)).alias("extra"))
        )
        cols = s.columns
        s = s.join(counts, (F.col(seen_key) == F.col("_sk")) & (F.col("db") == F.col("_db")), "left").select(
            *cols, F.coalesce(F.col("extra"), F.lit(0)).cast("long").alias("extra")
        )
    d = dst.select(F.col("dst_id").alias("dst_id"), F.transform("vec", lambda x: x).alias("vec"))
    d = d.withColumn("db", _block_of(["dst_id"], bd)).withColumn("sb", F.explode(F.sequence(F.lit(0), F.lit(bs - 1))))
    key_fields = [f for f in src.schema.fields if f.name in key_cols]
    key_fields = sorted(key_fields, key=lambda f: key_cols.index(f.name))
    schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in key_fields]
        + [
            T.StructField("dst_id", T.LongType()),
            T.StructField("score", T.DoubleType()),
            T.StructField("rkey", T.DoubleType()),
        ]
    )
    w = np.asarray(weights, dtype=np.float64) if weights is not None else None
    fn = _kernel(key_cols, k, self_col, has_extra, w, digits)
    cand = s.groupBy("sb", "db").cogroup(d.groupBy("sb", "db")).applyInPandas(fn, schema)
    if has_extra:
        cand = cand.join(seen.select(seen_key, "dst_id"), [seen_key, "dst_id"], "left_anti")
    order = Window.partitionBy(*key_cols).orderBy(F.desc("rkey"), F.asc("dst_id"))
    return (
        cand.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(*key_cols, F.col("rank").cast("int"), "dst_id", "score")
    )


def _all_pairs_kernel(key_cols: list[str], blocks: list[tuple[str, int, int]]):
    def run(src: pd.DataFrame, dst: pd.DataFrame) -> pd.DataFrame:
        out_cols = key_cols + ["dst_id"] + [b[0] for b in blocks]
        if src.empty or dst.empty:
            return pd.DataFrame({c: [] for c in out_cols})
        S = np.stack(src["vec"].to_numpy()).astype(np.float64)
        D = np.stack(dst["vec"].to_numpy()).astype(np.float64)
        ns, nd = len(src), len(dst)
        out = {c: np.repeat(src[c].to_numpy(), nd) for c in key_cols}
        out["dst_id"] = np.tile(dst["dst_id"].to_numpy(dtype=np.int64), ns)
        for name, lo, hi in blocks:
            out[name] = (S[:, lo:hi] @ D[:, lo:hi].T).reshape(-1)
        return pd.DataFrame(out)

    return run


def all_pair_block_scores(
    src: DataFrame,
    dst: DataFrame,
    key_cols: list[str],
    blocks: list[tuple[str, int, int]],
    block_rows: int = ALL_PAIRS_BLOCK_ROWS,
) -> DataFrame:
    """Every (source, destination) pair with one dot product per vector slice.

    ``blocks`` lists (name, start, end) slices of the vectors. The output has
    one row per pair, so use it only where the pair table itself is the
    answer (a bounded set of sources against all items).
    """
    bs = _n_blocks(src, block_rows)
    bd = _n_blocks(dst, block_rows)
    s = src.select(*key_cols, "vec").withColumn("sb", _block_of(key_cols, bs)).withColumn(
        "db", F.explode(F.sequence(F.lit(0), F.lit(bd - 1)))
    )
    d = dst.select("dst_id", "vec").withColumn("db", _block_of(["dst_id"], bd)).withColumn(
        "sb", F.explode(F.sequence(F.lit(0), F.lit(bs - 1)))
    )
    key_fields = sorted([f for f in src.schema.fields if f.name in key_cols], key=lambda f: key_cols.index(f.name))
    schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in key_fields]
        + [T.StructField("dst_id", T.LongType())]
        + [T.StructField(b[0], T.DoubleType()) for b in blocks]
    )
    return s.groupBy("sb", "db").cogroup(d.groupBy("sb", "db")).applyInPandas(_all_pairs_kernel(key_cols, blocks), schema)


def grouped_top_k(
    src: DataFrame,
    dst: DataFrame,
    k: int,
    key_cols: list[str],
    group_cols: list[str],
    self_col: str | None = None,
    digits: int | None = 9,
) -> DataFrame:
    """Top ``k`` per source among destinations that share a group with it.

    ``src`` and ``dst`` both carry ``group_cols``; both may appear in several
    groups, but a source and a destination should share at most one, so that a
    pair is scored once. Same output as ``top_k_neighbours``.
    """
    src_cols = key_cols + ([self_col] if self_col and self_col not in key_cols else [])
    # Fresh column expressions on both sides: the two sides often come from one table.
    s = src.select(*[F.col(c).alias(c) for c in src_cols], F.transform("vec", lambda x: x).alias("vec"), *group_cols)
    d = dst.select(F.col("dst_id").alias("dst_id"), F.transform("vec", lambda x: x).alias("vec"), *group_cols)
    key_fields = sorted([f for f in src.schema.fields if f.name in key_cols], key=lambda f: key_cols.index(f.name))
    schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in key_fields]
        + [
            T.StructField("dst_id", T.LongType()),
            T.StructField("score", T.DoubleType()),
            T.StructField("rkey", T.DoubleType()),
        ]
    )
    fn = _kernel(key_cols, k, self_col, False, None, digits)
    cand = s.groupBy(*group_cols).cogroup(d.groupBy(*group_cols)).applyInPandas(fn, schema)
    order = Window.partitionBy(*key_cols).orderBy(F.desc("rkey"), F.asc("dst_id"))
    return (
        cand.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(*key_cols, F.col("rank").cast("int"), "dst_id", "score")
    )
