"""Closest titles by edit distance, for titles that have no exact match.

Titles are compared in blocks: each pair of a block of wanted titles and a
block of known ones is one task. Inside a task, how often each character occurs
gives a lower bound on the edit distance to every known title at once; exact
distances are computed from the most promising titles on, and only while the
bound can still beat the best one found.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root

BLOCK_TITLES = 4096
_CHARACTER_CLASSES = 32
_FIRST_BATCH, _BATCH = 32, 512


def comparable(title: Column) -> Column:
    """Lower case, trimmed, with each run of spaces, tabs and line breaks as one space."""
    return F.trim(F.regexp_replace(F.lower(title), "[ \t\r\n]+", " "))


def _characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)


def edit_distances(text: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Insertions, deletions and replacements that turn ``text`` into each of ``others``."""
    lengths = np.array([len(o) for o in others])
    table = np.full((len(others), lengths.max()), -1)
    for row, other in zip(table, others):
        row[: len(other)] = other
    steps = np.arange(table.shape[1] + 1)
    cost = np.broadcast_to(steps, (len(others), len(steps)))
    for i, character in enumerate(text, 1):
        now = np.empty_like(cost)
        now[:, 0] = i
        now[:, 1:] = np.minimum(cost[:, 1:] + 1, cost[:, :-1] + (table != character))
        cost = np.minimum.accumulate(now - steps, axis=1) + steps  # insertions run along the row
    return cost[np.arange(len(others)), lengths]


def _closest(wanted: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """The closest known title of one block for each wanted title."""
    if wanted.empty or known.empty:
        return pd.DataFrame({"text": [], "distance": [], "detail_line": []})
    lines, titles = known["detail_line"].to_numpy(), [_characters(t) for t in known["text"]]
    profile = np.stack([np.bincount(t % _CHARACTER_CLASSES, minlength=_CHARACTER_CLASSES) for t in titles])
    lengths = profile.sum(1)
    found = []
    for text in wanted["text"]:
        own = _characters(text)
        counts = np.bincount(own % _CHARACTER_CLASSES, minlength=_CHARACTER_CLASSES)
        least = (np.abs(profile - counts).sum(1) + np.abs(lengths - len(own))) // 2
        order = np.argsort(least, kind="stable")
        best, start, size = (np.iinfo(np.int64).max, -1), 0, _FIRST_BATCH
        while start < len(order) and least[order[start]] <= best[0]:
            batch = order[start : start + size]
            batch = batch[least[batch] <= best[0]]
            distance = edit_distances(own, [titles[i] for i in batch])
            first = np.lexsort((lines[batch], distance))[0]
            best = min(best, (int(distance[first]), int(lines[batch[first]])))
            start, size = start + size, _BATCH
        found.append((text, *best))
    return pd.DataFrame(found, columns=["text", "distance", "detail_line"])


def closest_titles(titles: DataFrame, details: DataFrame, block_titles: int = BLOCK_TITLES) -> DataFrame:
    """The closest unmatched details title for every title line without details.

    Returns ``line_no, movie_id, title, detail_line, detail_title, distance``.
    Both sides leave out titles that the other side has exactly. Ties go to the
    smallest details line. Titles that differ only in case or white space are
    compared once.
    """
    checkpoint_root(titles.sparkSession)
    left = titles.where(F.col("title").isNotNull()).join(details.select("title"), "title", "left_anti").withColumn("text", comparable(F.col("title"))).checkpoint()
    right = details.where(F.col("title").isNotNull()).join(titles.select("title"), "title", "left_anti").select(F.col("line_no").alias("detail_line"), F.col("title").alias("detail_title"))
    wanted = left.select("text").distinct()
    known = right.groupBy(comparable(F.col("detail_title")).alias("text")).agg(F.min("detail_line").alias("detail_line")).checkpoint()
    n_wanted, n_known = (max(1, math.ceil(df.count() / block_titles)) for df in (wanted, known))

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("text"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    a = wanted.withColumn("wanted_block", block(n_wanted)).withColumn("known_block", every(n_known))
    b = known.withColumn("known_block", block(n_known)).withColumn("wanted_block", every(n_wanted))
    keys = ["wanted_block", "known_block"]
    near = a.groupBy(*keys).cogroup(b.groupBy(*keys)).applyInPandas(_closest, "text STRING, distance BIGINT, detail_line BIGINT")
    best = near.groupBy("text").agg(F.min(F.struct("distance", "detail_line")).alias("best"))
    return (
        left.join(best, "text")
        .select("line_no", "movie_id", "title", F.col("best.detail_line").alias("detail_line"), F.col("best.distance").cast("int").alias("distance"))
        .join(right, "detail_line")
        .select("line_no", "movie_id", "title", "detail_line", "detail_title", "distance")
    )
