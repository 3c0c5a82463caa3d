"""Recommendation lists that trade a movie's score against its likeness to the movies listed before it.

A list grows by one movie at a time for all customers at once. Customers and
items are dealt to blocks; a task scores one block of each and returns every
customer's best movie of its block, and the best of those joins the list. Each
movie a customer has not seen is considered at every step, so lists are exact,
while a task holds two blocks and never all items.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .content import ContentModel, user_profiles

CUSTOMER_BLOCK, ITEM_BLOCK = 2048, 8192
#: Customers are dealt to this many blocks at least, so that short requests run in parallel too.
LEAST_CUSTOMER_BLOCKS = 8
_CHUNK = 128
_PICK = "customer_id BIGINT, dst_id BIGINT, score DOUBLE, closest DOUBLE, value DOUBLE, vec ARRAY<DOUBLE>"


def _best_of_block(weights: np.ndarray, variety: float):
    """The best movie of one item block for each customer of one customer block."""

    def run(customers: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        names = ["customer_id", "dst_id", "score", "closest", "value", "vec"]
        if customers.empty or items.empty:
            return pd.DataFrame([], columns=names)
        items = items.sort_values("dst_id")  # of equal values, argmax takes the first
        ids, vectors = items["dst_id"].to_numpy(), np.stack(items["vec"].to_numpy())
        rows = []
        for start in range(0, len(customers), _CHUNK):
            chunk = customers.iloc[start : start + _CHUNK]
            scores = (np.stack(chunk["vec"].to_numpy()) * weights) @ vectors.T
            for customer, score, seen, listed, listed_ids in zip(chunk["customer_id"], scores, chunk["seen"], chunk["listed"], chunk["listed_ids"]):
                if listed is None:
                    closest, value = None, np.round(score, 9)
                else:
                    closest = ((np.stack(listed) * weights) @ vectors.T).max(axis=0)
                    value = np.round((1 - variety) * score - variety * closest, 9)
                    value[np.isin(ids, listed_ids)] = -np.inf
                if seen is not None:
                    value[np.isin(ids, seen)] = -np.inf
                best = int(value.argmax())
                if np.isfinite(value[best]):
                    rows.append((customer, ids[best], score[best], None if closest is None else closest[best], value[best], vectors[best]))
        return pd.DataFrame(rows, columns=names)

    return run


def varied_recommendations(model: ContentModel, history: DataFrame, customers: DataFrame, top_n: int = 10, variety: float = 0.5) -> DataFrame:
    """``customer_id, rank, movie_id, title, score, closest``: unseen movies that suit a customer and differ from each other.

    The score is the mean similarity to the customer's history. The first
    movie has the highest score; each further one has the highest
    ``(1 - variety) * score - variety * closest``, where ``closest`` is its
    largest similarity to the movies listed before it. Both are compared after
    rounding to 9 decimals, ties by movie id. Customers without history get no
    rows, and a list is shorter only if no unseen movie is left.
    """
    checkpoint_root(history.sparkSession)
    mine = history.join(customers.select("customer_id").distinct(), "customer_id", "left_semi").select("customer_id", "movie_id").distinct()
    profiles = user_profiles(model, mine).checkpoint()
    blocks = max(LEAST_CUSTOMER_BLOCKS, math.ceil(profiles.count() / CUSTOMER_BLOCK))
    item_blocks = max(1, math.ceil(model.n_items / ITEM_BLOCK))

    def item_block(movie: str) -> Column:
        return F.pmod(F.xxhash64(movie), F.lit(item_blocks)).cast("int")

    seen = mine.groupBy("customer_id", item_block("movie_id").alias("db")).agg(F.collect_list("movie_id").alias("seen"))
    sources = (
        profiles.withColumn("sb", F.pmod(F.xxhash64("customer_id"), F.lit(blocks)).cast("int"))
        .withColumn("db", F.explode(F.sequence(F.lit(0), F.lit(item_blocks - 1))))
        .join(seen, ["customer_id", "db"], "left")
        .checkpoint()
    )
    items = (
        model.unit_vectors()
        .select(F.col("movie_id").alias("dst_id"), "vec", item_block("movie_id").alias("db"))
        .withColumn("sb", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        .checkpoint()
    )
    kernel = _best_of_block(np.asarray(model.position_weights()), variety)
    picks = []
    for rank in range(1, top_n + 1):
        if picks:
            listed = reduce(DataFrame.unionByName, picks).groupBy("customer_id").agg(F.collect_list("vec").alias("listed"), F.collect_list("dst_id").alias("listed_ids"))
            open_lists = sources.join(listed, "customer_id")
        else:
            open_lists = sources.withColumns({"listed": F.lit(None).cast("array<array<double>>"), "listed_ids": F.lit(None).cast("array<bigint>")})
        best = open_lists.groupBy("sb", "db").cogroup(items.groupBy("sb", "db")).applyInPandas(kernel, _PICK)
        chosen = best.groupBy("customer_id").agg(F.max_by(F.struct("dst_id", "score", "closest", "vec"), F.struct("value", -F.col("dst_id"))).alias("best"))
        picks.append(chosen.select("customer_id", F.lit(rank).alias("rank"), "best.*").checkpoint())
    titles = model.items.select(F.col("movie_id").alias("dst_id"), "title")
    lists = reduce(DataFrame.unionByName, picks).drop("vec")
    return lists.join(titles, "dst_id").select("customer_id", "rank", F.col("dst_id").alias("movie_id"), "title", "score", "closest")
