"""Approximate nearest items: cluster, probe a few clusters, score only those.

Item vectors are scaled by the square roots of the block weights, so that a
plain dot product of two scaled vectors is the weighted similarity. MLlib's
k-means groups the scaled vectors into about √N clusters. Each item is
stored in its nearest cluster and searches its ``n_probe`` nearest clusters;
only pairs that meet in a probed cluster are scored, with the same blocked
kernel as the exact search. Listed scores are exact; only neighbours outside
the probed clusters can be missed.

Crowded clusters are cut into parts of about ``block_rows``, the items stored
there and those searching there alike, and each pair of parts is one group. So
no task gets a whole crowded cluster. A source that finds fewer than
``top_n`` candidates is searched again exactly, so every source gets a full
list.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .content import ContentModel
from .similarity import grouped_top_k, top_k_neighbours

#: Items of a crowded cluster that are searched in one task.
PART_ROWS = 8192

_RANKED_SCHEMA = "movie_id BIGINT, vec ARRAY<DOUBLE>, near ARRAY<INT>"


def _nearest_clusters(centers: np.ndarray, probes: int):
    """Per item, the ``probes`` nearest cluster ids by Euclidean distance, nearest first."""

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                yield pd.DataFrame({"movie_id": [], "vec": [], "near": []})
                continue
            x = np.stack(pdf["x"].to_numpy())
            d = (x * x).sum(1)[:, None] - 2 * x @ centers.T + (centers * centers).sum(1)[None, :]
            order = np.argsort(d, axis=1, kind="stable")[:, :probes]
            yield pd.DataFrame({"movie_id": pdf["movie_id"], "vec": pdf["vec"], "near": list(order.astype(np.int32))})

    return run


def approx_similar_items(
    model: ContentModel,
    top_n: int = 10,
    weights: dict[str, float] | None = None,
    n_clusters: int | None = None,
    n_probe: int | None = None,
    seed: int = 42,
    block_rows: int = PART_ROWS,
) -> DataFrame:
    """``src_id, rank, movie_id, score`` for every item, from probed clusters only."""
    scale = [math.sqrt(max(w, 0.0)) for w in model.position_weights(weights)]
    scale_arr = F.array(*[F.lit(x) for x in scale])
    vecs = model.unit_vectors().select(
        "movie_id", "vec", F.zip_with("vec", scale_arr, lambda a, b: a * b).alias("x")
    ).cache()
    n = vecs.count()
    k = n_clusters or max(1, round(math.sqrt(n)))
    probes = min(k, n_probe or max(5, math.ceil(math.sqrt(k))))
    km = KMeans(k=k, seed=seed, featuresCol="xv", predictionCol="home", maxIter=20).fit(
        vecs.select("movie_id", array_to_vector("x").alias("xv"))
    )
    centers = np.array([list(map(float, c)) for c in km.clusterCenters()])
    # Read three times below (cluster sizes, stored side, probing side): computed once.
    checkpoint_root(vecs.sparkSession)
    ranked = vecs.mapInPandas(_nearest_clusters(centers, probes), _RANKED_SCHEMA).checkpoint()
    home = F.col("near")[0].alias("cluster")
    parts = F.ceil(F.count(F.lit(1)) / F.lit(block_rows)).cast("int")
    stored = ranked.groupBy(home).agg(parts.alias("stored_parts"))
    searching = ranked.select(F.explode("near").alias("cluster")).groupBy("cluster").agg(parts.alias("searching_parts"))
    cuts = stored.join(searching, "cluster")

    def part_of(key: str, n_parts: str):
        return F.pmod(F.xxhash64(key), F.col(n_parts)).cast("int")

    def every_part(n_parts: str):
        return F.explode(F.sequence(F.lit(0), F.col(n_parts) - 1))

    dst = (
        ranked.select(F.col("movie_id").alias("dst_id"), "vec", home)
        .join(cuts, "cluster")
        .withColumn("stored_part", part_of("dst_id", "stored_parts"))
        .withColumn("searching_part", every_part("searching_parts"))
    )
    src = (
        ranked.select(
            F.col("movie_id").alias("src_id"),
            F.col("movie_id").alias("self_id"),
            F.zip_with("vec", F.array(*[F.lit(w) for w in model.position_weights(weights)]), lambda a, b: a * b).alias("vec"),
            F.explode("near").alias("cluster"),
        )
        .join(cuts, "cluster")
        .withColumn("searching_part", part_of("src_id", "searching_parts"))
        .withColumn("stored_part", every_part("stored_parts"))
    )
    found = grouped_top_k(src, dst, top_n, ["src_id"], ["cluster", "stored_part", "searching_part"], self_col="self_id").cache()
    want = min(top_n, n - 1)
    short = found.groupBy("src_id").count().where(F.col("count") >= want).select("src_id")
    missing = vecs.select(F.col("movie_id").alias("src_id"), "vec").join(short, "src_id", "left_anti")
    redo = top_k_neighbours(
        missing.withColumn("self_id", F.col("src_id")),
        vecs.select(F.col("movie_id").alias("dst_id"), "vec"),
        top_n,
        ["src_id"],
        self_col="self_id",
        weights=model.position_weights(weights),
    )
    kept = found.join(short, "src_id", "left_semi")
    return kept.unionByName(redo).select("src_id", "rank", F.col("dst_id").alias("movie_id"), "score")
