"""Customers compared by the sets of movies they rated, and movies that many customers rated together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def _keys(least_common: str) -> Column:
    """One key for every two of a customer's rarest movies; ``rarest`` lists all of them, rarest first.

    Of movies that two similar customers share, the two rarest stand before at
    least ``least_common`` - 2 others in both lists, so both are near the front.
    """
    front = F.slice("rarest", 1, F.least(F.size("rarest"), F.size("rarest") - F.col(least_common) + 2))
    # A single common movie can be enough for very small sets: there, a movie is also paired with itself.
    later = F.when(F.col(least_common) < 2, 1).otherwise(2)
    return F.flatten(F.transform(front, lambda a, i: F.transform(F.slice(front, i + later, F.size(front)), lambda b: F.xxhash64(a, b))))


def near_identical_customers(history: DataFrame, least_movies: int = 5, similar_percent: int = 80) -> DataFrame:
    """``customer_a, customer_b, common, jaccard`` of customers who rated almost the same movies.

    ``history`` holds distinct (customer_id, movie_id) pairs. Customers meet
    where two of their rarest movies agree, which no similar pair can avoid;
    each is then compared on both full sets. Popular movies, which most
    customers share, bring nobody together, so the work follows the ratings.
    """
    checkpoint_root(history.sparkSession)
    raters = history.groupBy("movie_id").agg(F.count(F.lit(1)).alias("raters"))
    sets = history.join(raters, "movie_id").groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("raters", "movie_id"))).alias("rated"))
    sets = sets.select("customer_id", F.col("rated.movie_id").alias("rarest")).where(F.size("rarest") >= least_movies).checkpoint()
    least_common = F.ceil(F.size("rarest") * similar_percent / 100).cast("int")
    keyed = sets.withColumn("least_common", least_common).select("customer_id", F.size("rarest").alias("n"), F.explode(_keys("least_common")).alias("key"))
    a, b = (keyed.select(F.col("customer_id").alias(f"customer_{c}"), F.col("n").alias(f"n_{c}"), "key") for c in "ab")
    near = 100 * F.least("n_a", "n_b") >= similar_percent * F.greatest("n_a", "n_b")
    pairs = a.join(b, "key").where((F.col("customer_a") < F.col("customer_b")) & near).select("customer_a", "customer_b").distinct()
    for c in "ab":
        pairs = pairs.join(sets.select(F.col("customer_id").alias(f"customer_{c}"), F.col("rarest").alias(f"movies_{c}")), f"customer_{c}")
    common = F.size(F.array_intersect("movies_a", "movies_b")).cast("bigint")
    either = F.size("movies_a") + F.size("movies_b") - F.col("common")
    return (
        pairs.select("customer_a", "customer_b", common.alias("common"), "movies_a", "movies_b")
        .where(100 * F.col("common") >= similar_percent * either)
        .select("customer_a", "customer_b", "common", (F.col("common") / either).alias("jaccard"))
    )


def frequent_movie_sets(history: DataFrame, least_percent: int = 1, least_customers: int = 2, least_movies: int = 3) -> DataFrame:
    """``movies, n_movies, customers, share`` of every set of movies that enough customers rated, by FP-growth.

    ``history`` holds distinct (customer_id, movie_id) pairs. Movies that are
    too rare by themselves are dropped first: they are in no such set.
    """
    customers = history.select("customer_id").distinct().count()
    enough = max(-(-least_percent * customers // 100), least_customers)
    frequent = history.groupBy("movie_id").agg(F.count(F.lit(1)).alias("raters")).where(F.col("raters") >= enough).select("movie_id")
    baskets = history.join(frequent, "movie_id").groupBy("customer_id").agg(F.collect_list("movie_id").alias("movies")).where(F.size("movies") >= least_movies)
    baskets = baskets.select("movies").checkpoint()
    # FP-growth takes a share of its own rows; half a customer less guards against rounding.
    found = FPGrowth(itemsCol="movies", minSupport=min((enough - 0.5) / max(baskets.count(), 1), 1.0)).fit(baskets).freqItemsets
    return found.where((F.size("items") >= least_movies) & (F.col("freq") >= enough)).select(
        F.array_sort("items").alias("movies"), F.size("items").alias("n_movies"), F.col("freq").alias("customers"), (F.col("freq") / F.lit(customers)).alias("share")
    )
