"""Rating analytics: counts by calendar key, customer activity, per-movie and per-genre statistics.

Genre statistics are computed from per-movie partial sums (count, sum and sum
of squares of ratings) joined to the catalog's genre labels. Rating rows are
never exploded per genre, and a movie holding a tenth of all ratings costs one
pre-aggregated row per label instead of a skewed shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.binning import linear_edges, log_edges, right_closed_bin
from ..functions.labels import split_labels

CALENDAR_KEYS = ("year", "month", "weekday", "is_weekday")


def rating_counts_by(ratings: DataFrame, keys: tuple[str, ...] = CALENDAR_KEYS) -> DataFrame:
    """``key_name, key_value, rating, count`` for each calendar key, in one scan.

    Key values are text (``true``/``false`` for the flag); null keys form
    their own group.
    """
    stack = "stack({n}, {parts}) AS (key_name, key_value)".format(
        n=len(keys), parts=", ".join(f"'{k}', CAST(`{k}` AS STRING)" for k in keys)
    )
    return (
        ratings.selectExpr(stack, "rating")
        .groupBy("key_name", "key_value", "rating")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def rating_pivot(counts: DataFrame) -> DataFrame:
    """One row per (key_name, key_value) with r1..r5 counts, null where a rating is absent.

    Weekday flag values are relabelled ``Weekday`` and ``Weekend``.
    """
    label = (
        F.when(F.col("key_name") != "is_weekday", F.col("key_value"))
        .when(F.col("key_value") == "true", "Weekday")
        .when(F.col("key_value") == "false", "Weekend")
    )
    return (
        counts.withColumn("key_value", label)
        .groupBy("key_name", "key_value")
        .agg(*[F.sum(F.when(F.col("rating") == r, F.col("count"))).alias(f"r{r}") for r in range(1, 6)])
    )


def user_activity(ratings: DataFrame) -> DataFrame:
    """``customer_id, ratings_count``: rows per customer, repeats included."""
    return ratings.groupBy("customer_id").agg(F.count(F.lit(1)).alias("ratings_count"))


def activity_summary(activity: DataFrame) -> DataFrame:
    """One row: users, min, max, mean, median and mode (lowest on ties) of ratings per customer.

    The exact median and mode keep one counter per distinct activity value,
    which is bounded by the largest activity, not by the number of users.
    """
    c = F.col("ratings_count")
    return activity.agg(
        F.count(F.lit(1)).alias("n_users"),
        F.min(c).alias("min_count"),
        F.max(c).alias("max_count"),
        F.avg(c).alias("mean_count"),
        F.median(c).cast("double").alias("median_count"),
        F.mode(c, deterministic=True).alias("mode_count"),
    )


def activity_histogram(activity: DataFrame, bins: int = 10, log_ratio: float = 100.0) -> DataFrame:
    """Histogram of ratings per customer: ``bin, label, users, pct``.

    Edges are log-spaced when max/min exceeds ``log_ratio``, else linear;
    bins are right-closed and bin 0 also holds the minimum. Every bin appears.
    If every customer has the same count there is one bin.
    """
    spark = activity.sparkSession
    row = activity.agg(
        F.min("ratings_count").alias("m"), F.max("ratings_count").alias("M"), F.count(F.lit(1)).alias("n")
    ).first()
    schema = "bin INT, label STRING, users BIGINT, pct DOUBLE"
    if row is None or row["n"] == 0:
        return spark.createDataFrame([], schema)
    m, M, n = float(row["m"]), float(row["M"]), int(row["n"])
    if m == M:
        return spark.createDataFrame([(0, f"{int(m)}-{int(M)}", n, 100.0)], schema)
    edges = log_edges(m, M, bins) if M / m > log_ratio else linear_edges(m, M, bins)
    labels = [f"{int(edges[k])}-{int(edges[k + 1])}" for k in range(bins)]
    counts = activity.select(right_closed_bin(F.col("ratings_count").cast("double"), edges).alias("bin")).groupBy(
        "bin"
    ).agg(F.count(F.lit(1)).alias("users"))
    frame = spark.createDataFrame([(k, labels[k]) for k in range(bins)], "bin INT, label STRING")
    return (
        frame.join(counts, "bin", "left")
        .select(
            "bin",
            "label",
            F.coalesce(F.col("users"), F.lit(0)).cast("bigint").alias("users"),
        )
        .withColumn("pct", F.lit(100.0) * F.col("users") / F.lit(float(n)))
    )


def item_stats(ratings: DataFrame) -> DataFrame:
    """``movie_id, n_ratings, avg_rating`` per movie."""
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )


def movie_rating_sums(combined: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per movie (and ``by`` columns): rows, sum and sum of squares of ratings, as exact integers."""
    r = F.col("rating").cast("bigint")
    return combined.groupBy("movie_id", "genres", *by).agg(
        F.count(F.lit(1)).alias("n"), F.sum(r).alias("s"), F.sum(r * r).alias("ss")
    )


def _finish_stats(sums: DataFrame, keys: list[str]) -> DataFrame:
    n = F.col("n").cast("double")
    var = (F.col("ss").cast("double") - F.col("s").cast("double") * F.col("s").cast("double") / n) / n
    return sums.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("ss").alias("ss")).select(
        *keys,
        F.col("n").alias("count"),
        (F.col("s") / F.col("n")).alias("avg_rating"),
        F.sqrt(F.greatest(var, F.lit(0.0))).alias("std_rating"),
    )


def genre_rating_stats(combined: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``genre, count, avg_rating, std_rating`` (population deviation) per genre label.

    Each rating counts once per occurrence of a label in its movie's genres;
    labels are case-sensitive and untrimmed, empty labels form genre ''.
    Ratings of movies without genres count nowhere. ``by`` adds grouping
    columns of the combined table (for example ``release_year_bins``).
    """
    sums = movie_rating_sums(combined.where(F.col("genres").isNotNull()), by)
    per_label = sums.select("n", "s", "ss", *by, F.explode(split_labels(F.col("genres"))).alias("genre"))
    return _finish_stats(per_label, ["genre", *by])


def rank_genres(stats: DataFrame, combined: DataFrame, min_count: int = 1000) -> DataFrame:
    """Genres with more than ``min_count`` ratings ranked by mean, beside the global mean.

    The global mean is one aggregate value, computed first and attached as a literal.
    """
    g = combined.agg(F.avg("rating").alias("g")).first()["g"]
    w = Window.orderBy(F.desc("avg_rating"), F.asc("genre"))
    kept = stats.where(F.col("count") > F.lit(min_count))
    return kept.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "genre",
        "count",
        "avg_rating",
        F.lit(g).cast("double").alias("global_mean"),
    )


def duplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Customer-movie pairs with more than one row: count, distinct values, min and max.

    Nearly every pair is rated once, so adding up before the shuffle would only
    fill memory: rows are dealt out and sorted by pair, then added up in order.
    """
    pair = ["customer_id", "movie_id"]
    return (
        ratings.select(*pair, "rating")
        .repartition(*pair)
        .sortWithinPartitions(*pair)
        .groupBy(*pair)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.size(F.collect_set("rating")).cast("bigint").alias("n_distinct_ratings"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
        .where(F.col("n_rows") > 1)
    )


def approx_quantiles(activity: DataFrame, col: str = "ratings_count", probs: tuple[float, ...] = (0.25, 0.5, 0.75, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """``p, value``: Greenwald-Khanna quantiles with rank error at most 1/accuracy.

    Each value is an observed one. The summaries are merged per task, so no
    sort of all customers happens.
    """
    arr = activity.agg(F.percentile_approx(col, list(probs), accuracy).alias("q"))
    ps = F.array(*[F.lit(float(p)) for p in probs])
    return arr.select(F.posexplode("q").alias("i", "value")).select(
        F.get(ps, F.col("i")).alias("p"), F.col("value").cast("bigint").alias("value")
    )


def customer_retention(ratings: DataFrame) -> DataFrame:
    """``cohort_year, cohort_month, months_since, cohort_size, active, share``.

    A cohort is all customers whose earliest rating falls in one month;
    ``active`` counts those who rated again so many months later. Ratings
    without a date are passed over. The one shuffle of ratings carries each
    customer's distinct months, combined before it.
    """
    month = F.col("year") * 12 + F.col("month") - 1
    months = ratings.where(month.isNotNull()).groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    since = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("m")).withColumn("months_since", F.col("m") - F.col("cohort"))
    active = since.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("active"))
    size = F.first("active").over(Window.partitionBy("cohort").orderBy("months_since"))
    return active.withColumn("cohort_size", size).select(
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"),
        (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
        F.col("months_since").cast("int").alias("months_since"),
        "cohort_size",
        "active",
        (F.col("active") / F.col("cohort_size")).alias("share"),
    )
