"""What customers and movies did over time, from dated ratings.

All take ``movie_id, customer_id, rating, rated_on``. Ratings are first reduced
to one row per customer or movie and day (or month), so the windows that follow
hold days, never ratings: a very popular movie or busy customer stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import explode_labels

MICROS_PER_DAY = 86_400_000_000
#: Base-2 logarithm of a sketch's registers: a standard error of 0.6%.
SKETCH_SIZE = 15


def utc_day(requests: DataFrame, col: str) -> Column:
    """The UTC calendar day of a timestamp column, whatever the session's time zone."""
    if dict(requests.dtypes)[col] == "timestamp_ntz":
        return F.to_date(col)
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int"))


def history_at_request(requests: DataFrame, ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """What each request's customer had rated by the day of the request.

    ``requests`` holds ``query_id, customer_id, asked_at``. Returns one row per
    request: ``n_movies`` and the latest rating (``movie_id, title, rating,
    rated_on``; of one day, the smallest movie id). Requests are merged into
    the customer's days and answered by running totals, so neither long
    histories nor customers who ask often multiply any rows.
    """
    asked = requests.select("query_id", "customer_id", utc_day(requests, "asked_at").alias("day"))
    mine = ratings.join(asked.select("customer_id").distinct(), "customer_id", "left_semi")
    new = mine.groupBy("customer_id", "movie_id").agg(F.min("rated_on").alias("day")).groupBy("customer_id", "day").agg(F.count(F.lit(1)).alias("new"))
    first = mine.groupBy("customer_id", F.col("rated_on").alias("day")).agg(F.min(F.struct("movie_id", (-F.col("rating")).alias("negated"))).alias("top"))
    latest = F.struct("top.movie_id", (-F.col("top.negated")).alias("rating"), F.col("day").alias("rated_on"))
    days = first.join(new, ["customer_id", "day"], "left").select("customer_id", "day", "new", latest.alias("latest"))
    so_far = Window.partitionBy("customer_id").orderBy("day")  # includes the whole day
    known = (
        days.unionByName(asked.select("customer_id", "day").distinct().withColumn("asks", F.lit(True)), allowMissingColumns=True)
        .select("customer_id", "day", "asks", F.sum("new").over(so_far).alias("n_movies"), F.last("latest", ignorenulls=True).over(so_far).alias("latest"))
        .where("asks")
    )
    answered = asked.join(known, ["customer_id", "day"], "left").select("query_id", "customer_id", F.coalesce("n_movies", F.lit(0)).alias("n_movies"), "latest.*")
    return answered.join(catalog.select("movie_id", "title"), "movie_id", "left").select(
        "query_id", "customer_id", "n_movies", "movie_id", "title", "rating", "rated_on"
    )


def rating_sessions(ratings: DataFrame, longest_gap: int = 30) -> DataFrame:
    """Each customer's spells of activity: runs of rated days at most ``longest_gap`` days apart."""
    days = ratings.groupBy("customer_id", "rated_on").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    in_order = Window.partitionBy("customer_id").orderBy("rated_on")
    starts = F.coalesce(F.date_diff("rated_on", F.lag("rated_on").over(in_order)) > longest_gap, F.lit(True))
    return (
        days.withColumn("starts", starts.cast("int"))
        .withColumn("session", F.sum("starts").over(in_order))
        .groupBy("customer_id", "session")
        .agg(
            F.min("rated_on").alias("started_on"),
            F.max("rated_on").alias("ended_on"),
            F.count(F.lit(1)).alias("active_days"),
            F.sum("n").alias("n_ratings"),
            (F.sum("total") / F.sum("n")).alias("avg_rating"),
        )
        .drop("session")
    )


def reception_shifts(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """The month that best splits each movie's ratings into two levels.

    ``explained`` is the share of the ratings' variance that the split
    explains. Movies rated in a single month have no row.
    """
    r = F.col("rating").cast("bigint")
    months = ratings.groupBy("movie_id", F.trunc("rated_on", "month").alias("shift_month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(r).alias("s"), F.sum(r * r).alias("ss")
    )
    before = Window.partitionBy("movie_id").orderBy("shift_month").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("movie_id")
    split = months.select(
        "movie_id",
        "shift_month",
        F.sum("n").over(before).alias("n_before"),
        F.sum("s").over(before).alias("s_before"),
        *[F.sum(c).over(whole).alias(f"{c}_all") for c in ("n", "s", "ss")],
    ).where("n_before IS NOT NULL")
    n_after, s_after = F.col("n_all") - F.col("n_before"), F.col("s_all") - F.col("s_before")
    mean_before, mean_after = F.col("s_before") / F.col("n_before"), s_after / n_after
    # n times the squared deviations is a whole number, so equal ratings give exactly zero.
    spread = F.col("n_all") * F.col("ss_all") - F.col("s_all") * F.col("s_all")
    explained = F.when(spread == 0, 0.0).otherwise(F.col("n_before") * n_after * F.pow(mean_before - mean_after, F.lit(2)) / spread)
    measured = split.select(
        "movie_id", "shift_month", "n_before", n_after.alias("n_after"), mean_before.alias("mean_before"), mean_after.alias("mean_after"), explained.alias("explained")
    )
    best = Window.partitionBy("movie_id").orderBy(F.round("explained", 12).desc(), "shift_month")
    found = measured.withColumn("place", F.row_number().over(best)).where("place = 1").drop("place")
    return found.join(catalog.select("movie_id", "title"), "movie_id").select("movie_id", "title", *found.columns[1:])


def next_movies(ratings: DataFrame) -> DataFrame:
    """``src_id, movie_id, followers, share``: how often a movie is rated on the next day after another.

    Only a customer's first rating of a movie counts, and the next day is the
    customer's next with a first rating, however long the gap. A customer adds
    one row per pair of movies on two successive days, summed before the shuffle.
    """
    first = ratings.groupBy("customer_id", "movie_id").agg(F.min("rated_on").alias("day"))
    days = first.select("customer_id", "day").distinct()
    following = days.withColumn("next_day", F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))).where("next_day IS NOT NULL")
    left = first.join(following, ["customer_id", "day"]).select("customer_id", F.col("next_day").alias("day"), F.col("movie_id").alias("src_id"))
    pairs = left.join(first, ["customer_id", "day"]).groupBy("src_id", "movie_id").agg(F.count(F.lit(1)).alias("followers"))
    going_on = left.groupBy("src_id").agg(F.count(F.lit(1)).alias("customers"))
    return pairs.join(going_on, "src_id").select("src_id", "movie_id", "followers", (F.col("followers") / F.col("customers")).alias("share"))


def monthly_customer_sketches(ratings: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One distinct-count sketch of the active customers per month; new months need no other month's ratings."""
    return ratings.groupBy(F.trunc("rated_on", "month").alias("month")).agg(F.hll_sketch_agg("customer_id", F.lit(size)).alias("customers"))


def active_customers_by_period(sketches: DataFrame) -> DataFrame:
    """``from_month, to_month, active`` for every period between two months with a sketch.

    Each period adds one month's sketch to the period before it; nothing but
    the sketches is read. ``active`` is approximate.
    """
    earlier = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per month
    months = sketches.withColumn("months", F.collect_list("month").over(earlier))
    periods = months.select(F.explode("months").alias("from_month"), F.col("month").alias("to_month"), "customers")
    so_far = Window.partitionBy("from_month").orderBy("to_month")
    return periods.select("from_month", "to_month", F.hll_sketch_estimate(F.hll_union_agg("customers").over(so_far)).alias("active"))


def point_in_time_features(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every rating with what was known before its day, for training without a look ahead.

    Adds count and mean of the customer's and of the movie's earlier ratings,
    and ``taste_mean``: the mean of the customer's earlier ratings, each
    weighted by the genre labels its movie shares with this one.

    Ratings first get what belongs to their movie. Then they are dealt to
    customers, once: all that concerns a customer is summed where their ratings are.
    """

    def known(n: str, s: str, name: str) -> list[Column]:
        return [F.coalesce(n, F.lit(0)).alias(f"{name}_ratings"), (F.col(s) / F.when(F.col(n) > 0, F.col(n))).alias(f"{name}_mean")]

    labels = explode_labels(catalog.select("movie_id", "genres"), "genres", "label").groupBy("movie_id").agg(F.collect_set("label").alias("labels"))
    days = ratings.groupBy("movie_id", "rated_on").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    before = Window.partitionBy("movie_id").orderBy("rated_on").rowsBetween(Window.unboundedPreceding, -1)
    movies = days.select("movie_id", "rated_on", F.sum("n").over(before).alias("n"), F.sum("s").over(before).alias("s")).join(labels, "movie_id", "left")
    dealt = ratings.join(movies.select("movie_id", "rated_on", "labels", *known("n", "s", "movie")), ["movie_id", "rated_on"]).repartition("customer_id")

    # Repeated ratings of a movie on one day share a row until the end.
    key, of_movie = ["customer_id", "movie_id", "rated_on"], ["movie_ratings", "movie_mean"]
    rated = dealt.groupBy(*key).agg(F.collect_list("rating").alias("ratings"), F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"), *[F.first(c).alias(c) for c in ("labels", *of_movie)])

    def earlier(col: str, *keys: str) -> Column:
        return F.sum(col).over(Window.partitionBy(*keys).orderBy(F.unix_date("rated_on")).rangeBetween(Window.unboundedPreceding, -1))

    rated = rated.withColumns({"customer_n": earlier("n", "customer_id"), "customer_s": earlier("s", "customer_id")})
    kept = ["ratings", "customer_n", "customer_s", *of_movie]
    labelled = rated.select(*key, "n", "s", *kept, F.explode_outer("labels").alias("label"))
    tastes = labelled.select(*key, *kept, *[F.when(F.col("label").isNotNull(), earlier(c, "customer_id", "label")).alias(f"taste_{c}") for c in ("n", "s")])
    whole = tastes.groupBy(*key).agg(*[F.first(c).alias(c) for c in kept], F.sum("taste_n").alias("taste_n"), F.sum("taste_s").alias("taste_s"))
    return whole.select(
        "movie_id", "customer_id", F.explode("ratings").alias("rating"), "rated_on", *known("customer_n", "customer_s", "customer"), *of_movie, known("taste_n", "taste_s", "taste")[1]
    )
