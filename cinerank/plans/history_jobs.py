"""Jobs over dated ratings: what customers did when, which movies go together, and word search.

Each takes a SparkSession and the folder of input tables; ``*_SQL`` constants
restate results in SQL over the raw tables where SQL can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import customer_sets, text_search
from ..operators import features as fe
from ..operators import rating_history as rh
from ..session import checkpoint_root, work_path
from ..sources.sinks import materialize
from . import inputs
from .sql_parts import CATALOG_CTES, DATED_CTES, PREPARED_CTES, with_ctes


def history_at_request(spark: SparkSession, folder: str) -> DataFrame:
    """What the customer of each request had rated by then, and the latest rating."""
    return rh.history_at_request(inputs.user_queries(spark, folder), inputs.dated_ratings(spark, folder), inputs.catalog(spark, folder))


HISTORY_AT_REQUEST_SQL = with_ctes(
    DATED_CTES
    + """,
seen AS (
  SELECT q.query_id, q.customer_id, d.movie_id, d.rating, d.rated_on,
         row_number() OVER (PARTITION BY q.query_id ORDER BY d.rated_on DESC NULLS LAST, d.movie_id, d.rating DESC) AS place
  FROM user_queries q LEFT JOIN dated d ON d.customer_id = q.customer_id AND d.rated_on <= (q.asked_at AT TIME ZONE 'UTC')::DATE
),
counts AS (SELECT query_id, count(DISTINCT movie_id) AS n_movies FROM seen GROUP BY query_id)""",
    """SELECT query_id, customer_id, n_movies, s.movie_id, title, rating, rated_on
       FROM seen s JOIN counts USING (query_id) LEFT JOIN catalog c ON c.movie_id = s.movie_id WHERE place = 1""",
)


def rating_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's spells of activity, broken by gaps of more than 30 days."""
    return rh.rating_sessions(inputs.dated_ratings(spark, folder), longest_gap=30)


RATING_SESSIONS_SQL = with_ctes(
    DATED_CTES
    + """,
marked AS (
  SELECT *, coalesce(rated_on - lag(rated_on) OVER o > 30, true) AS starts FROM dated WINDOW o AS (PARTITION BY customer_id ORDER BY rated_on)
),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY customer_id ORDER BY rated_on) AS session FROM marked)""",
    """SELECT customer_id, min(rated_on) AS started_on, max(rated_on) AS ended_on, count(DISTINCT rated_on) AS active_days,
              count(*) AS n_ratings, avg(rating) AS avg_rating
       FROM numbered GROUP BY customer_id, session""",
)


def reception_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """The month in which each movie's mean rating changed most."""
    return rh.reception_shifts(inputs.dated_ratings(spark, folder), inputs.catalog(spark, folder))


RECEPTION_SHIFTS_SQL = with_ctes(
    DATED_CTES
    + """,
months AS (SELECT DISTINCT movie_id, date_trunc('month', rated_on)::DATE AS shift_month FROM dated),
splits AS (
  SELECT m.movie_id, m.shift_month, count(*) AS n,
         count(*) FILTER (rated_on < shift_month) AS n_before, count(*) FILTER (rated_on >= shift_month) AS n_after,
         avg(rating) FILTER (rated_on < shift_month) AS mean_before, avg(rating) FILTER (rated_on >= shift_month) AS mean_after,
         var_pop(rating) AS spread
  FROM months m JOIN dated d USING (movie_id) GROUP BY ALL
),
measured AS (
  SELECT *, CASE WHEN spread = 0 THEN 0 ELSE n_before * n_after * (mean_before - mean_after) ** 2 / (n * n * spread) END AS explained
  FROM splits WHERE n_before > 0
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY round(explained, 12) DESC, shift_month) AS place FROM measured)""",
    """SELECT movie_id, title, shift_month, n_before, n_after, mean_before, mean_after, explained
       FROM ranked JOIN catalog USING (movie_id) WHERE place = 1""",
)


def next_movies(spark: SparkSession, folder: str, top_n: int = 10, refresh: bool = False) -> DataFrame:
    """The movies most often rated next after each movie, from the written transition table."""
    steps = materialize(spark, work_path(spark, folder, "movie_transitions"), lambda: rh.next_movies(inputs.dated_ratings(spark, folder)), refresh)
    best = Window.partitionBy("src_id").orderBy(F.desc("followers"), "movie_id")
    ranked = steps.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_n)
    titles = inputs.catalog(spark, folder).select("movie_id", "title")
    return ranked.join(titles, "movie_id").select("src_id", "rank", "movie_id", "title", "followers", "share")


NEXT_MOVIES_SQL = with_ctes(
    DATED_CTES
    + """,
firsts AS (SELECT customer_id, movie_id, min(rated_on) AS day FROM dated GROUP BY ALL),
days AS (SELECT customer_id, day, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS next_day FROM (SELECT DISTINCT customer_id, day FROM firsts)),
going_on AS (SELECT customer_id, movie_id AS src_id, next_day FROM firsts JOIN days USING (customer_id, day) WHERE next_day IS NOT NULL),
steps AS (
  SELECT src_id, movie_id, count(*) AS followers FROM going_on g JOIN firsts f ON f.customer_id = g.customer_id AND f.day = g.next_day GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY src_id ORDER BY followers DESC, movie_id)::INTEGER AS rank,
         followers / (SELECT count(*) FROM going_on g WHERE g.src_id = steps.src_id) AS share
  FROM steps
)""",
    "SELECT src_id, rank, movie_id, title, followers, share FROM ranked JOIN catalog USING (movie_id) WHERE rank <= 10",
)


def active_customers_by_period(spark: SparkSession, folder: str, refresh: bool = False) -> DataFrame:
    """Approximate number of different customers active in every period of months, from stored monthly sketches."""
    sketches = materialize(
        spark, work_path(spark, folder, "monthly_customers"), lambda: rh.monthly_customer_sketches(inputs.dated_ratings(spark, folder)), refresh
    )
    return rh.active_customers_by_period(sketches)


#: Exact counts; the job's may differ by 5%, or by 1.
EXACT_ACTIVE_CUSTOMERS_SQL = with_ctes(
    DATED_CTES
    + """,
active AS (SELECT DISTINCT date_trunc('month', rated_on)::DATE AS month, customer_id FROM dated),
months AS (SELECT DISTINCT month FROM active)""",
    """SELECT f.month AS from_month, t.month AS to_month, count(DISTINCT customer_id) AS active
       FROM months f JOIN months t ON f.month <= t.month JOIN active a ON a.month BETWEEN f.month AND t.month GROUP BY ALL""",
)


def point_in_time_features(spark: SparkSession, folder: str, refresh: bool = False) -> DataFrame:
    """The written training table: every rating with what was known before its day."""
    return materialize(
        spark,
        work_path(spark, folder, "point_in_time_features"),
        lambda: rh.point_in_time_features(inputs.dated_ratings(spark, folder), inputs.catalog(spark, folder)),
        refresh,
    )


POINT_IN_TIME_FEATURES_SQL = with_ctes(
    DATED_CTES
    + """,
rows AS (SELECT row_number() OVER () AS id, * FROM dated),
labels AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS label FROM catalog WHERE genres IS NOT NULL),
customers AS (
  SELECT r.id, count(e.rating) AS customer_ratings, avg(e.rating) AS customer_mean
  FROM rows r LEFT JOIN dated e ON e.customer_id = r.customer_id AND e.rated_on < r.rated_on GROUP BY r.id
),
movie_days AS (SELECT movie_id, rated_on, count(*) AS n, sum(rating) AS s FROM dated GROUP BY ALL),
movies AS (
  SELECT d.movie_id, d.rated_on, coalesce(sum(e.n), 0)::BIGINT AS movie_ratings, sum(e.s) / sum(e.n) AS movie_mean
  FROM movie_days d LEFT JOIN movie_days e ON e.movie_id = d.movie_id AND e.rated_on < d.rated_on GROUP BY ALL
),
tastes AS (
  SELECT r.id, avg(e.rating) AS taste_mean
  FROM rows r JOIN dated e ON e.customer_id = r.customer_id AND e.rated_on < r.rated_on
  JOIN labels a ON a.movie_id = r.movie_id JOIN labels b ON b.movie_id = e.movie_id AND b.label = a.label GROUP BY r.id
)""",
    """SELECT movie_id, customer_id, rating, rated_on, customer_ratings, customer_mean, movie_ratings, movie_mean, taste_mean
       FROM rows JOIN customers USING (id) JOIN movies USING (movie_id, rated_on) LEFT JOIN tastes USING (id)""",
)


def movie_search(spark: SparkSession, folder: str, refresh: bool = False) -> DataFrame:
    """The ten catalog movies whose title and overview best match each request, from the saved index."""
    index = materialize(spark, work_path(spark, folder, "search_index"), lambda: text_search.build_index(inputs.catalog(spark, folder)), refresh)
    return text_search.search(index, inputs.title_queries(spark, folder))


_FIELD_SCORES = r"""
{f}_words AS (SELECT movie_id, unnest(regexp_extract_all(lower({f}), '[\p{{L}}\p{{Nd}}_]+')) AS word FROM catalog WHERE movie_id IS NOT NULL),
{f}_lengths AS (SELECT movie_id, count(*) AS len FROM {f}_words GROUP BY movie_id),
{f}_counts AS (SELECT movie_id, word, count(*) AS tf, count(*) OVER (PARTITION BY word) AS df FROM {f}_words GROUP BY movie_id, word),
{f}_scores AS (
  SELECT movie_id, word, ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * len / ((SELECT sum(len) FROM {f}_lengths) / n))) AS w
  FROM {f}_counts JOIN {f}_lengths USING (movie_id), (SELECT count(movie_id) AS n FROM catalog)
)"""

MOVIE_SEARCH_SQL = with_ctes(
    CATALOG_CTES
    + ","
    + ",".join(_FIELD_SCORES.format(f=f) for f in ("title", "overview"))
    + r""",
asked AS (SELECT DISTINCT query_id, unnest(regexp_extract_all(lower(title), '[\p{L}\p{Nd}_]+')) AS word FROM title_queries),
scored AS (
  SELECT query_id, movie_id, sum(w) AS score
  FROM asked JOIN (SELECT * FROM title_scores UNION ALL SELECT * FROM overview_scores) USING (word) GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, movie_id)::INTEGER AS rank FROM scored WHERE score > 0)""",
    "SELECT query_id, rank, movie_id, title, score FROM ranked JOIN catalog USING (movie_id) WHERE rank <= 10",
)


def _history(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    return fe.user_history(inputs.combined(spark, folder))


def near_identical_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of customers who rated at least five movies each and almost the same ones."""
    return customer_sets.near_identical_customers(_history(spark, folder))


NEAR_IDENTICAL_CUSTOMERS_SQL = with_ctes(
    PREPARED_CTES
    + """,
history AS (SELECT DISTINCT customer_id, movie_id FROM combined),
sizes AS (SELECT customer_id, count(*) AS n FROM history GROUP BY customer_id HAVING count(*) >= 5),
pairs AS (
  SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, count(*) AS common
  FROM history a JOIN history b ON a.movie_id = b.movie_id AND a.customer_id < b.customer_id GROUP BY ALL
)""",
    """SELECT customer_a, customer_b, common, common / (a.n + b.n - common) AS jaccard
       FROM pairs JOIN sizes a ON a.customer_id = customer_a JOIN sizes b ON b.customer_id = customer_b
       WHERE 100 * common >= 80 * (a.n + b.n - common)""",
)


def frequent_movie_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Every set of three or more movies that at least 1% of all customers rated."""
    return customer_sets.frequent_movie_sets(_history(spark, folder))
