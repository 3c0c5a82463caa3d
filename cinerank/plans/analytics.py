"""Profiling and rating analytics jobs over the prepared tables.

Each public function takes a SparkSession and the folder of input tables.
``*_SQL`` constants restate each result in SQL over the raw tables, for
cross-checking in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import explode_labels
from ..operators import distributions as dist
from ..operators import profiling as prof
from ..operators import rating_stats as rs
from . import inputs
from .sql_parts import CATALOG_CTES, PREPARED_CTES, with_ctes

COMBINED_COLUMNS = (
    "movie_id",
    "customer_id",
    "rating",
    "month",
    "year",
    "weekday",
    "is_weekday",
    "title",
    "genres",
    "popularity",
    "vote_average",
    "vote_count",
    "overview",
    "release_year_bins",
)
PROFILE_COLUMNS = ("vote_average", "vote_count", "release_year", "budget", "popularity")
HISTOGRAM_COLUMNS = ("release_year", "vote_average", "vote_count", "popularity")
RATINGS_COLUMNS = ("movie_id", "customer_id", "rating", "month", "year", "weekday", "is_weekday")


# ---------------------------------------------------------------- combined table


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values in every column of the combined table."""
    return prof.null_counts(inputs.combined(spark, folder), list(COMBINED_COLUMNS))


NULL_COUNTS_SQL = with_ctes(
    PREPARED_CTES,
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM combined"
        for c in COMBINED_COLUMNS
    ),
)


def dataset_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and exact distinct customers and movies of the combined table."""
    return prof.dataset_counts(inputs.combined(spark, folder))


DATASET_COUNTS_SQL = with_ctes(
    PREPARED_CTES,
    "SELECT count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers, count(DISTINCT movie_id) AS n_movies FROM combined",
)


def approx_dataset_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact rows and sketched distinct customers and movies, for fast sizing."""
    return prof.approx_dataset_counts(inputs.combined(spark, folder))


def genre_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean and population deviation of ratings per genre label."""
    return rs.genre_rating_stats(inputs.combined(spark, folder))


_GENRE_ROWS = """genre_rows AS (
  SELECT rating, release_year_bins, unnest(string_split(genres, '|')) AS genre FROM combined WHERE genres IS NOT NULL
)"""

GENRE_RATING_STATS_SQL = with_ctes(
    PREPARED_CTES + "," + _GENRE_ROWS,
    "SELECT genre, count(*) AS count, avg(rating) AS avg_rating, stddev_pop(rating) AS std_rating FROM genre_rows GROUP BY genre",
)


def rank_genres(spark: SparkSession, folder: str, min_count: int = 1000) -> DataFrame:
    """Genres with more than ``min_count`` ratings, by mean rating, beside the global mean."""
    combined = inputs.combined(spark, folder)
    return rs.rank_genres(rs.genre_rating_stats(combined), combined, min_count)


RANK_GENRES_SQL = with_ctes(
    PREPARED_CTES + "," + _GENRE_ROWS,
    """SELECT row_number() OVER (ORDER BY avg_rating DESC, genre ASC)::INTEGER AS rank, genre, count, avg_rating,
              (SELECT avg(rating) FROM combined) AS global_mean
       FROM (SELECT genre, count(*) AS count, avg(rating) AS avg_rating FROM genre_rows GROUP BY genre)
       WHERE count > 1000""",
)


def genre_stats_by_release_bin(spark: SparkSession, folder: str) -> DataFrame:
    """Rating count, mean and population deviation per genre and release-year bin."""
    return rs.genre_rating_stats(inputs.combined(spark, folder), by=("release_year_bins",)).select(
        "genre", "release_year_bins", "count", "avg_rating", "std_rating"
    )


GENRE_STATS_BY_RELEASE_BIN_SQL = with_ctes(
    PREPARED_CTES + "," + _GENRE_ROWS,
    """SELECT genre, release_year_bins, count(*) AS count, avg(rating) AS avg_rating, stddev_pop(rating) AS std_rating
       FROM genre_rows GROUP BY genre, release_year_bins""",
)


# ---------------------------------------------------------------- ratings table


def describe_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Count, nulls, mean, sample deviation, min, quartiles and max per ratings column."""
    return prof.describe_columns(inputs.ratings(spark, folder), list(RATINGS_COLUMNS))


DESCRIBE_RATINGS_SQL = with_ctes(
    PREPARED_CTES
    + ",\nlong_values AS (\n"
    + "\n  UNION ALL\n".join(
        f"  SELECT '{c}' AS column_name, CAST({'CAST(' + c + ' AS INTEGER)' if c == 'is_weekday' else c} AS DOUBLE) AS value FROM ratings"
        for c in RATINGS_COLUMNS
    )
    + """
),
col_stats AS (
  SELECT column_name, count(value) AS count, count(*) FILTER (WHERE value IS NULL) AS null_count,
         avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min, max(value) AS max
  FROM long_values GROUP BY column_name
),
cum AS (
  SELECT f.column_name, f.value, sum(f.f) OVER (PARTITION BY f.column_name ORDER BY f.value) AS cum, s.count
  FROM (SELECT column_name, value, count(*) AS f FROM long_values WHERE value IS NOT NULL GROUP BY 1, 2) f
  JOIN col_stats s USING (column_name)
)""",
    """SELECT s.column_name, s.count, s.null_count, s.mean, s.std, s.min, q.q25, q.median, q.q75, s.max
       FROM col_stats s LEFT JOIN (
         SELECT column_name, min(value) FILTER (WHERE cum >= 0.25 * count) AS q25,
                min(value) FILTER (WHERE cum >= 0.5 * count) AS median,
                min(value) FILTER (WHERE cum >= 0.75 * count) AS q75
         FROM cum GROUP BY column_name) q USING (column_name)""",
)


def rating_counts_by(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings counted by value for each of year, month, weekday and weekday flag."""
    return rs.rating_counts_by(inputs.ratings(spark, folder))


_COUNTS_BY = "\n  UNION ALL\n".join(
    f"  SELECT '{k}' AS key_name, CAST({k} AS VARCHAR) AS key_value, rating, count(*) AS count FROM ratings GROUP BY {k}, rating"
    for k in rs.CALENDAR_KEYS
)

RATING_COUNTS_BY_SQL = with_ctes(PREPARED_CTES, _COUNTS_BY)


def rating_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar key value, the count of each rating 1 to 5 in its own column."""
    return rs.rating_pivot(rs.rating_counts_by(inputs.ratings(spark, folder)))


RATING_PIVOT_SQL = with_ctes(
    PREPARED_CTES + ",\ncounts AS (\n" + _COUNTS_BY + "\n)",
    """SELECT key_name,
              CASE WHEN key_name <> 'is_weekday' THEN key_value
                   WHEN key_value = 'true' THEN 'Weekday' WHEN key_value = 'false' THEN 'Weekend' END AS key_value,
              """
    + ", ".join(f"sum(count) FILTER (WHERE rating = {r}) AS r{r}" for r in range(1, 6))
    + """
       FROM counts GROUP BY 1, 2""",
)


def user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings per customer."""
    return rs.user_activity(inputs.ratings(spark, folder))


_ACTIVITY = "activity AS (SELECT customer_id, count(*) AS ratings_count FROM ratings GROUP BY customer_id)"

USER_ACTIVITY_SQL = with_ctes(PREPARED_CTES + ",\n" + _ACTIVITY, "SELECT * FROM activity")


def activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Users, min, max, mean, median and mode of ratings per customer."""
    return rs.activity_summary(rs.user_activity(inputs.ratings(spark, folder)))


ACTIVITY_SUMMARY_SQL = with_ctes(
    PREPARED_CTES + ",\n" + _ACTIVITY,
    """SELECT count(*) AS n_users, min(ratings_count) AS min_count, max(ratings_count) AS max_count,
              avg(ratings_count)::DOUBLE AS mean_count, median(ratings_count)::DOUBLE AS median_count,
              (SELECT ratings_count FROM activity GROUP BY ratings_count ORDER BY count(*) DESC, ratings_count ASC LIMIT 1)
                AS mode_count
       FROM activity""",
)


def activity_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-bin histogram of ratings per customer, log-spaced over a hundredfold span."""
    return rs.activity_histogram(rs.user_activity(inputs.ratings(spark, folder)))


ACTIVITY_HISTOGRAM_SQL = with_ctes(
    PREPARED_CTES
    + ",\n"
    + _ACTIVITY
    + """,
span AS (SELECT min(ratings_count)::DOUBLE AS m, max(ratings_count)::DOUBLE AS mx, count(*) AS n FROM activity),
edges AS (
  SELECT m, mx, n,
         list_transform(range(11), lambda k:
           CASE WHEN k = 0 THEN m WHEN k = 10 THEN mx
                WHEN mx / m > 100 THEN pow(10, log10(greatest(1, m)) + k * ((log10(mx) - log10(greatest(1, m))) / 10))
                ELSE m + k * ((mx - m) / 10) END) AS e
  FROM span
),
binned AS (
  SELECT len(list_filter(e[2:10], lambda x: a.ratings_count > x)) AS bin FROM activity a, edges
),
frame AS (SELECT unnest(range(CASE WHEN m = mx THEN 1 ELSE 10 END))::INTEGER AS bin, e, n, m, mx FROM edges)""",
    """SELECT f.bin,
              CASE WHEN f.m = f.mx THEN CAST(trunc(f.m)::BIGINT AS VARCHAR) || '-' || CAST(trunc(f.mx)::BIGINT AS VARCHAR)
                   ELSE CAST(trunc(f.e[f.bin + 1])::BIGINT AS VARCHAR) || '-' || CAST(trunc(f.e[f.bin + 2])::BIGINT AS VARCHAR) END AS label,
              coalesce(c.users, 0) AS users, 100.0::DOUBLE * coalesce(c.users, 0) / f.n AS pct
       FROM frame f LEFT JOIN (SELECT bin, count(*) AS users FROM binned GROUP BY bin) c ON c.bin = f.bin""",
)


def approx_activity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of ratings per customer within a small rank error, without a full sort."""
    return rs.approx_quantiles(rs.user_activity(inputs.ratings(spark, folder)))


def item_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Rating count and mean rating per movie."""
    return rs.item_stats(inputs.ratings(spark, folder))


ITEM_STATS_SQL = with_ctes(
    PREPARED_CTES, "SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM ratings GROUP BY movie_id"
)


def duplicate_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Customer-movie pairs rated more than once, with how often and which values."""
    return rs.duplicate_ratings(inputs.ratings(spark, folder))


DUPLICATE_RATINGS_SQL = with_ctes(
    PREPARED_CTES,
    """SELECT customer_id, movie_id, count(*) AS n_rows, count(DISTINCT rating) AS n_distinct_ratings,
              min(rating) AS min_rating, max(rating) AS max_rating
       FROM ratings GROUP BY customer_id, movie_id HAVING count(*) > 1""",
)


def movie_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie and rating year: count and mean rating, to see how reception drifts.

    Ratings with an invalid date form the year-null group of their movie.
    """
    return (
        inputs.ratings(spark, folder)
        .groupBy("movie_id", "year")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    )


MOVIE_RATING_TREND_SQL = with_ctes(
    PREPARED_CTES,
    "SELECT movie_id, year, count(*) AS n_ratings, avg(rating) AS avg_rating FROM ratings GROUP BY movie_id, year",
)


# ---------------------------------------------------------------- catalog


def zero_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Percent of zeros and of nulls in the cleaned movies' numeric columns."""
    return prof.zero_null_profile(inputs.stages(spark, folder).cleaned, list(PROFILE_COLUMNS))


ZERO_NULL_PROFILE_SQL = with_ctes(
    CATALOG_CTES,
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST(100 * count(*) FILTER (WHERE {c} = 0) AS DOUBLE) / count(*) AS zero_pct, "
        f"CAST(100 * count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / count(*) AS null_pct FROM cleaned"
        for c in PROFILE_COLUMNS
    ),
)


def genre_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct genre labels before and after the blocked-label filter."""
    st = inputs.stages(spark, folder)
    before = prof.label_vocabulary(st.complete).select(F.lit("before").alias("stage"), "label")
    after = prof.label_vocabulary(inputs.catalog(spark, folder)).select(F.lit("after").alias("stage"), "label")
    return before.unionByName(after).orderBy("stage", "label")


GENRE_VOCABULARY_SQL = with_ctes(
    CATALOG_CTES,
    """SELECT DISTINCT stage, label FROM (
         SELECT 'before' AS stage, unnest(string_split(genres, '|')) AS label FROM complete WHERE genres IS NOT NULL
         UNION ALL
         SELECT 'after' AS stage, unnest(string_split(genres, '|')) AS label FROM catalog WHERE genres IS NOT NULL)
       WHERE label <> ''""",
)


def _catalog_labels(spark: SparkSession, folder: str) -> DataFrame:
    return explode_labels(inputs.catalog(spark, folder).select("movie_id", "genres", "popularity"), "genres", "genre")


def top_genres(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten most frequent genre labels with their share of the top-ten total."""
    return prof.top_labels(_catalog_labels(spark, folder), "genre", k, "label")


_CATALOG_LABELS = """catalog_labels AS (
  SELECT movie_id, unnest(range(len(parts)))::INTEGER AS position, unnest(parts) AS genre, popularity
  FROM (SELECT movie_id, popularity, string_split(genres, '|') AS parts FROM catalog WHERE genres IS NOT NULL)
),
top10 AS (
  SELECT genre AS label, count(*) AS count FROM catalog_labels GROUP BY genre ORDER BY count DESC, label ASC LIMIT 10
)"""

TOP_GENRES_SQL = with_ctes(
    CATALOG_CTES + ",\n" + _CATALOG_LABELS,
    """SELECT row_number() OVER (ORDER BY count DESC, label ASC)::INTEGER AS rank, label, count,
              count / sum(count) OVER () AS share FROM top10""",
)


def top_values(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten most frequent whole production countries and companies of cleaned movies."""
    return prof.top_values(inputs.stages(spark, folder).cleaned, ["production_countries", "production_companies"], k)


TOP_VALUES_SQL = with_ctes(
    CATALOG_CTES,
    "\nUNION ALL\n".join(
        f"""SELECT '{c}' AS column_name, row_number() OVER (ORDER BY count DESC, value ASC)::INTEGER AS rank, value, count,
              count / sum(count) OVER () AS share
       FROM (SELECT {c} AS value, count(*) AS count FROM cleaned WHERE {c} IS NOT NULL
             GROUP BY {c} ORDER BY count DESC, value ASC LIMIT 10)"""
        for c in ("production_countries", "production_companies")
    ),
)


def popularity_by_top_genre(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Popularity of each catalog movie under each of its top-ten genre labels."""
    labels = _catalog_labels(spark, folder)
    top = prof.top_labels(labels, "genre", k, "label").select(F.col("label").alias("genre"))
    # `top` holds at most k rows.
    return labels.join(F.broadcast(top), "genre", "left_semi").select("movie_id", "position", "genre", "popularity")


POPULARITY_BY_TOP_GENRE_SQL = with_ctes(
    CATALOG_CTES + ",\n" + _CATALOG_LABELS,
    "SELECT movie_id, position, genre, popularity FROM catalog_labels WHERE genre IN (SELECT label FROM top10)",
)


def numeric_histogram(spark: SparkSession, folder: str, bins: int = 50) -> DataFrame:
    """Fifty equal-width bins per numeric column of the cleaned movies."""
    return dist.numeric_histogram(inputs.stages(spark, folder).cleaned, list(HISTOGRAM_COLUMNS), bins)


_HIST_VALUES = (
    "hist_values AS (\n"
    + "\n  UNION ALL\n".join(
        f"  SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM cleaned WHERE {c} IS NOT NULL"
        for c in HISTOGRAM_COLUMNS
    )
    + "\n)"
)

NUMERIC_HISTOGRAM_SQL = with_ctes(
    CATALOG_CTES
    + ",\n"
    + _HIST_VALUES
    + """,
hist_range AS (SELECT column_name, min(value) AS a, max(value) AS b, (max(value) - min(value)) / 50 AS w
               FROM hist_values GROUP BY column_name),
hist_frame AS (
  SELECT column_name, unnest(range(CASE WHEN a = b THEN 1 ELSE 50 END))::INTEGER AS bin, a, b, w FROM hist_range
),
hist_counts AS (
  SELECT v.column_name,
         CASE WHEN r.a = r.b THEN 0 ELSE len(list_filter(range(1, 50), lambda k: v.value >= r.a + k * r.w)) END AS bin,
         count(*) AS n
  FROM hist_values v JOIN hist_range r USING (column_name) GROUP BY 1, 2
)""",
    """SELECT f.column_name, f.bin,
              CASE WHEN f.bin = 0 THEN f.a ELSE f.a + f.bin * f.w END AS lo,
              CASE WHEN f.a = f.b THEN f.b WHEN f.bin = 49 THEN f.b ELSE f.a + (f.bin + 1) * f.w END AS hi,
              coalesce(c.n, 0) AS count
       FROM hist_frame f LEFT JOIN hist_counts c ON c.column_name = f.column_name AND c.bin = f.bin""",
)


def kernel_density(spark: SparkSession, folder: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of each numeric column of the cleaned movies on a 200-point grid."""
    return dist.kernel_density(inputs.stages(spark, folder).cleaned, columns=list(HISTOGRAM_COLUMNS), points=points)


def _density_sql(values_cte: str, group: str, grid_lo: str, grid_hi: str) -> str:
    return f"""{values_cte},
kd_stats AS (
  SELECT {group}, count(*) AS n, stddev_samp(value) AS s, min(value) AS a, max(value) AS b
  FROM kd_values GROUP BY {group} HAVING count(*) >= 2 AND stddev_samp(value) > 0
),
kd_grid AS (
  SELECT {group}, p::INTEGER AS point,
         CASE WHEN p = 199 THEN {grid_hi} ELSE {grid_lo} + p * (({grid_hi} - {grid_lo}) / 199) END AS x,
         s * pow(n, -0.2) AS h, n
  FROM kd_stats, range(200) t(p)
)"""


_KD_SELECT = """SELECT g.{group}, g.point, g.x,
              sum(exp(-(((g.x - v.value) / g.h) * ((g.x - v.value) / g.h)) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
       FROM kd_grid g JOIN kd_values v USING ({group}) GROUP BY g.{group}, g.point, g.x, g.n, g.h"""

KERNEL_DENSITY_SQL = with_ctes(
    CATALOG_CTES
    + ",\n"
    + _HIST_VALUES
    + ",\n"
    + _density_sql("kd_values AS (SELECT column_name, value FROM hist_values)", "column_name", "a", "b"),
    _KD_SELECT.format(group="column_name"),
)


def popularity_density_by_genre(spark: SparkSession, folder: str, k: int = 10, points: int = 200) -> DataFrame:
    """Density of popularity within each of the ten most frequent genres, over -2 to 10."""
    rows = popularity_by_top_genre(spark, folder, k)
    return dist.kernel_density(
        rows, value="popularity", group="genre", points=points, x_range=(-2.0, 10.0), group_name="genre"
    )


POPULARITY_DENSITY_BY_GENRE_SQL = with_ctes(
    CATALOG_CTES
    + ",\n"
    + _CATALOG_LABELS
    + ",\n"
    + _density_sql(
        "kd_values AS (SELECT genre, popularity AS value FROM catalog_labels "
        "WHERE genre IN (SELECT label FROM top10) AND popularity IS NOT NULL)",
        "genre",
        "-2.0",
        "10.0",
    ),
    _KD_SELECT.format(group="genre"),
)


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each starting month still rate movies in each later month."""
    return rs.customer_retention(inputs.ratings(spark, folder))


CUSTOMER_RETENTION_SQL = with_ctes(
    PREPARED_CTES
    + """,
dated AS (SELECT DISTINCT customer_id, year * 12 + month - 1 AS m FROM ratings WHERE year IS NOT NULL AND month IS NOT NULL),
starts AS (SELECT customer_id, min(m) AS cohort FROM dated GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM starts GROUP BY cohort)""",
    """SELECT (cohort // 12)::INTEGER AS cohort_year, (cohort % 12 + 1)::INTEGER AS cohort_month,
              (m - cohort)::INTEGER AS months_since, cohort_size, count(*) AS active, count(*) / cohort_size AS share
       FROM dated JOIN starts USING (customer_id) JOIN sizes USING (cohort) GROUP BY cohort, m, cohort_size""",
)
