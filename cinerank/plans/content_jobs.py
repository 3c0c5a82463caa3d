"""Content-based recommendation jobs.

The content model (five feature blocks per rated movie plus the fitted
encoders) is built once per input folder, saved as Parquet tables and
reloaded, so every job below starts from the saved features instead of
re-running the encoders.
"""

from __future__ import annotations

import threading
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import approximate, co_ratings, communities, variety
from ..operators import content as ct
from ..operators import features as fe
from ..operators.sampling import sample_users as sample_of
from ..session import work_path
from ..sources import sinks
from ..sources.details import coerce_numbers
from ..sources.model_store import load_content_model, save_content_model
from . import inputs
from .sql_parts import PREPARED_CTES, with_ctes

REWEIGHT_UPDATE = {"genre": 0.5, "year": 0.0}


def _items(spark: SparkSession, folder: str) -> DataFrame:
    return fe.distinct_items(inputs.combined(spark, folder), inputs.catalog(spark, folder))


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return fe.user_history(inputs.combined(spark, folder))


_LOADED: dict[tuple[str, str], ct.ContentModel] = {}
_MODEL_LOCK = threading.Lock()


def content_model(spark: SparkSession, folder: str, refresh: bool = False) -> ct.ContentModel:
    """The content model with default weights: built and saved once, then loaded.

    A model loaded in this application is kept and reused until a refresh.
    """
    path = work_path(spark, folder, "content_model")
    key = (spark.sparkContext.applicationId, path)
    with _MODEL_LOCK:
        run = None if refresh else sinks.newest_run(spark, path, "meta")
        if run is None:
            run, built = sinks.new_run(path), ct.build_content_model(_items(spark, folder))
            save_content_model(spark, built, run)
            # The fitted state is already in memory; only the item table is read back.
            _LOADED[key] = replace(built, items=spark.read.parquet(run + "/items"))
        if key not in _LOADED:
            _LOADED[key] = load_content_model(spark, run)
        return _LOADED[key]


def _queries(spark: SparkSession, folder: str, model: ct.ContentModel) -> DataFrame:
    return ct.resolve_titles(inputs.title_queries(spark, folder), model.items)


# ---------------------------------------------------------------- features


def distinct_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row per rated catalog movie with the columns the content model uses."""
    return _items(spark, folder)


DISTINCT_ITEMS_SQL = with_ctes(
    PREPARED_CTES,
    """SELECT movie_id, title, coalesce(overview, '') AS overview, genres, vote_average, vote_count, release_year_bins
       FROM catalog WHERE movie_id IN (SELECT movie_id FROM combined)""",
)


def user_history(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct movies each customer rated."""
    return _history(spark, folder)


USER_HISTORY_SQL = with_ctes(PREPARED_CTES, "SELECT DISTINCT customer_id, movie_id FROM combined")


def sample_users(spark: SparkSession, folder: str, n: int = 50, seed: int = 42) -> DataFrame:
    """A seeded sample of n distinct customers, with their sample rank."""
    return sample_of(inputs.combined(spark, folder), n, seed)


SAMPLE_USERS_SQL = with_ctes(
    PREPARED_CTES,
    """SELECT customer_id, row_number() OVER (ORDER BY h, customer_id)::INTEGER AS sample_rank
       FROM (SELECT customer_id, ('0x' || substr(md5('42:' || customer_id), 1, 8))::BIGINT AS h
             FROM (SELECT DISTINCT customer_id FROM combined))
       ORDER BY h, customer_id LIMIT 50""",
)


def genre_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Unit-length TF-IDF weights of each item's lower-cased genre labels."""
    return fe.genre_tfidf(_items(spark, folder))


_ITEMS = """items AS (
  SELECT movie_id, title, coalesce(overview, '') AS overview, genres, vote_average, vote_count, release_year_bins
  FROM catalog WHERE movie_id IN (SELECT movie_id FROM combined)
)"""

GENRE_TFIDF_SQL = with_ctes(
    PREPARED_CTES
    + ",\n"
    + _ITEMS
    + """,
g_tok AS (SELECT movie_id, term FROM (SELECT movie_id, unnest(string_split(lower(genres), '|')) AS term
          FROM items WHERE genres IS NOT NULL) WHERE term <> ''),
g_tf AS (SELECT movie_id, term, count(*) AS tf FROM g_tok GROUP BY 1, 2),
g_df AS (SELECT term, count(*) AS df FROM g_tf GROUP BY term),
g_w AS (SELECT movie_id, term, tf * (ln((1 + (SELECT count(*) FROM items)) / (1 + df)) + 1) AS w
        FROM g_tf JOIN g_df USING (term))""",
    "SELECT movie_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY movie_id)) AS weight FROM g_w",
)


def overview_tfidf(spark: SparkSession, folder: str, max_features: int = 30) -> DataFrame:
    """Unit-length TF-IDF weights over the thirty most frequent overview terms."""
    return fe.overview_tfidf(_items(spark, folder), max_features)[0]


_STOP_LIST = ", ".join("'" + w.replace("'", "''") + "'" for w in fe.ENGLISH_STOP_WORDS)

# Items, both TF-IDF tables, scaled votes and year categories.
_FEATURE_CTES = (
    PREPARED_CTES
    + ",\n"
    + _ITEMS
    + f""",
n_items AS (SELECT count(*) AS n FROM items),
g_tok AS (SELECT movie_id, term FROM (SELECT movie_id, unnest(string_split(lower(genres), '|')) AS term
          FROM items WHERE genres IS NOT NULL) WHERE term <> ''),
g_tf AS (SELECT movie_id, term, count(*) AS tf FROM g_tok GROUP BY 1, 2),
g_df AS (SELECT term, count(*) AS df FROM g_tf GROUP BY term),
g_w AS (SELECT movie_id, term, tf * (ln((1 + (SELECT n FROM n_items)) / (1 + df)) + 1) AS w
        FROM g_tf JOIN g_df USING (term)),
genre_w AS (SELECT movie_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY movie_id)) AS weight FROM g_w),
o_tok AS (SELECT movie_id, term FROM (
            SELECT movie_id, unnest(regexp_extract_all(lower(overview), '[\\p{{L}}\\p{{N}}_]{{2,}}')) AS term FROM items)
          WHERE term NOT IN ({_STOP_LIST})),
o_vocab AS (SELECT term FROM o_tok GROUP BY term ORDER BY count(*) DESC, term ASC LIMIT 30),
o_tf AS (SELECT movie_id, term, count(*) AS tf FROM o_tok WHERE term IN (SELECT term FROM o_vocab) GROUP BY 1, 2),
o_df AS (SELECT term, count(*) AS df FROM o_tf GROUP BY term),
o_w AS (SELECT movie_id, term, tf * (ln((1 + (SELECT n FROM n_items)) / (1 + df)) + 1) AS w
        FROM o_tf JOIN o_df USING (term)),
overview_w AS (SELECT movie_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY movie_id)) AS weight FROM o_w),
vr AS (SELECT min(vote_average) AS a0, max(vote_average) AS a1, min(ln(1 + vote_count)) AS c0,
              max(ln(1 + vote_count)) AS c1 FROM items),
unit AS (
  SELECT i.movie_id, i.title, i.release_year_bins AS bin,
         CASE WHEN vr.a1 = vr.a0 OR i.vote_average IS NULL THEN 0.0
              WHEN (i.vote_average - vr.a0) / (vr.a1 - vr.a0) > 0 THEN 1.0 ELSE 0.0 END AS va,
         CASE WHEN vr.c1 = vr.c0 OR i.vote_count IS NULL THEN 0.0
              WHEN (ln(1 + i.vote_count) - vr.c0) / (vr.c1 - vr.c0) > 0 THEN 1.0 ELSE 0.0 END AS vc
  FROM items i, vr
)"""
)


def _pair_cosines(sources: str, prefix: str = "") -> str:
    """Block cosines of every (source, item) pair, sources from the CTE named ``sources``.

    The result is the CTE ``<prefix>cosines``.
    """
    return f""",
{prefix}g_cos AS (SELECT a.movie_id AS src_id, b.movie_id AS dst_id, sum(a.weight * b.weight) AS c
          FROM genre_w a JOIN genre_w b USING (term) WHERE a.movie_id IN (SELECT src_id FROM {sources}) GROUP BY 1, 2),
{prefix}o_cos AS (SELECT a.movie_id AS src_id, b.movie_id AS dst_id, sum(a.weight * b.weight) AS c
          FROM overview_w a JOIN overview_w b USING (term) WHERE a.movie_id IN (SELECT src_id FROM {sources}) GROUP BY 1, 2),
{prefix}cosines AS (
  SELECT s.movie_id AS src_id, d.movie_id AS dst_id, d.title,
         coalesce(g.c, 0.0) AS genre, coalesce(o.c, 0.0) AS overview, s.va * d.va AS vote_avg, s.vc * d.vc AS vote_count,
         CASE WHEN s.bin IS NOT DISTINCT FROM d.bin THEN 1.0 ELSE 0.0 END AS year
  FROM unit s JOIN unit d ON s.movie_id IN (SELECT src_id FROM {sources})
  LEFT JOIN {prefix}g_cos g ON g.src_id = s.movie_id AND g.dst_id = d.movie_id
  LEFT JOIN {prefix}o_cos o ON o.src_id = s.movie_id AND o.dst_id = d.movie_id
)"""


def _weighted(w: dict[str, float]) -> str:
    return " + ".join(f"{float(w[b])} * {b}" for b in fe.BLOCKS)


_TITLE_SOURCES = """,
lookups AS (SELECT q.query_id, u.movie_id AS src_id FROM title_queries q JOIN unit u ON q.title = u.title),
lookup_sources AS (SELECT DISTINCT src_id FROM lookups)"""


def _similar_sql(w: dict[str, float], top_n: int) -> str:
    return with_ctes(
        _FEATURE_CTES + _TITLE_SOURCES + _pair_cosines("lookup_sources"),
        f"""SELECT query_id, src_id, rank::INTEGER AS rank, movie_id, title, score FROM (
              SELECT l.query_id, c.src_id, c.dst_id AS movie_id, c.title, {_weighted(w)} AS score,
                     row_number() OVER (PARTITION BY l.query_id
                                        ORDER BY round({_weighted(w)}, 9) DESC, c.dst_id ASC) AS rank
              FROM lookups l JOIN cosines c ON c.src_id = l.src_id WHERE c.dst_id <> c.src_id)
            WHERE rank <= {top_n}""",
    )


OVERVIEW_TFIDF_SQL = with_ctes(_FEATURE_CTES, "SELECT movie_id, term, weight FROM overview_w")


def scale_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Vote average and log vote count, min-max scaled to [0, 1]."""
    return fe.scale_votes(_items(spark, folder))


SCALE_VOTES_SQL = with_ctes(
    PREPARED_CTES
    + ",\n"
    + _ITEMS
    + """,
r AS (SELECT min(vote_average) AS a0, max(vote_average) AS a1, min(ln(1 + vote_count)) AS c0,
             max(ln(1 + vote_count)) AS c1 FROM items)""",
    """SELECT movie_id,
              CASE WHEN a1 = a0 OR vote_average IS NULL THEN 0.0 ELSE (vote_average - a0) / (a1 - a0) END AS vote_avg_scaled,
              CASE WHEN c1 = c0 OR vote_count IS NULL THEN 0.0 ELSE (ln(1 + vote_count) - c0) / (c1 - c0) END AS vote_count_scaled
       FROM items, r""",
)


def one_hot_year_bins(spark: SparkSession, folder: str) -> DataFrame:
    """One category per distinct release-year bin of the items; null is its own, last."""
    return fe.one_hot_year_bins(_items(spark, folder))


ONE_HOT_YEAR_BINS_SQL = with_ctes(
    PREPARED_CTES
    + ",\n"
    + _ITEMS
    + """,
cats AS (SELECT release_year_bins AS category,
                (row_number() OVER (ORDER BY release_year_bins ASC NULLS LAST) - 1)::INTEGER AS category_index
         FROM (SELECT DISTINCT release_year_bins FROM items))""",
    """SELECT i.movie_id, c.category_index, i.release_year_bins AS category
       FROM items i JOIN cats c ON i.release_year_bins IS NOT DISTINCT FROM c.category""",
)


def content_model_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and save the content model; returns its item feature table as reloaded."""
    model = content_model(spark, folder, refresh=True)
    return model.items.select("movie_id", "title", *fe.BLOCKS)


# ---------------------------------------------------------------- similarity


def block_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Per-block cosines between each looked-up movie and every item."""
    model = content_model(spark, folder)
    return ct.block_similarity(model, _queries(spark, folder, model))


BLOCK_SIMILARITY_SQL = with_ctes(
    _FEATURE_CTES + _TITLE_SOURCES + _pair_cosines("lookup_sources"),
    """SELECT l.query_id, c.src_id, c.dst_id, c.genre, c.overview, c.vote_avg, c.vote_count, c.year
       FROM lookups l JOIN cosines c ON c.src_id = l.src_id""",
)

WEIGHTED_SIMILARITY_SQL = with_ctes(
    _FEATURE_CTES + _TITLE_SOURCES + _pair_cosines("lookup_sources"),
    f"""SELECT l.query_id, c.src_id, c.dst_id, {_weighted(ct.DEFAULT_WEIGHTS)} AS score
       FROM lookups l JOIN cosines c ON c.src_id = l.src_id""",
)

SIMILAR_ITEMS_SQL = _similar_sql(ct.DEFAULT_WEIGHTS, 10)
REWEIGHT_SIMILAR_ITEMS_SQL = _similar_sql(ct.merge_weights(ct.DEFAULT_WEIGHTS, REWEIGHT_UPDATE), 10)

SIMILAR_ITEMS_ALL_SQL = with_ctes(
    _FEATURE_CTES + ",\nall_sources AS (SELECT movie_id AS src_id FROM unit)" + _pair_cosines("all_sources"),
    f"""SELECT src_id, rank::INTEGER AS rank, movie_id, score FROM (
          SELECT src_id, dst_id AS movie_id, {_weighted(ct.DEFAULT_WEIGHTS)} AS score,
                 row_number() OVER (PARTITION BY src_id ORDER BY round({_weighted(ct.DEFAULT_WEIGHTS)}, 9) DESC, dst_id ASC) AS rank
          FROM cosines WHERE dst_id <> src_id)
        WHERE rank <= 10""",
)

CONTENT_RECOMMEND_SQL = with_ctes(
    _FEATURE_CTES
    + """,
asking AS (SELECT DISTINCT customer_id FROM user_queries WHERE customer_id IN (SELECT customer_id FROM combined)),
hist AS (SELECT DISTINCT customer_id, movie_id FROM combined WHERE customer_id IN (SELECT customer_id FROM asking)),
hist_sources AS (SELECT DISTINCT movie_id AS src_id FROM hist)"""
    + _pair_cosines("hist_sources"),
    f"""SELECT customer_id, rank::INTEGER AS rank, movie_id, title, score FROM (
          SELECT customer_id, movie_id, title, score,
                 row_number() OVER (PARTITION BY customer_id ORDER BY round(score, 9) DESC, movie_id ASC) AS rank
          FROM (SELECT h.customer_id, c.dst_id AS movie_id, c.title, avg({_weighted(ct.DEFAULT_WEIGHTS)}) AS score
                FROM hist h JOIN cosines c ON c.src_id = h.movie_id
                WHERE NOT EXISTS (SELECT 1 FROM hist x WHERE x.customer_id = h.customer_id AND x.movie_id = c.dst_id)
                GROUP BY h.customer_id, c.dst_id, c.title))
        WHERE rank <= 10""",
)


def weighted_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Default-weighted similarity between each looked-up movie and every item."""
    model = content_model(spark, folder)
    return ct.weighted_similarity(model, _queries(spark, folder, model))


def similar_items(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    """The ten items most similar to each looked-up movie, excluding itself."""
    model = content_model(spark, folder)
    return ct.similar_items(model, _queries(spark, folder, model), top_n)


def reweight_similar_items(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    """Similar items after merging {genre: 0.5, year: 0.0} into the default weights."""
    model = content_model(spark, folder).with_weights(REWEIGHT_UPDATE)
    return ct.similar_items(model, _queries(spark, folder, model), top_n)


def similar_items_all(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    """The ten nearest items of every item; the neighbour table is written and read back."""
    model = content_model(spark, folder)
    return sinks.write_run(ct.similar_items_all(model, top_n), work_path(spark, folder, "neighbours"))


def content_recommend(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    """Top-ten unseen items per requested customer by mean similarity to their history."""
    model = content_model(spark, folder)
    customers = inputs.user_queries(spark, folder).select("customer_id")
    return ct.content_recommend(model, _history(spark, folder), customers, top_n)


def varied_recommendations(spark: SparkSession, folder: str, top_n: int = 10, weight: float = 0.5) -> DataFrame:
    """Ten unseen movies per requested customer that suit the customer without resembling each other."""
    model = content_model(spark, folder)
    customers = inputs.user_queries(spark, folder).select("customer_id")
    return variety.varied_recommendations(model, _history(spark, folder), customers, top_n, weight)


def _agreement(spark: SparkSession, folder: str, model: ct.ContentModel, n: int, top_n: int) -> DataFrame:
    users = sample_of(inputs.combined(spark, folder), n, 42)
    return ct.feature_agreement(model, _history(spark, folder), users, top_n)


def feature_agreement(spark: SparkSession, folder: str, n: int = 50, top_n: int = 5) -> DataFrame:
    """Per block, the mean top-five score that block alone gives 50 sampled customers."""
    return _agreement(spark, folder, content_model(spark, folder), n, top_n)


def weights_from_agreement(spark: SparkSession, folder: str, n: int = 50, top_n: int = 5) -> DataFrame:
    """Block weights proportional to agreement, summing to one."""
    model = content_model(spark, folder)
    w = ct.weights_from_agreement(_agreement(spark, folder, model, n, top_n), model.weights)
    return ct.weights_frame(spark, w)


def tuned_similar_items(spark: SparkSession, folder: str, top_n: int = 5, load_saved: bool = False) -> DataFrame:
    """Whole content job: tune block weights on sampled customers, save, list five similar items.

    With ``load_saved`` the tuned model saved by an earlier run is used as is.
    """
    path = work_path(spark, folder, "content_model_tuned")
    run = sinks.newest_run(spark, path, "meta") if load_saved else None
    if run is None:
        run = sinks.new_run(path)
        model = content_model(spark, folder)
        w = ct.weights_from_agreement(_agreement(spark, folder, model, 50, 5), model.weights)
        save_content_model(spark, model.with_weights(w), run)
    tuned = load_content_model(spark, run)
    return ct.similar_items(tuned, _queries(spark, folder, tuned), top_n)



def approx_similar_items(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    """Approximate ten nearest items of every item from a few probed clusters each."""
    return approximate.approx_similar_items(content_model(spark, folder), top_n)


_SAMPLE = """,
sampled AS (SELECT customer_id FROM (SELECT DISTINCT customer_id FROM combined)
            ORDER BY ('0x' || substr(md5('42:' || customer_id), 1, 8))::BIGINT, customer_id LIMIT 50),
s_hist AS (SELECT DISTINCT customer_id, movie_id FROM combined WHERE customer_id IN (SELECT customer_id FROM sampled)),
s_sources AS (SELECT DISTINCT movie_id AS src_id FROM s_hist)"""

_AGREEMENT = (
    _SAMPLE
    + _pair_cosines("s_sources")
    + """,
per_block AS (
  SELECT h.customer_id, c.dst_id, b.feature,
         avg(CASE b.feature WHEN 'genre_only' THEN c.genre WHEN 'overview_only' THEN c.overview
                            WHEN 'vote_avg_only' THEN c.vote_avg WHEN 'vote_count_only' THEN c.vote_count
                            ELSE c.year END) AS score
  FROM s_hist h JOIN cosines c ON c.src_id = h.movie_id
  CROSS JOIN (VALUES ('genre_only'), ('overview_only'), ('vote_avg_only'), ('vote_count_only'), ('year_only')) b(feature)
  WHERE NOT EXISTS (SELECT 1 FROM s_hist x WHERE x.customer_id = h.customer_id AND x.movie_id = c.dst_id)
  GROUP BY h.customer_id, c.dst_id, b.feature
),
top5 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, feature
                                              ORDER BY round(score, 9) DESC, dst_id ASC) AS rk FROM per_block)
  WHERE rk <= 5
),
agreement AS (
  SELECT f.feature, coalesce(a.agreement, 0.0) AS agreement
  FROM (VALUES ('genre_only'), ('overview_only'), ('vote_avg_only'), ('vote_count_only'), ('year_only')) f(feature)
  LEFT JOIN (SELECT feature, avg(s) AS agreement
             FROM (SELECT customer_id, feature, avg(score) AS s FROM top5 GROUP BY 1, 2) GROUP BY feature) a
  USING (feature)
),
tuned AS (
  SELECT CASE WHEN t = 0 THEN 0.3 ELSE g / t END AS genre, CASE WHEN t = 0 THEN 0.3 ELSE o / t END AS overview,
         CASE WHEN t = 0 THEN 0.2 ELSE va / t END AS vote_avg, CASE WHEN t = 0 THEN 0.1 ELSE vc / t END AS vote_count,
         CASE WHEN t = 0 THEN 0.1 ELSE y / t END AS year
  FROM (SELECT sum(agreement) FILTER (WHERE feature = 'genre_only') AS g,
               sum(agreement) FILTER (WHERE feature = 'overview_only') AS o,
               sum(agreement) FILTER (WHERE feature = 'vote_avg_only') AS va,
               sum(agreement) FILTER (WHERE feature = 'vote_count_only') AS vc,
               sum(agreement) FILTER (WHERE feature = 'year_only') AS y,
               sum(agreement) AS t FROM agreement)
)"""
)

FEATURE_AGREEMENT_SQL = with_ctes(_FEATURE_CTES + _AGREEMENT, "SELECT feature, agreement FROM agreement")

WEIGHTS_FROM_AGREEMENT_SQL = with_ctes(
    _FEATURE_CTES + _AGREEMENT,
    """SELECT 'genre' AS feature, genre AS weight FROM tuned UNION ALL SELECT 'overview', overview FROM tuned
       UNION ALL SELECT 'vote_avg', vote_avg FROM tuned UNION ALL SELECT 'vote_count', vote_count FROM tuned
       UNION ALL SELECT 'year', year FROM tuned""",
)

_TUNED_SCORE = "w.genre * c.genre + w.overview * c.overview + w.vote_avg * c.vote_avg + w.vote_count * c.vote_count + w.year * c.year"

TUNED_SIMILAR_ITEMS_SQL = with_ctes(
    _FEATURE_CTES + _AGREEMENT + _TITLE_SOURCES + _pair_cosines("lookup_sources", prefix="l_"),
    f"""SELECT query_id, src_id, rank::INTEGER AS rank, movie_id, title, score FROM (
          SELECT l.query_id, c.src_id, c.dst_id AS movie_id, c.title, {_TUNED_SCORE} AS score,
                 row_number() OVER (PARTITION BY l.query_id ORDER BY round({_TUNED_SCORE}, 9) DESC, c.dst_id ASC) AS rank
          FROM lookups l JOIN l_cosines c ON c.src_id = l.src_id, tuned w WHERE c.dst_id <> c.src_id)
        WHERE rank <= 5""",
)

CONTENT_MODEL_BUILD_SQL = with_ctes(
    _FEATURE_CTES
    + """,
g_vocab AS (SELECT DISTINCT term FROM genre_w),
o_vocab_sorted AS (SELECT term FROM o_vocab),
cats AS (SELECT DISTINCT release_year_bins AS bin FROM items),
g_arr AS (SELECT i.movie_id, list(coalesce(w.weight, 0.0) ORDER BY v.term) AS genre
          FROM items i CROSS JOIN g_vocab v LEFT JOIN genre_w w ON w.movie_id = i.movie_id AND w.term = v.term
          GROUP BY i.movie_id),
o_arr AS (SELECT i.movie_id, list(coalesce(w.weight, 0.0) ORDER BY v.term) AS overview
          FROM items i CROSS JOIN o_vocab_sorted v LEFT JOIN overview_w w ON w.movie_id = i.movie_id AND w.term = v.term
          GROUP BY i.movie_id),
y_arr AS (SELECT i.movie_id,
                 list(CASE WHEN c.bin IS NOT DISTINCT FROM i.release_year_bins THEN 1.0 ELSE 0.0 END
                      ORDER BY c.bin ASC NULLS LAST) AS year
          FROM items i CROSS JOIN cats c GROUP BY i.movie_id)""",
    """SELECT i.movie_id, i.title, coalesce(g.genre, []::DOUBLE[]) AS genre, coalesce(o.overview, []::DOUBLE[]) AS overview,
              [CASE WHEN vr.a1 = vr.a0 OR i.vote_average IS NULL THEN 0.0 ELSE (i.vote_average - vr.a0) / (vr.a1 - vr.a0) END] AS vote_avg,
              [CASE WHEN vr.c1 = vr.c0 OR i.vote_count IS NULL THEN 0.0
                    ELSE (ln(1 + i.vote_count) - vr.c0) / (vr.c1 - vr.c0) END] AS vote_count,
              y.year
       FROM items i CROSS JOIN vr LEFT JOIN g_arr g USING (movie_id) LEFT JOIN o_arr o USING (movie_id)
       LEFT JOIN y_arr y USING (movie_id)""",
)


# ---------------------------------------------------------------- new movies and co-rated movies


def _new_movies(spark: SparkSession, folder: str, model: ct.ContentModel) -> DataFrame:
    """Feature blocks of the details rows whose title no title line has; their line number is the id."""
    details, titles = inputs.details(spark, folder), inputs.titles(spark, folder)
    new = coerce_numbers(details.where(F.col("title").isNotNull()).join(titles.select("title"), "title", "left_anti"))
    columns = [F.col("line_no").alias("movie_id"), "title", "overview", "genres", "vote_average", "vote_count"]
    items = new.select(*columns, F.lit(None).cast("string").alias("release_year_bins")).fillna({"overview": ""})
    return ct.encode_items(model, items)


def encode_new_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Feature blocks of movies that the saved content model was fitted without."""
    return _new_movies(spark, folder, content_model(spark, folder)).withColumnRenamed("movie_id", "line_no")


def new_movie_neighbours(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    """The ten rated movies most like each new movie, by the saved content model."""
    model = content_model(spark, folder)
    return ct.nearest_to_new(model, _new_movies(spark, folder, model), top_n)


def co_rated_movies(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    """For every movie, the ten movies whose raters overlap most with its own; written as a table."""
    top = co_ratings.co_rated_movies(_history(spark, folder), top_n)
    titles = inputs.catalog(spark, folder).select("movie_id", "title")
    named = top.join(titles, "movie_id", "left").select("src_id", "rank", "movie_id", "title", "common", "score")
    return sinks.write_run(named, work_path(spark, folder, "co_rated"))


CO_RATED_MOVIES_SQL = with_ctes(
    PREPARED_CTES
    + """,
hist AS (SELECT DISTINCT customer_id, movie_id FROM combined),
raters AS (SELECT movie_id, count(*) AS n FROM hist GROUP BY movie_id),
pairs AS (SELECT a.movie_id AS src_id, b.movie_id, count(*) AS common
          FROM hist a JOIN hist b ON a.customer_id = b.customer_id AND a.movie_id <> b.movie_id GROUP BY 1, 2),
scored AS (SELECT p.*, common / sqrt(x.n * y.n) AS score
           FROM pairs p JOIN raters x ON x.movie_id = p.src_id JOIN raters y ON y.movie_id = p.movie_id)""",
    """SELECT src_id, rank::INTEGER AS rank, movie_id, title, common, score
       FROM (SELECT *, row_number() OVER (PARTITION BY src_id ORDER BY round(score, 9) DESC, movie_id) AS rank FROM scored)
       JOIN catalog USING (movie_id) WHERE rank <= 10""",
)


def movie_communities(spark: SparkSession, folder: str) -> DataFrame:
    """The community of each rated movie: groups of movies that the same customers rate."""
    found = communities.movie_communities(_history(spark, folder))
    titles = inputs.catalog(spark, folder).select("movie_id", "title")
    return found.join(titles, "movie_id", "left").select("movie_id", "title", "community", "members")


# New movies with their blocks as term weights and scaled votes.
_NEW_MOVIES = """,
new_m AS (SELECT line_no, title, coalesce(overview, '') AS overview, genres, vote_average, vote_count FROM details_num
          WHERE title IS NOT NULL AND title NOT IN (SELECT title FROM titles WHERE title IS NOT NULL)),
ng_tok AS (SELECT line_no, unnest(string_split(lower(genres), '|')) AS term FROM new_m WHERE genres IS NOT NULL),
no_tok AS (SELECT line_no, unnest(regexp_extract_all(lower(overview), '[\\p{L}\\p{N}_]{2,}')) AS term FROM new_m),
ng_raw AS (SELECT line_no, term, count(*) * (ln((1 + (SELECT n FROM n_items)) / (1 + df)) + 1) AS w
           FROM ng_tok JOIN g_df USING (term) GROUP BY line_no, term, df),
no_raw AS (SELECT line_no, term, count(*) * (ln((1 + (SELECT n FROM n_items)) / (1 + df)) + 1) AS w
           FROM no_tok JOIN o_df USING (term) GROUP BY line_no, term, df),
ng AS (SELECT line_no, term, w / sqrt(sum(w * w) OVER (PARTITION BY line_no)) AS weight FROM ng_raw),
no AS (SELECT line_no, term, w / sqrt(sum(w * w) OVER (PARTITION BY line_no)) AS weight FROM no_raw),
nv AS (SELECT line_no, title,
              CASE WHEN vr.a1 = vr.a0 THEN 0.0 ELSE coalesce((vote_average - vr.a0) / (vr.a1 - vr.a0), 0.0) END AS va,
              CASE WHEN vr.c1 = vr.c0 OR vote_count <= -1 THEN 0.0
                   ELSE coalesce((ln(1 + CASE WHEN vote_count > -1 THEN vote_count END) - vr.c0) / (vr.c1 - vr.c0), 0.0) END AS vc
       FROM new_m, vr)"""

ENCODE_NEW_MOVIES_SQL = with_ctes(
    _FEATURE_CTES
    + _NEW_MOVIES
    + """,
g_arr AS (SELECT line_no, list(coalesce(weight, 0.0) ORDER BY v.term) AS genre
          FROM new_m CROSS JOIN (SELECT term FROM g_df) v LEFT JOIN ng USING (line_no, term) GROUP BY line_no),
o_arr AS (SELECT line_no, list(coalesce(weight, 0.0) ORDER BY v.term) AS overview
          FROM new_m CROSS JOIN (SELECT term FROM o_df) v LEFT JOIN no USING (line_no, term) GROUP BY line_no),
y AS (SELECT list(CASE WHEN bin IS NULL THEN 1.0 ELSE 0.0 END ORDER BY bin ASC NULLS LAST) AS year FROM (SELECT DISTINCT bin FROM unit))""",
    """SELECT line_no, title, coalesce(genre, []::DOUBLE[]) AS genre, coalesce(overview, []::DOUBLE[]) AS overview,
              [va] AS vote_avg, [vc] AS vote_count, year
       FROM nv LEFT JOIN g_arr USING (line_no) LEFT JOIN o_arr USING (line_no), y""",
)

NEW_MOVIE_NEIGHBOURS_SQL = with_ctes(
    _FEATURE_CTES
    + _NEW_MOVIES
    + f""",
g_cos AS (SELECT line_no, movie_id, sum(a.weight * b.weight) AS genre FROM ng a JOIN genre_w b USING (term) GROUP BY 1, 2),
o_cos AS (SELECT line_no, movie_id, sum(a.weight * b.weight) AS overview FROM no a JOIN overview_w b USING (term) GROUP BY 1, 2),
blocks AS (SELECT line_no, nv.title AS new_title, u.movie_id, u.title, coalesce(g.genre, 0.0) AS genre, coalesce(o.overview, 0.0) AS overview,
                  sign(nv.va) * u.va AS vote_avg, sign(nv.vc) * u.vc AS vote_count, CASE WHEN u.bin IS NULL THEN 1.0 ELSE 0.0 END AS year
           FROM nv CROSS JOIN unit u LEFT JOIN g_cos g USING (line_no, movie_id) LEFT JOIN o_cos o USING (line_no, movie_id)),
scored AS (SELECT *, {_weighted(ct.DEFAULT_WEIGHTS)} AS score FROM blocks)""",
    """SELECT line_no, new_title, rank::INTEGER AS rank, movie_id, title, score
       FROM (SELECT *, row_number() OVER (PARTITION BY line_no ORDER BY round(score, 9) DESC, movie_id) AS rank FROM scored)
       WHERE rank <= 10""",
)
