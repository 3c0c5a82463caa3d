"""Item features for content-based recommendation.

Five blocks per item, in fixed order: genre TF-IDF, overview TF-IDF over the
most frequent terms, scaled vote average, scaled log vote count, and a
one-hot release-year bin. The encoders are fitted over distinct items, and
their fitted state (vocabularies with IDF, ranges, categories) is small and
kept so that new items can be encoded the same way.

TF-IDF is written out as columns: ``idf = ln((1 + N)/(1 + df)) + 1`` and rows
scaled to unit length. (MLlib's IDF has no ``+ 1`` and would zero a term
present in every item.)
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import PIPE
from .numbering import numbered

# Overview tokens: maximal runs of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

BLOCKS = ("genre", "overview", "vote_avg", "vote_count", "year")


# English stop words removed from overview terms: Spark's default English list
# (StopWordsRemover.loadDefaultStopWords("english")), in its own order.
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours", "yourself",
    "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself", "it", "its", "itself",
    "they", "them", "their", "theirs", "themselves", "what", "which", "who", "whom", "this", "that",
    "these", "those", "am", "is", "are", "was", "were", "be", "been", "being", "have", "has", "had",
    "having", "do", "does", "did", "doing", "a", "an", "the", "and", "but", "if", "or", "because", "as",
    "until", "while", "of", "at", "by", "for", "with", "about", "against", "between", "into", "through",
    "during", "before", "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off",
    "over", "under", "again", "further", "then", "once", "here", "there", "when", "where", "why", "how",
    "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no", "nor", "not",
    "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will", "just", "don", "should",
    "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd", "he'd", "she'd",
    "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's", "we're", "they're", "i've", "we've",
    "you've", "they've", "isn't", "aren't", "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't",
    "doesn't", "didn't", "won't", "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't",
    "cannot", "could", "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's",
    "where's", "who's", "why's", "would",
)


def english_stop_words() -> list[str]:
    """The English stop-word list removed from overview terms."""
    return list(ENGLISH_STOP_WORDS)


def distinct_items(combined: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """One row per rated movie with the seven columns the content model uses.

    With ``catalog`` given, the rated ids are taken from ``combined`` (one
    narrow column) and the values from the catalog, so overviews are read
    once per movie instead of once per rating. Null overviews become ''.
    """
    cols = ["movie_id", "title", "overview", "genres", "vote_average", "vote_count", "release_year_bins"]
    if catalog is not None:
        rated = combined.select("movie_id").distinct()
        base = catalog.join(rated, "movie_id", "left_semi")
    else:
        base = combined.dropDuplicates(["movie_id"])
    return base.select(*cols).fillna({"overview": ""})


def user_history(combined: DataFrame) -> DataFrame:
    """Distinct (customer_id, movie_id) pairs, whatever the rating."""
    return combined.select("customer_id", "movie_id").distinct()


def _tfidf(tokens: DataFrame, n_items: int) -> DataFrame:
    """``movie_id, term, tf, df, idf, weight`` from (movie_id, term) token rows."""
    tf = tokens.groupBy("movie_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log((F.lit(1.0 + n_items)) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    w = F.col("tf") * F.col("idf")
    norm = F.sqrt(F.sum(w * w).over(Window.partitionBy("movie_id")))
    return (
        tf.join(df.withColumn("idf", idf), "term")
        .withColumn("weight", w / norm)
        .select("movie_id", "term", "tf", "df", "idf", "weight")
    )


def fit_idf(tokens: DataFrame, n_items: int) -> dict[str, float]:
    """IDF of every term of (movie_id, term) rows: the vocabulary that a feature block is laid out over."""
    df = tokens.distinct().groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log(F.lit(1.0 + n_items) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    return {r["term"]: r["idf"] for r in df.select("term", idf.alias("idf")).collect()}


def genre_tokens(items: DataFrame) -> DataFrame:
    """Lower-cased genre pieces, untrimmed, empty pieces dropped."""
    return (
        items.select("movie_id", F.explode(F.split(F.lower(F.col("genres")), PIPE, -1)).alias("term"))
        .where(F.col("term") != "")
    )


def overview_tokens(items: DataFrame, stop_words: list[str] | None = None) -> DataFrame:
    """Lower-cased overview tokens with stop words removed."""
    stop = english_stop_words() if stop_words is None else stop_words
    toks = items.select(
        "movie_id", F.explode(F.regexp_extract_all(F.lower(F.col("overview")), F.lit(TOKEN_PATTERN), 0)).alias("term")
    )
    return toks.where(~F.col("term").isin(*stop)) if stop else toks


def genre_tfidf(items: DataFrame, n_items: int | None = None) -> DataFrame:
    """``movie_id, term, weight``: unit-length TF-IDF of lower-cased genre labels."""
    n = items.count() if n_items is None else n_items
    return _tfidf(genre_tokens(items), n).select("movie_id", "term", "weight").where(F.col("weight") > 0)


def top_terms(tokens: DataFrame, k: int) -> list[str]:
    """The k terms with the highest total count, ties by term; a bounded list for the driver."""
    rows = (
        tokens.groupBy("term").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.asc("term")).limit(k).collect()
    )
    return [r["term"] for r in rows]


def overview_tfidf(
    items: DataFrame, max_features: int = 30, stop_words: list[str] | None = None, n_items: int | None = None
) -> tuple[DataFrame, list[str]]:
    """Unit-length TF-IDF over the ``max_features`` most frequent overview terms, and that vocabulary."""
    n = items.count() if n_items is None else n_items
    toks = overview_tokens(items, stop_words)
    vocab = top_terms(toks, max_features)
    kept = toks.where(F.col("term").isin(*vocab)) if vocab else toks.limit(0)
    return _tfidf(kept, n).select("movie_id", "term", "weight").where(F.col("weight") > 0), vocab


@dataclass(frozen=True)
class Range:
    lo: float | None
    hi: float | None

    def scale(self, c):
        """(x − lo)/(hi − lo); 0 when the range is empty or the value is null."""
        if self.lo is None or self.hi is None or self.hi == self.lo:
            return F.lit(0.0)
        return F.coalesce((c - F.lit(self.lo)) / F.lit(self.hi - self.lo), F.lit(0.0))


def fit_vote_ranges(items: DataFrame) -> tuple[Range, Range]:
    """Min and max of vote_average and of ln(1 + vote_count) over items."""
    r = items.agg(
        F.min("vote_average").alias("a0"),
        F.max("vote_average").alias("a1"),
        F.min(F.log1p("vote_count")).alias("c0"),
        F.max(F.log1p("vote_count")).alias("c1"),
    ).first()
    return Range(r["a0"], r["a1"]), Range(r["c0"], r["c1"])


def fit_votes_and_categories(items: DataFrame, col: str = "release_year_bins") -> tuple[tuple[Range, Range], list[str | None]]:
    """Vote ranges and year categories from one aggregate pass.

    The distinct categories are gathered with ``collect_set``, which holds one
    entry per distinct bin label (a handful), plus a flag for null.
    """
    r = items.agg(
        F.min("vote_average").alias("a0"),
        F.max("vote_average").alias("a1"),
        F.min(F.log1p("vote_count")).alias("c0"),
        F.max(F.log1p("vote_count")).alias("c1"),
        F.collect_set(col).alias("cats"),
        F.max(F.col(col).isNull().cast("int")).alias("has_null"),
    ).first()
    cats: list[str | None] = sorted(r["cats"] or [])
    if r["has_null"]:
        cats.append(None)
    return (Range(r["a0"], r["a1"]), Range(r["c0"], r["c1"])), cats


def scale_votes(items: DataFrame, ranges: tuple[Range, Range] | None = None) -> DataFrame:
    """``movie_id, vote_avg_scaled, vote_count_scaled`` in [0, 1]."""
    avg_r, cnt_r = ranges or fit_vote_ranges(items)
    return items.select(
        "movie_id",
        avg_r.scale(F.col("vote_average")).alias("vote_avg_scaled"),
        cnt_r.scale(F.log1p("vote_count")).alias("vote_count_scaled"),
    )


def category_index(categories: list[str | None], col: str = "release_year_bins"):
    """Position of a value among the categories, null for a value not among them."""
    idx = F.lit(None).cast("int")
    for i, c in enumerate(categories):
        idx = F.when(F.col(col).eqNullSafe(F.lit(c)), F.lit(i)).otherwise(idx)
    return idx


def one_hot_year_bins(items: DataFrame, categories: list[str | None] | None = None) -> DataFrame:
    """``movie_id, category_index, category``: one category per item, none dropped.

    Without ``categories``, they are the distinct bins of the items, however
    many, in ascending order with null last. An item whose bin is not among
    given ``categories`` gets a null index (all zeros when encoded).
    """
    rows = items.select("movie_id", F.col("release_year_bins").alias("category"))
    if categories is not None:
        return rows.select("movie_id", category_index(categories, "category").alias("category_index"), "category")
    places = numbered(rows.select(F.col("category").alias("bin")).distinct(), [F.asc_nulls_last("bin")], "place")
    return rows.join(places, F.col("category").eqNullSafe(F.col("bin"))).select("movie_id", (F.col("place") - 1).cast("int").alias("category_index"), "category")
