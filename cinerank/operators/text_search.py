"""Word search over movies with BM25 scores kept in an inverted index.

The index has one row per word, movie and field with the score that the word
adds, so a request is a join and a sum. Its rows are sorted by word, and a
search reads only the parts of the files that may hold the requested words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{Nd}_]+"
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words_of(text: Column) -> Column:
    """The lower-cased runs of letters, digits and underscores; empty for null."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(WORD), 0), F.array().cast("array<string>"))


def build_index(movies: DataFrame, fields: tuple[str, ...] = ("title", "overview"), id_col: str = "movie_id") -> DataFrame:
    """``word, movie_id, title, weight``: what each word of a movie adds to the score of a request that has it.

    Each field is scored by itself, against its own mean length; the weights
    of a word found in several fields are added up.
    """
    movies = movies.where(F.col(id_col).isNotNull())
    sizes = movies.agg(F.count(F.lit(1)).alias("movies"), *[F.avg(F.size(words_of(F.col(f)))).alias(f) for f in fields]).first()
    found = None
    for field in fields:
        words = movies.select(F.col(id_col).alias("movie_id"), words_of(F.col(field)).alias("words"))
        counts = words.select("movie_id", F.size("words").alias("length"), F.explode("words").alias("word")).groupBy("movie_id", "word").agg(
            F.count(F.lit(1)).alias("tf"), F.first("length").alias("length")
        )
        holding = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
        rarity = F.log(1 + (sizes.movies - F.col("df") + 0.5) / (F.col("df") + 0.5))
        spread = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(sizes[field] or 1.0))
        weighted = counts.join(holding, "word").select("word", "movie_id", (rarity * (SATURATION + 1) * F.col("tf") / (F.col("tf") + spread)).alias("weight"))
        found = weighted if found is None else found.unionByName(weighted)
    index = found.groupBy("word", "movie_id").agg(F.sum("weight").alias("weight"))
    titles = movies.select(F.col(id_col).alias("movie_id"), "title")
    return index.join(titles, "movie_id").select("word", "movie_id", "title", "weight").repartitionByRange("word", "movie_id").sortWithinPartitions("word", "movie_id")


def search(index: DataFrame, requests: DataFrame, text_col: str = "title", top_n: int = 10) -> DataFrame:
    """``query_id, rank, movie_id, title, score``: the movies that best match each request's distinct words.

    Requests with the same words are answered once. Requests without words,
    or whose words no movie has, get no rows.
    """
    asked = requests.select("query_id", F.array_sort(F.array_distinct(words_of(F.col(text_col)))).alias("words")).where(F.size("words") > 0)
    hits = asked.select("words").distinct().select("words", F.explode("words").alias("word")).join(index, "word")
    scored = hits.groupBy("words", "movie_id").agg(F.sum("weight").alias("score"), F.first("title").alias("title"))
    best = Window.partitionBy("words").orderBy(F.round("score", 9).desc(), "movie_id")
    ranked = scored.where("score > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_n)
    return asked.join(ranked, "words").select("query_id", "rank", "movie_id", "title", "score")
