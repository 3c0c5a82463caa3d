"""Genre imputation: fill missing genres with labels predicted from the overview.

The predictor is a multinomial Naive Bayes model over overview terms, fitted
and applied with joins and aggregates only:

* training rows are movies that have genres, one (movie, label) pair per
  distinct non-empty label; labels come only from this observed vocabulary;
* ``log P(term | label) = log((c + α) / (C_label + α·V))`` with c the term's
  count in the label's overviews, C_label their total and V the vocabulary
  size;
* a movie's score for a label is ``log P(label) + Σ tf·log P(term | label)``.
  Terms a label never saw share one default value, so the sum is the
  movie's length times that default plus a correction joined on the terms the
  label did see. The join per term touches at most one row per label.

A movie gets its best label and up to two more whose posterior probability
is at least ``min_share``. A movie without any known overview term gets
``Unknown``; the blocked-label filter then removes it.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import split_labels
from ..session import checkpoint_root
from . import features as fe

UNKNOWN = "Unknown"

#: Labels that are laid beside a movie at a time.
LABELS_AT_ONCE = 10_000


def _terms(movies: DataFrame, stop_words: list[str] | None) -> DataFrame:
    """(movie_id, term, tf) from the overview."""
    toks = fe.overview_tokens(movies.select("movie_id", F.coalesce(F.col("overview"), F.lit("")).alias("overview")), stop_words)
    return toks.groupBy("movie_id", "term").agg(F.count(F.lit(1)).alias("tf"))


def fit_naive_bayes(labelled: DataFrame, alpha: float = 1.0, stop_words: list[str] | None = None):
    """Fit on (movie_id, genres, overview) rows; returns (priors, term_scores, defaults) tables.

    priors: label, log_prior. defaults: label, log_unseen. term_scores: label,
    term, gain (log P(term|label) minus the label's unseen-term value).
    """
    labels = (
        labelled.select("movie_id", F.explode(split_labels(F.col("genres"))).alias("label"))
        .where(F.col("label") != "")
        .distinct()
    )
    n_docs = labelled.select("movie_id").distinct().count()
    priors = labels.groupBy("label").agg(F.log(F.count(F.lit(1)) / F.lit(float(max(n_docs, 1)))).alias("log_prior"))
    terms = _terms(labelled, stop_words)
    vocab = terms.select("term").distinct().count()
    counts = terms.join(labels, "movie_id").groupBy("label", "term").agg(F.sum("tf").alias("c"))
    totals = counts.groupBy("label").agg(F.sum("c").alias("total"))
    defaults = priors.join(totals, "label", "left").select(
        "label",
        F.log(F.lit(alpha) / (F.coalesce(F.col("total"), F.lit(0)) + F.lit(alpha * max(vocab, 1)))).alias("log_unseen"),
    )
    gains = counts.select("label", "term", (F.log(F.col("c") + F.lit(alpha)) - F.log(F.lit(alpha))).alias("gain"))
    return priors, gains, defaults


def _each_label(movies: DataFrame, labels: DataFrame, at_once: int) -> DataFrame:
    """Every movie with every row of ``labels``, which are packed into blocks of about ``at_once``.

    Each block is copied once for each shuffle partition, so that the movies
    that meet it spread over all tasks.
    """
    blocks = max(1, math.ceil(labels.count() / at_once))
    copies = int(movies.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = (
        labels.groupBy(F.pmod(F.xxhash64("label"), F.lit(blocks)).alias("block"))
        .agg(F.collect_list(F.struct(*labels.columns)).alias("labels"))
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    )
    dealt = movies.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("copy", F.pmod(F.xxhash64("movie_id"), F.lit(copies)))
    return dealt.join(packed, ["block", "copy"]).select(*movies.columns, F.inline("labels"))


def predict_labels(
    movies: DataFrame,
    model,
    max_labels: int = 3,
    min_share: float = 0.25,
    stop_words: list[str] | None = None,
    labels_at_once: int = LABELS_AT_ONCE,
) -> DataFrame:
    """``movie_id, genres``: '|'-joined predicted labels, or Unknown without known terms."""
    priors, gains, defaults = model
    terms = _terms(movies, stop_words)
    known = terms.join(gains.select("term").distinct(), "term", "left_semi")
    length = known.groupBy("movie_id").agg(F.sum("tf").alias("n"))
    base = _each_label(length, priors.join(defaults, "label"), labels_at_once).select(
        "movie_id", "label", (F.col("log_prior") + F.col("n") * F.col("log_unseen")).alias("s0")
    )
    corr = known.join(gains, "term").groupBy("movie_id", "label").agg(F.sum(F.col("tf") * F.col("gain")).alias("s1"))
    scores = base.join(corr, ["movie_id", "label"], "left").select(
        "movie_id", "label", (F.col("s0") + F.coalesce(F.col("s1"), F.lit(0.0))).alias("score")
    )
    w = Window.partitionBy("movie_id")
    ranked = (
        scores.withColumn("p", F.exp(F.col("score") - F.max("score").over(w)))
        .withColumn("p", F.col("p") / F.sum("p").over(w))
        .withColumn("rank", F.row_number().over(w.orderBy(F.desc("score"), F.asc("label"))))
        .where((F.col("rank") == 1) | ((F.col("rank") <= max_labels) & (F.col("p") >= min_share)))
    )
    picked = ranked.groupBy("movie_id").agg(
        F.concat_ws("|", F.transform(F.array_sort(F.collect_list(F.struct("rank", "label"))), lambda x: x["label"])).alias(
            "genres"
        )
    )
    return movies.select("movie_id").join(picked, "movie_id", "left").select(
        "movie_id", F.coalesce(F.col("genres"), F.lit(UNKNOWN)).alias("genres")
    )


def ask_predictor(movies: DataFrame, vocabulary: DataFrame, predictor: Callable[[pd.Series], pd.Series]) -> DataFrame:
    """``movie_id, genres`` from a predictor that answers batches of overviews with '|'-joined labels.

    Of each answer, the distinct labels found in ``vocabulary`` (``label``)
    stay, in their order; an answer without any becomes Unknown, and a null
    answer, which stands for a failed prediction, stays null. The answers are
    checkpointed, so that later steps do not ask again.
    """

    @F.pandas_udf("string")
    def answer(overviews: pd.Series) -> pd.Series:
        return predictor(overviews)

    checkpoint_root(movies.sparkSession)
    answers = movies.select("movie_id", F.trim(answer("overview"), F.lit(" \t\r\n")).alias("answer")).checkpoint()
    pieces = answers.select("movie_id", F.posexplode(F.array_distinct(split_labels(F.col("answer")))).alias("place", "label"))
    known = pieces.join(vocabulary, "label", "left_semi").groupBy("movie_id").agg(F.array_sort(F.collect_list(F.struct("place", "label"))).alias("labels"))
    genres = F.coalesce(F.array_join("labels.label", "|"), F.lit(UNKNOWN))
    return answers.join(known, "movie_id", "left").select("movie_id", F.when(F.col("answer").isNotNull(), genres).alias("genres"))


def impute_genres(
    catalog: DataFrame, stop_words: list[str] | None = None, predictor: Callable[[pd.Series], pd.Series] | None = None
) -> DataFrame:
    """``movie_id, genres, imputed``: catalog genres with the missing ones predicted.

    Movies with genres keep them verbatim (imputed false); the others get
    predicted labels or Unknown (imputed true). ``predictor`` stands in for
    the built-in model, for example to call a hosted one: it gets a batch of
    overviews and returns one text of '|'-joined labels for each, or null
    where it failed. Only labels that the catalog already uses are kept.
    """
    labelled = catalog.where(F.col("genres").isNotNull())
    missing = catalog.where(F.col("genres").isNull())
    if predictor is None:
        predicted = predict_labels(missing, fit_naive_bayes(labelled, stop_words=stop_words), stop_words=stop_words)
    else:
        labels = labelled.select(F.explode(split_labels(F.col("genres"))).alias("label")).where("label != ''").distinct()
        predicted = ask_predictor(missing, labels, predictor)
    kept = labelled.select("movie_id", "genres", F.lit(False).alias("imputed"))
    return kept.unionByName(predicted.select("movie_id", "genres", F.lit(True).alias("imputed")))


def patch_genres(catalog: DataFrame, imputed: DataFrame) -> DataFrame:
    """The catalog with predictions written back only where genres were null."""
    pred = imputed.where(F.col("imputed")).select("movie_id", F.col("genres").alias("_pred"))
    return catalog.join(pred, "movie_id", "left").withColumn("genres", F.coalesce(F.col("genres"), F.col("_pred"))).drop(
        "_pred"
    )
