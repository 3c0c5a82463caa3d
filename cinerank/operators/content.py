"""Content-based recommendation over the five item feature blocks.

For block b, ``u_b(i)`` is item i's block scaled to unit length (all zeros if
the block is all zeros), and

    sim(i, j) = Σ_b w_b · u_b(i)·u_b(j).

A one-value block (the two vote features) therefore scores 1 when both
values are positive and 0 otherwise: vote magnitudes do not matter, only
presence. Weights are not normalised.

The score is linear in each side, so with ``U(i)`` the concatenated unit
blocks and ``W`` the weights spread over positions, ``sim(i, j) = (W∘U(i))·U(j)``.
A customer's mean similarity to their history H is then
``(W∘mean_{i∈H} U(i))·U(j)``: one profile vector per customer replaces the
history × catalog join.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root
from . import features as fe
from .similarity import DEFAULT_BLOCK_ROWS, all_pair_block_scores, top_k_neighbours

DEFAULT_WEIGHTS = {"genre": 0.3, "overview": 0.3, "vote_avg": 0.2, "vote_count": 0.1, "year": 0.1}

#: Vector values that one side of a search brings to a task.
BLOCK_VALUES = 16_000_000


def merge_weights(current: dict[str, float], update: dict[str, float]) -> dict[str, float]:
    """Replace the named blocks' weights and keep the others; unknown keys have no effect."""
    out = dict(current)
    for k, v in update.items():
        if k in out:
            out[k] = float(v)
    return out


def _zeros(n):
    return F.array_repeat(F.lit(0.0), n)


def _laid_out(entries: str, width: int):
    """An array of ``width`` values from (place, value) entries in order of place, 0 elsewhere."""

    def with_gap(entry, i):
        before = F.when(i > 0, F.try_element_at(entries, F.greatest(i, F.lit(1)))["place"]).otherwise(-1)
        return F.concat(_zeros(entry["place"] - before - 1), F.array(entry["value"]))

    filled = F.flatten(F.transform(entries, with_gap))
    return F.concat(filled, _zeros(F.lit(width) - F.size(filled)))


def _tfidf_block(tokens: DataFrame, vocab: list[str], idf: dict[str, float]) -> DataFrame:
    """``movie_id, block``: unit-length TF-IDF of (movie_id, term) rows, laid out over ``vocab``."""
    places = [(i, t, float(idf[t])) for i, t in enumerate(vocab)]
    terms = tokens.sparkSession.createDataFrame(places, "place INT, term STRING, idf DOUBLE")
    tf = tokens.groupBy("movie_id", "term").agg(F.count(F.lit(1)).alias("tf")).join(terms, "term")
    entry = F.struct("place", (F.col("tf") * F.col("idf")).alias("value"))
    entries = tf.groupBy("movie_id").agg(F.array_sort(F.collect_list(entry)).alias("entries"))
    norm = F.sqrt(F.aggregate("entries", F.lit(0.0), lambda total, e: total + e["value"] * e["value"]))
    scaled = F.zip_with("entries", F.array_repeat(norm, F.size("entries")), lambda e, n: F.struct(e["place"].alias("place"), (e["value"] / n).alias("value")))
    unit = entries.select("movie_id", scaled.alias("entries"))
    return unit.select("movie_id", _laid_out("entries", len(vocab)).alias("block"))


@dataclass(frozen=True)
class ContentModel:
    """Item feature blocks plus the fitted state that produced them.

    ``items`` has movie_id, title and one array<double> column per block.
    """

    items: DataFrame
    genre_vocab: list[str]
    genre_idf: dict[str, float]
    overview_vocab: list[str]
    overview_idf: dict[str, float]
    vote_avg_range: fe.Range
    vote_count_range: fe.Range
    year_categories: list[str | None]
    n_items: int
    weights: dict[str, float] = field(default_factory=lambda: dict(DEFAULT_WEIGHTS))

    @property
    def widths(self) -> dict[str, int]:
        return {
            "genre": len(self.genre_vocab),
            "overview": len(self.overview_vocab),
            "vote_avg": 1,
            "vote_count": 1,
            "year": len(self.year_categories),
        }

    def offsets(self) -> list[tuple[str, int, int]]:
        out, pos = [], 0
        for b in fe.BLOCKS:
            w = self.widths[b]
            out.append((b, pos, pos + w))
            pos += w
        return out

    def position_weights(self, weights: dict[str, float] | None = None) -> list[float]:
        w = self.weights if weights is None else weights
        return [float(w.get(b, 0.0)) for b, lo, hi in self.offsets() for _ in range(hi - lo)]

    @property
    def block_rows(self) -> int:
        """Vectors that meet in one task of a search: fewer when they are wide."""
        return max(1, min(DEFAULT_BLOCK_ROWS, BLOCK_VALUES // max(1, sum(self.widths.values()))))

    def with_weights(self, update: dict[str, float]) -> "ContentModel":
        return replace(self, weights=merge_weights(self.weights, update))

    def unit_vectors(self) -> DataFrame:
        """``movie_id, title, vec``: the concatenation of each block scaled to unit length."""

        def unit(c: str):
            norm = F.sqrt(F.aggregate(F.col(c), F.lit(0.0), lambda acc, x: acc + x * x))
            # A norm within the lambda would be computed anew for each value.
            return F.zip_with(c, F.array_repeat(norm, F.size(c)), lambda x, n: F.when(n > 0, x / n).otherwise(0.0))

        vec = F.concat(*[unit(b) for b in fe.BLOCKS])
        return self.items.select("movie_id", "title", vec.alias("vec"))


def encode_items(model: ContentModel, items: DataFrame, stop_words: list[str] | None = None) -> DataFrame:
    """The model's feature blocks for any movies, laid out like ``model.items``.

    ``items`` holds the columns of ``distinct_items``, one row per movie. New
    movies are encoded with the fitted vocabularies, ranges and categories:
    terms and year bins the model has not seen count for nothing.
    """
    genre = _tfidf_block(fe.genre_tokens(items), model.genre_vocab, model.genre_idf)
    overview = _tfidf_block(fe.overview_tokens(items, stop_words), model.overview_vocab, model.overview_idf)
    categories = items.sparkSession.createDataFrame(list(enumerate(model.year_categories)), "category INT, bin STRING")
    width = len(model.year_categories)
    year = F.concat(_zeros(F.col("category")), F.array(F.lit(1.0)), _zeros(F.lit(width - 1) - F.col("category")))
    # New movies may all lack a year; a null-safe join would then compare every row with every category.
    unknown = F.lit(model.year_categories.index(None) if None in model.year_categories else None).cast("int")
    known = categories.where(F.col("bin").isNotNull()).withColumnRenamed("category", "known")
    return (
        items.join(known, F.col("release_year_bins") == F.col("bin"), "left")
        .withColumn("category", F.when(F.col("release_year_bins").isNull(), unknown).otherwise(F.col("known")))
        .join(genre.withColumnRenamed("block", "genre"), "movie_id", "left")
        .join(overview.withColumnRenamed("block", "overview_terms"), "movie_id", "left")
        .select(
            "movie_id",
            "title",
            F.coalesce("genre", _zeros(len(model.genre_vocab))).alias("genre"),
            F.coalesce("overview_terms", _zeros(len(model.overview_vocab))).alias("overview"),
            F.array(model.vote_avg_range.scale(F.col("vote_average"))).alias("vote_avg"),
            F.array(model.vote_count_range.scale(F.log1p("vote_count"))).alias("vote_count"),
            F.coalesce(year, _zeros(width)).alias("year"),
        )
    )


def build_content_model(items: DataFrame, max_features: int = 30, stop_words: list[str] | None = None) -> ContentModel:
    """Fit the encoders over ``items`` (distinct movies) and lay out the five blocks.

    The items are read by several fitting passes, so they are checkpointed
    once to the shared folder first.
    """
    checkpoint_root(items.sparkSession)
    items = items.checkpoint()
    n = items.count()
    genre_idf = fe.fit_idf(fe.genre_tokens(items), n)
    tokens = fe.overview_tokens(items, stop_words)
    vocab = sorted(fe.top_terms(tokens, max_features))
    ranges, categories = fe.fit_votes_and_categories(items)
    model = ContentModel(
        items=items,
        genre_vocab=sorted(genre_idf),
        genre_idf=genre_idf,
        overview_vocab=vocab,
        overview_idf=fe.fit_idf(tokens.where(F.col("term").isin(vocab)), n),
        vote_avg_range=ranges[0],
        vote_count_range=ranges[1],
        year_categories=categories,
        n_items=n,
    )
    return replace(model, items=encode_items(model, items, stop_words))


def resolve_titles(title_queries: DataFrame, items: DataFrame) -> DataFrame:
    """``query_id, src_id`` for requests whose title equals an item's title exactly."""
    return title_queries.where(F.col("title").isNotNull()).join(
        items.select(F.col("movie_id").alias("src_id"), "title"), "title", "inner"
    ).select("query_id", "src_id")


def _sources(model: ContentModel, queries: DataFrame) -> DataFrame:
    """Distinct source items of ``queries`` with their unit vectors."""
    vecs = model.unit_vectors().select(F.col("movie_id").alias("src_id"), "vec")
    return queries.select("src_id").distinct().join(vecs, "src_id")


def block_similarity(model: ContentModel, queries: DataFrame) -> DataFrame:
    """``query_id, src_id, dst_id`` and the five block cosines, for every item."""
    dst = model.unit_vectors().select(F.col("movie_id").alias("dst_id"), "vec")
    pairs = all_pair_block_scores(_sources(model, queries), dst, ["src_id"], model.offsets())
    return queries.join(pairs, "src_id").select("query_id", "src_id", "dst_id", *fe.BLOCKS)


def weighted_similarity(model: ContentModel, queries: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``query_id, src_id, dst_id, score``: weighted sum of the block cosines."""
    w = model.weights if weights is None else weights
    score = sum((F.lit(float(w.get(b, 0.0))) * F.col(b) for b in fe.BLOCKS), F.lit(0.0))
    return block_similarity(model, queries).select("query_id", "src_id", "dst_id", score.alias("score"))


def similar_items(model: ContentModel, queries: DataFrame, top_n: int = 10, weights: dict[str, float] | None = None) -> DataFrame:
    """``query_id, src_id, rank, movie_id, title, score``: nearest items to each request's movie.

    The movie itself is excluded by id; ties go to the smaller movie id.
    Each distinct source is scored once and shared by its requests.
    """
    dst = model.unit_vectors().select(F.col("movie_id").alias("dst_id"), "vec")
    src = _sources(model, queries).withColumn("self_id", F.col("src_id"))
    top = top_k_neighbours(src, dst, top_n, ["src_id"], self_col="self_id", weights=model.position_weights(weights), block_rows=model.block_rows)
    titles = model.items.select(F.col("movie_id").alias("dst_id"), "title")
    return (
        queries.join(top, "src_id")
        .join(titles, "dst_id", "left")
        .select("query_id", "src_id", "rank", F.col("dst_id").alias("movie_id"), "title", "score")
    )


def similar_items_all(model: ContentModel, top_n: int = 10, weights: dict[str, float] | None = None) -> DataFrame:
    """``src_id, rank, movie_id, score``: the nearest items of every item."""
    vecs = model.unit_vectors()
    dst = vecs.select(F.col("movie_id").alias("dst_id"), "vec")
    src = vecs.select(F.col("movie_id").alias("src_id"), "vec").withColumn("self_id", F.col("src_id"))
    top = top_k_neighbours(src, dst, top_n, ["src_id"], self_col="self_id", weights=model.position_weights(weights), block_rows=model.block_rows)
    return top.select("src_id", "rank", F.col("dst_id").alias("movie_id"), "score")


def nearest_to_new(model: ContentModel, encoded: DataFrame, top_n: int = 10) -> DataFrame:
    """``line_no, new_title, rank, movie_id, title, score``: the model's items nearest to new movies.

    ``encoded`` comes from ``encode_items``, with line numbers as ids. Votes
    below the fitted range are negative, so they count against an item's.
    """
    new = replace(model, items=encoded).unit_vectors().select(F.col("movie_id").alias("line_no"), "vec")
    dst = model.unit_vectors().select(F.col("movie_id").alias("dst_id"), "vec")
    top = top_k_neighbours(new, dst, top_n, ["line_no"], weights=model.position_weights(), block_rows=model.block_rows)
    titles = model.items.select(F.col("movie_id").alias("dst_id"), "title")
    return (
        top.join(encoded.select(F.col("movie_id").alias("line_no"), F.col("title").alias("new_title")), "line_no")
        .join(titles, "dst_id")
        .select("line_no", "new_title", "rank", F.col("dst_id").alias("movie_id"), "title", "score")
    )


def user_profiles(model: ContentModel, history: DataFrame) -> DataFrame:
    """``customer_id, vec``: the mean unit vector over each customer's distinct history.

    The mean is MLlib's vector Summarizer, an aggregate with map-side
    combining, so a very active customer never gathers in one place.
    """
    vecs = model.unit_vectors().select("movie_id", array_to_vector("vec").alias("v"))
    joined = history.select("customer_id", "movie_id").join(vecs, "movie_id")
    return joined.groupBy("customer_id").agg(Summarizer.mean(F.col("v")).alias("m")).select(
        "customer_id", vector_to_array("m").alias("vec")
    )


def content_recommend(
    model: ContentModel, history: DataFrame, customers: DataFrame, top_n: int = 10, weights: dict[str, float] | None = None
) -> DataFrame:
    """``customer_id, rank, movie_id, title, score``: unseen items by mean similarity to history.

    Rating values and repeats do not matter. Customers without history get
    no rows.
    """
    hist = history.join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
    prof = user_profiles(model, hist)
    dst = model.unit_vectors().select(F.col("movie_id").alias("dst_id"), "vec")
    seen = hist.select("customer_id", F.col("movie_id").alias("dst_id"))
    top = top_k_neighbours(
        prof, dst, top_n, ["customer_id"], seen=seen, seen_key="customer_id", weights=model.position_weights(weights), block_rows=model.block_rows
    )
    titles = model.items.select(F.col("movie_id").alias("dst_id"), "title")
    return top.join(titles, "dst_id", "left").select(
        "customer_id", "rank", F.col("dst_id").alias("movie_id"), "title", "score"
    )


def feature_agreement(model: ContentModel, history: DataFrame, customers: DataFrame, top_n: int = 5) -> DataFrame:
    """``feature, agreement`` per block: the mean top-N score that block alone gives each customer.

    For each block the weights are 1 for it and 0 elsewhere. A customer's
    value is the mean of their top-N unseen scores; the block's agreement is
    the mean over customers who got any, or 0.0 if none did. All five blocks
    are scored in one pass: the source rows are (customer, block) pairs.
    """
    hist = history.join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
    prof = user_profiles(model, hist)
    width = model.offsets()[-1][2]
    masks = F.array(
        *[
            F.struct(
                F.lit(f"{b}_only").alias("feature"),
                F.array(*[F.lit(1.0 if lo <= p < hi else 0.0) for p in range(width)]).alias("mask"),
            )
            for b, lo, hi in model.offsets()
        ]
    )
    src = prof.select("customer_id", "vec", F.explode(masks).alias("m")).select(
        "customer_id", F.col("m.feature").alias("feature"), F.zip_with("vec", "m.mask", lambda a, m: a * m).alias("vec")
    )
    dst = model.unit_vectors().select(F.col("movie_id").alias("dst_id"), "vec")
    seen = hist.select("customer_id", F.col("movie_id").alias("dst_id"))
    top = top_k_neighbours(src, dst, top_n, ["customer_id", "feature"], seen=seen, seen_key="customer_id", block_rows=model.block_rows)
    per_user = top.groupBy("customer_id", "feature").agg(F.avg("score").alias("s"))
    got = per_user.groupBy("feature").agg(F.avg("s").alias("agreement"))
    names = history.sparkSession.createDataFrame([(f"{b}_only",) for b in fe.BLOCKS], "feature STRING")
    return names.join(got, "feature", "left").select(
        "feature", F.coalesce(F.col("agreement"), F.lit(0.0)).alias("agreement")
    )


def weights_from_agreement(agreement: DataFrame, current: dict[str, float] | None = None) -> dict[str, float]:
    """Block weights proportional to agreement, summing to one; the current weights if all are 0."""
    got = {r["feature"]: float(r["agreement"] or 0.0) for r in agreement.collect()}
    vals = {b: got.get(f"{b}_only", 0.0) for b in fe.BLOCKS}
    total = sum(vals.values())
    if total == 0:
        return dict(current or DEFAULT_WEIGHTS)
    return {b: v / total for b, v in vals.items()}


def weights_frame(spark: SparkSession, weights: dict[str, float]) -> DataFrame:
    return spark.createDataFrame([(b, float(weights[b])) for b in fe.BLOCKS], "feature STRING, weight DOUBLE")
