"""Incremental ingestion of rating files and running aggregates over them.

Rating files land in a folder, either as Parquet files of raw lines (the
``rating_lines`` columns) or as the raw text files themselves. A rating file
may land as one Parquet file or in many parts, in any order. Two kinds of
streaming query run over them:

* **Ingestion** reads the landing folder with the file source. For each
  micro-batch it parses every rating file that the batch brings lines of, from
  all of the file's lines landed so far, because a line's movie is named
  further up in the file. The ratings are written to
  ``<ratings>/batch=<id>/run=<time>`` as the newest version of their files.
* **Running aggregates** read the ingested folder as a stream and keep partial
  counts and sums per rating file, as versions again. The current result adds
  up the newest partials. Late ratings with old dates still count.

Only the newest version of a rating file counts. So a batch that runs again
after a stop, or a further part of a file, neither repeats nor loses a rating,
and no written file is ever changed or removed. The checkpoint records which
files were taken, so a restart resumes where the last committed batch ended.
Files are taken whatever their timestamps say; none is skipped for its age.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.labels import split_labels
from ..plans.inputs import parse_ratings
from ..sources.raw_files import number_tagged_lines

#: The file source skips files this much older than the newest one.
ANY_AGE = "36500d"
RATING_LINES_SCHEMA = "line_id BIGINT, file_name STRING, line_no BIGINT, line STRING"
VERSION_SCHEMA = "file_name STRING, batch BIGINT, run BIGINT"
RATINGS_SCHEMA = (
    "movie_id BIGINT, customer_id BIGINT, rating INT, month INT, year INT, weekday INT, is_weekday BOOLEAN, rated_on DATE, " + VERSION_SCHEMA
)


def _files_in(batch: DataFrame) -> list[str]:
    """Names of the rating files a micro-batch has rows of."""
    return [r.file_name for r in batch.select("file_name").distinct().collect()]


def _write_versions(rows: DataFrame, files: Sequence[str], out: str, batch_id: int) -> None:
    """Write ``rows`` as the newest version of the rating files ``files``.

    Each file also gets a row that holds only its name, so that a version
    without any other rows replaces the older ones too.
    """
    names = rows.sparkSession.createDataFrame([(name,) for name in files], "file_name STRING")
    rows.unionByName(names, allowMissingColumns=True).write.parquet(f"{out.rstrip('/')}/batch={batch_id}/run={time.time_ns()}")


def _newest_versions(versions: DataFrame, value: str) -> DataFrame:
    """Rows of each rating file's newest version; ``value`` is a column that only the name rows leave null.

    Every version has a name row, so these alone tell which is the newest. There
    is one for each rating file, which is little enough to send to all tasks:
    the other rows are kept or dropped where they are read.
    """
    names = versions.where(F.col(value).isNull())
    newest = names.groupBy("file_name").agg(F.max(F.struct("batch", "run")).alias("newest")).select("file_name", "newest.*")
    return versions.where(F.col(value).isNotNull()).join(F.broadcast(newest), ["file_name", "batch", "run"], "left_semi")


def ingest_ratings(
    spark: SparkSession,
    landing: str,
    catalog: DataFrame,
    ratings_out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingestion query; with ``available_now`` it stops once the landed files are done.

    Parts of a rating file have to stay in the landing folder until all have
    arrived. Of the other files there, only the footers are read again.
    """
    ids = catalog.select("movie_id")
    reader = spark.readStream.schema(RATING_LINES_SCHEMA).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    arrived = reader.parquet(landing).select("file_name")  # the lines are read with those that landed earlier

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = _files_in(batch)
        landed = spark.read.schema(RATING_LINES_SCHEMA).parquet(landing).where(F.col("file_name").isin(files))
        _write_versions(parse_ratings(landed, ids, keep=("file_name",), dated=True), files, ratings_out, batch_id)

    writer = arrived.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingest_rating_text_files(
    spark: SparkSession,
    landing: str,
    catalog: DataFrame,
    ratings_out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """As ``ingest_ratings`` for raw rating text files, each landing whole in ``landing``.

    Each micro-batch numbers its files' lines split by split (see
    ``cinerank.sources.raw_files``) and parses them like the batch job.
    """
    ids = catalog.select("movie_id")
    reader = spark.readStream.format("text").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.load(landing).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        ratings = parse_ratings(number_tagged_lines(batch), ids, keep=("file_name",), dated=True)
        _write_versions(ratings, _files_in(batch), ratings_out, batch_id)

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, ratings_out: str) -> DataFrame:
    """The ingested ratings table."""
    versions = spark.read.schema(RATINGS_SCHEMA).parquet(ratings_out)
    return _newest_versions(versions, "movie_id").drop("rated_on", "file_name", "batch", "run")


def _start_partials(
    spark: SparkSession, ratings_out: str, summarise: Callable[[DataFrame], DataFrame], out: str, checkpoint: str,
    max_files_per_trigger: int | None, available_now: bool,
) -> StreamingQuery:
    """Keep ``summarise`` of each rating file current; it groups by ``file_name`` and its own keys."""
    reader = spark.readStream.schema(RATINGS_SCHEMA).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def handle(rows: DataFrame, batch_id: int) -> None:
        files = _files_in(rows)
        versions = spark.read.schema(RATINGS_SCHEMA).parquet(ratings_out).where(F.col("file_name").isin(files))
        _write_versions(summarise(_newest_versions(versions, "movie_id")), files, out, batch_id)

    writer = reader.parquet(ratings_out).select("file_name").writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def monthly_counts_stream(
    spark: SparkSession, ratings_out: str, out: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Running count and sum of ratings per (year, month) of the rating date."""

    def summarise(ratings: DataFrame) -> DataFrame:
        return ratings.groupBy("file_name", "year", "month").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("bigint")).alias("s"))

    return _start_partials(spark, ratings_out, summarise, out, checkpoint, max_files_per_trigger, available_now)


def user_activity_stream(
    spark: SparkSession, ratings_out: str, out: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Running number of ratings per customer."""

    def summarise(ratings: DataFrame) -> DataFrame:
        return ratings.groupBy("file_name", "customer_id").agg(F.count(F.lit(1)).alias("ratings_count"))

    return _start_partials(spark, ratings_out, summarise, out, checkpoint, max_files_per_trigger, available_now)


def genre_stats_stream(
    spark: SparkSession, ratings_out: str, catalog: DataFrame, out: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Running count, sum and sum of squares of ratings per genre label (fixed catalog)."""
    genres = catalog.where(F.col("genres").isNotNull()).select("movie_id", F.explode(split_labels(F.col("genres"))).alias("genre"))
    r = F.col("rating").cast("bigint")

    def summarise(ratings: DataFrame) -> DataFrame:
        per_movie = ratings.groupBy("file_name", "movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum(r).alias("s"), F.sum(r * r).alias("ss"))
        return per_movie.join(genres, "movie_id").groupBy("file_name", "genre").agg(*[F.sum(c).alias(c) for c in ("n", "s", "ss")])

    return _start_partials(spark, ratings_out, summarise, out, checkpoint, max_files_per_trigger, available_now)


def weekly_counts_stream(
    spark: SparkSession, ratings_out: str, out: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Running number of ratings per movie and week (from Monday) of the rating date."""

    def summarise(ratings: DataFrame) -> DataFrame:
        week = F.date_sub("rated_on", F.weekday("rated_on")).alias("week_start")
        return ratings.where("rated_on IS NOT NULL").groupBy("file_name", week, "movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))

    return _start_partials(spark, ratings_out, summarise, out, checkpoint, max_files_per_trigger, available_now)


def current_totals(spark: SparkSession, out: str, keys: list[str], sums: list[str], schema: str) -> DataFrame:
    """The aggregate's current result: the newest partials of all rating files added up per key."""
    partials = _newest_versions(spark.read.schema(f"{schema}, {VERSION_SCHEMA}").parquet(out), sums[0])
    return partials.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])


def monthly_counts(spark: SparkSession, out: str) -> DataFrame:
    """``year, month, n_ratings, avg_rating`` from the monthly partials."""
    st = current_totals(spark, out, ["year", "month"], ["n", "s"], "year INT, month INT, n BIGINT, s BIGINT")
    return st.select("year", "month", F.col("n").alias("n_ratings"), (F.col("s") / F.col("n")).alias("avg_rating"))


def user_activity(spark: SparkSession, out: str) -> DataFrame:
    """``customer_id, ratings_count`` from the activity partials."""
    return current_totals(spark, out, ["customer_id"], ["ratings_count"], "customer_id BIGINT, ratings_count BIGINT")


def genre_stats(spark: SparkSession, out: str) -> DataFrame:
    """``genre, count, avg_rating, std_rating`` (population) from the genre partials."""
    st = current_totals(spark, out, ["genre"], ["n", "s", "ss"], "genre STRING, n BIGINT, s BIGINT, ss BIGINT")
    n = F.col("n").cast("double")
    var = (F.col("ss").cast("double") - F.col("s").cast("double") * F.col("s").cast("double") / n) / n
    return st.select(
        "genre",
        F.col("n").alias("count"),
        (F.col("s") / F.col("n")).alias("avg_rating"),
        F.sqrt(F.greatest(var, F.lit(0.0))).alias("std_rating"),
    )


def trending_movies(spark: SparkSession, out: str, catalog: DataFrame, top_n: int = 10) -> DataFrame:
    """The movies whose ratings rose most in each week, from the weekly partials.

    ``week_start, rank, movie_id, title, n_ratings, rise``; ``rise`` compares
    with the week before, where a movie without ratings counts as zero. Late
    ratings change their own week and the rise of the next one.
    """
    weeks = current_totals(spark, out, ["week_start", "movie_id"], ["n_ratings"], "week_start DATE, movie_id BIGINT, n_ratings BIGINT")
    earlier = Window.partitionBy("movie_id").orderBy("week_start")
    follows = F.lag("week_start").over(earlier) == F.date_sub("week_start", 7)
    rise = F.col("n_ratings") - F.when(follows, F.lag("n_ratings").over(earlier)).otherwise(0)
    best = Window.partitionBy("week_start").orderBy(F.desc("rise"), "movie_id")
    ranked = weeks.withColumn("rise", rise).where("rise > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_n)
    return ranked.join(catalog.select("movie_id", "title"), "movie_id").select("week_start", "rank", "movie_id", "title", "n_ratings", "rise")
