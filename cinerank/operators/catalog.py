"""Catalog cleaning: titles joined to details, deduplicated, filtered and binned.

The steps, in the order the preparation job applies them:

1. inner join on exactly equal, non-null title (year ignored);
2. per title keep the pair with the smallest title line, then details line;
3. drop pairs without a release year or an overview;
4. drop pairs whose genres mention a blocked label (null genres stay);
5. give each kept movie an equal-width release-year bin.

Step 2 is done by deduplicating each side per title *before* the join: the
first title line and the first details line of a title are chosen
independently, so the result equals "join, then keep first", but a title that
repeats on both sides never multiplies into a many-to-many join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.binning import bin_labels, label_of, left_closed_bin, linear_edges
from ..functions.labels import mentions_blocked
from ..session import checkpoint_root
from ..sources.details import DETAIL_COLUMNS, coerce_numbers

# Columns of a joined catalog row (step 2 onwards), in report order.
JOINED_COLUMNS = (
    "movie_id",
    "release_year",
    "title",
    "genres",
    "overview",
    "vote_average",
    "vote_count",
    "popularity",
    "budget",
    "production_companies",
    "production_countries",
)

# Columns of the final catalog.
CATALOG_COLUMNS = (
    "movie_id",
    "title",
    "genres",
    "popularity",
    "vote_average",
    "vote_count",
    "overview",
    "release_year_bins",
)


def join_on_title(titles: DataFrame, details: DataFrame) -> DataFrame:
    """Every (title line, details line) pair with exactly equal non-null titles.

    Columns: title_line, detail_line, movie_id, release_year, title. A title
    on 2 title lines and 3 details rows gives 6 rows.
    """
    t = titles.where(F.col("title").isNotNull()).select(
        F.col("line_no").alias("title_line"), "movie_id", "release_year", "title"
    )
    d = details.where(F.col("title").isNotNull()).select(F.col("line_no").alias("detail_line"), "title")
    return t.join(d, "title", "inner").select("title_line", "detail_line", "movie_id", "release_year", "title")


def _first_title_lines(titles: DataFrame) -> DataFrame:
    """Per non-null title, its first title line with that line's id and year.

    The first line number per title is a narrow hash aggregate; the line's
    fields are joined back on the line number, so no wide row is sorted.
    """
    t = titles.where(F.col("title").isNotNull())
    first = t.groupBy("title").agg(F.min("line_no").alias("title_line"))
    return first.join(
        t.select(F.col("line_no").alias("title_line"), "movie_id", "release_year"), "title_line"
    ).select("title", "title_line", "movie_id", "release_year")


def _first_detail_rows(details: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Per non-null title, its first details row with the requested columns.

    As for titles: the first line per title is found on (title, line_no) only,
    then the row, overview and all, is joined back on its line number.
    """
    others = [c for c in columns if c != "title"]
    d = details.where(F.col("title").isNotNull())
    first = d.groupBy("title").agg(F.min("line_no").alias("detail_line"))
    return first.join(d.select(F.col("line_no").alias("detail_line"), *others), "detail_line").select(
        "title", "detail_line", *others
    )


def keep_first_title(titles: DataFrame, details: DataFrame) -> DataFrame:
    """One matched pair per title: smallest title line, then smallest details line.

    Columns: title, title_line, detail_line, movie_id, release_year.
    """
    first_t = _first_title_lines(titles)
    first_d = _first_detail_rows(details, ("title",))
    return first_t.join(first_d, "title", "inner").select(
        "title", "title_line", "detail_line", "movie_id", "release_year"
    )


def matched_catalog(titles: DataFrame, details: DataFrame) -> DataFrame:
    """Step 2 rows with every details column attached (numbers as doubles).

    ``details`` is text as read; the four number columns are coerced here.
    Columns: title_line, detail_line and ``JOINED_COLUMNS`` plus original_title.
    """
    num = coerce_numbers(details)
    first_t = _first_title_lines(titles)
    first_d = _first_detail_rows(num, DETAIL_COLUMNS)
    return first_t.join(first_d, "title", "inner")


def drop_incomplete(matched: DataFrame) -> DataFrame:
    """Step 3: keep rows with both a release year and an overview."""
    return matched.where(F.col("release_year").isNotNull() & F.col("overview").isNotNull())


def drop_blocked_genres(df: DataFrame, col: str = "genres") -> DataFrame:
    """Step 4: drop rows whose genres mention a blocked label; null genres stay."""
    return df.where(~mentions_blocked(F.col(col)))


@dataclass(frozen=True)
class YearBinning:
    """Fitted equal-width release-year bins: edges and their labels."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]
    closed_edges: bool = True

    @classmethod
    def fit(cls, movies: DataFrame, col: str = "release_year", bins: int = 8, closed_edges: bool = True) -> "YearBinning":
        row = movies.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
        if row is None or row["lo"] is None:
            return cls((), (), closed_edges)
        lo, hi = float(row["lo"]), float(row["hi"])
        if lo == hi:
            return cls((lo, hi), (f"{int(lo)}-{int(hi)}",), True)
        edges = linear_edges(lo, hi, bins)
        return cls(tuple(edges), tuple(bin_labels(edges)), closed_edges)

    def bin_column(self, c):
        if not self.edges:
            return F.lit(None).cast("int")
        if len(self.labels) == 1 and self.edges[0] == self.edges[1]:
            return F.when(c == F.lit(self.edges[0]), F.lit(0))
        return left_closed_bin(c.cast("double"), list(self.edges), last_closed=self.closed_edges)

    def label_column(self, bin_col):
        if not self.labels:
            return F.lit(None).cast("string")
        return label_of(bin_col, list(self.labels))


def year_bins(movies: DataFrame, bins: int = 8, closed_edges: bool = True) -> DataFrame:
    """``movie_id, release_year, bin, label`` for cleaned movies.

    Edges split [min, max] of the movies' years into ``bins`` equal parts;
    bin k holds e_k ≤ year < e_{k+1}, and the last bin also holds the
    maximum unless ``closed_edges`` is false.
    """
    fit = YearBinning.fit(movies, bins=bins, closed_edges=closed_edges)
    b = fit.bin_column(F.col("release_year"))
    return movies.select("movie_id", "release_year", b.alias("bin")).withColumn(
        "label", fit.label_column(F.col("bin"))
    )


def with_year_labels(cleaned: DataFrame, fit: YearBinning | None = None) -> DataFrame:
    """Step 5: the catalog's columns, with release years as bin labels."""
    fit = fit or YearBinning.fit(cleaned)
    label = fit.label_column(fit.bin_column(F.col("release_year")))
    return cleaned.select(*[c for c in CATALOG_COLUMNS if c != "release_year_bins"], label.alias("release_year_bins"))


@dataclass(frozen=True)
class CatalogStages:
    """The catalog at each cleaning stage."""

    joined: DataFrame
    complete: DataFrame
    cleaned: DataFrame
    final: DataFrame
    binning: YearBinning


def catalog_stages(titles: DataFrame, details: DataFrame, bins: int = 8, closed_edges: bool = True) -> CatalogStages:
    """Run steps 1 to 5 over parsed titles and details-as-text.

    The matched rows (one per title) feed the bin fitting, every later stage
    and the stage reports, so they are computed once and checkpointed to the
    shared folder.
    """
    checkpoint_root(titles.sparkSession)
    joined = matched_catalog(titles, details).checkpoint()
    complete = drop_incomplete(joined)
    cleaned = drop_blocked_genres(complete)
    fit = YearBinning.fit(cleaned, bins=bins, closed_edges=closed_edges)
    return CatalogStages(joined, complete, cleaned, with_year_labels(cleaned, fit), fit)


def build_catalog(titles: DataFrame, details: DataFrame, bins: int = 8, closed_edges: bool = True) -> DataFrame:
    """The final movie catalog: one row per kept title, keyed by movie_id."""
    return catalog_stages(titles, details, bins, closed_edges).final


def catalog_rejects(titles: DataFrame, details: DataFrame, catalog_movie_ids: DataFrame | None = None) -> DataFrame:
    """Why each title line with a movie id is missing from the final catalog.

    One row per dropped title line with the first reason that applies:
    no_title, no_details, duplicate_title, no_year, no_overview, blocked_genre.
    Columns: movie_id, line_no, title, reason.
    """
    num = coerce_numbers(details)
    first_d = _first_detail_rows(num, ("title", "overview", "genres"))
    first_t = _first_title_lines(titles).select("title", F.col("title_line").alias("kept_line"))
    lines = (
        titles.where(F.col("movie_id").isNotNull())
        .join(first_t, "title", "left")
        .join(first_d, "title", "left")
    )
    reason = (
        F.when(F.col("title").isNull(), "no_title")
        .when(F.col("detail_line").isNull(), "no_details")
        .when(F.col("kept_line") != F.col("line_no"), "duplicate_title")
        .when(F.col("release_year").isNull(), "no_year")
        .when(F.col("overview").isNull(), "no_overview")
        .when(mentions_blocked(F.col("genres")), "blocked_genre")
    )
    return lines.select("movie_id", "line_no", "title", reason.alias("reason")).where(F.col("reason").isNotNull())


def null_profile(df: DataFrame, columns: list[str], stage: str | None = None) -> DataFrame:
    """``column_name, n_null, n_rows`` for each column, in one aggregate pass."""
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in columns] + [F.count(F.lit(1)).alias("_n")]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = wide.selectExpr(f"stack({len(columns)}, {stack}) AS (column_name, n_null)", "_n AS n_rows")
    if stage is not None:
        long = long.select(F.lit(stage).alias("stage"), "*")
    return long


def catalog_null_counts(stages: CatalogStages) -> DataFrame:
    """Missing values per column of the catalog after steps 2, 3 and 5."""
    joined_cols = list(JOINED_COLUMNS)
    return (
        null_profile(stages.joined, joined_cols, "joined")
        .unionByName(null_profile(stages.complete, joined_cols, "complete"))
        .unionByName(null_profile(stages.final, list(CATALOG_COLUMNS), "final"))
    )
