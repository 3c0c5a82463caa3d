"""Profiling: missing values, zeros, vocabularies, counts and column summaries.

Every profile is one aggregate pass with partial (map-side) aggregation, so
only per-task partial results are shuffled. Exact quantiles go through a
value-frequency table, whose size is the number of distinct values rather
than the number of rows, cut into ranges so no task holds a whole column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import explode_labels
from ..session import checkpoint_root


def _stack(columns: list[str], value_exprs: list[str]) -> str:
    parts = ", ".join(f"'{c}', {v}" for c, v in zip(columns, value_exprs))
    return f"stack({len(columns)}, {parts})"


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``column_name, n_null`` for every column (all of them by default)."""
    columns = columns or df.columns
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return wide.selectExpr(_stack(columns, [f"`{c}`" for c in columns]) + " AS (column_name, n_null)")


def zero_null_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name, zero_pct, null_pct``, both as percentages of all rows."""
    aggs = []
    for c in columns:
        aggs.append(F.count_if(F.col(c) == 0).alias(f"z_{c}"))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
    aggs.append(F.count(F.lit(1)).alias("_rows"))
    wide = df.agg(*aggs)
    pct = "CAST(100 * {x} AS DOUBLE) / _rows"
    stack = "stack({n}, {parts}) AS (column_name, zero_pct, null_pct)".format(
        n=len(columns),
        parts=", ".join(f"'{c}', {pct.format(x=f'z_{c}')}, {pct.format(x=f'n_{c}')}" for c in columns),
    )
    return wide.selectExpr(stack)


def label_vocabulary(df: DataFrame, col: str = "genres") -> DataFrame:
    """Distinct non-empty pipe-separated labels, case-sensitive and untrimmed."""
    return (
        explode_labels(df.select(col), col, "label", position=None)
        .where(F.col("label") != "")
        .distinct()
    )


def dataset_counts(df: DataFrame, user: str = "customer_id", item: str = "movie_id") -> DataFrame:
    """One row: all rows, exact distinct users and exact distinct items."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(user).alias("n_customers"),
        F.count_distinct(item).alias("n_movies"),
    )


def approx_dataset_counts(df: DataFrame, user: str = "customer_id", item: str = "movie_id", rsd: float = 0.01) -> DataFrame:
    """One row: exact row count and HyperLogLog++ distinct counts (relative s.d. ``rsd``).

    With the default ``rsd=0.01`` the error stays well inside 5%; the sketch
    is a few kilobytes per task whatever the data size, so nothing is sorted
    or shuffled by key.
    """
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(user, rsd).alias("n_customers_approx"),
        F.approx_count_distinct(item, rsd).alias("n_movies_approx"),
    )


def describe_columns(
    df: DataFrame, columns: list[str], quantiles: tuple[float, ...] = (0.25, 0.5, 0.75), buckets: int | None = None
) -> DataFrame:
    """Per column: count, null_count, mean, std (sample), min, q25, median, q75, max.

    Booleans count as 1 and 0. A quantile q_p is the smallest value v with at
    least p·count values ≤ v, found exactly from the table of distinct
    (column, value, frequency):

    1. the table is dealt to ranges of (column, value) that hold about equally
       many values, however they are spread (``buckets`` sets their number);
    2. a small table of per-bucket totals gives each bucket's offset, the
       number of values in lower buckets;
    3. a running sum over values within each (column, bucket), plus that
       offset, is the exact cumulative count.

    No task ever holds all distinct values of a column.
    """
    exprs = [
        f"CAST(CAST(`{c}` AS INT) AS DOUBLE)" if dict(df.dtypes)[c] == "boolean" else f"CAST(`{c}` AS DOUBLE)"
        for c in columns
    ]
    long = df.selectExpr(_stack(columns, exprs) + " AS (column_name, value)")
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.count_if(F.col("value").isNull()).alias("null_count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    # One row per distinct (column, value): far smaller than the input. It is
    # read several times below, so it is checkpointed once to the shared folder.
    checkpoint_root(df.sparkSession)
    freq = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("f"))
    ranges = freq.repartitionByRange(*([buckets] if buckets else []), "column_name", "value")
    freq_b = ranges.withColumn("bucket", F.spark_partition_id()).checkpoint()
    totals = freq_b.groupBy("column_name", "bucket").agg(F.sum("f").alias("t"))
    w_off = Window.partitionBy("column_name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("column_name", "bucket", F.coalesce(F.sum("t").over(w_off), F.lit(0)).alias("off"))
    w_in = Window.partitionBy("column_name", "bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (
        freq_b.withColumn("cum_in", F.sum("f").over(w_in))
        .join(offsets, ["column_name", "bucket"])
        .join(stats.select("column_name", "count"), "column_name")
        .withColumn("cum", F.col("cum_in") + F.col("off"))
    )
    names = ["q25", "median", "q75"]
    qs = cum.groupBy("column_name").agg(
        *[F.min(F.when(F.col("cum") >= F.lit(p) * F.col("count"), F.col("value"))).alias(n) for p, n in zip(quantiles, names)]
    )
    return stats.join(qs, "column_name", "left").select(
        "column_name", "count", "null_count", "mean", "std", "min", "q25", "median", "q75", "max"
    )


def top_labels(labels: DataFrame, col: str = "genre", k: int = 10, out: str = "label") -> DataFrame:
    """``rank, <out>, count, share``: the k most frequent values of ``col``.

    Ties go to the smaller value; ``share`` is the count over the sum of the
    k counts kept (the top-k total, as a pie chart of the top k shows it).
    """
    counts = labels.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.desc("count"), F.asc(col)).limit(k)
    # At most k rows remain, so a window over all of them is cheap.
    w_rank = Window.orderBy(F.desc("count"), F.asc(col))
    w_all = Window.partitionBy()
    return top.select(
        F.row_number().over(w_rank).cast("int").alias("rank"),
        F.col(col).alias(out),
        "count",
        (F.col("count") / F.sum("count").over(w_all)).alias("share"),
    )


def top_values(df: DataFrame, columns: list[str], k: int = 10) -> DataFrame:
    """``column_name, rank, value, count, share`` for whole non-null values of each column."""
    out = None
    for c in columns:
        t = top_labels(df.where(F.col(c).isNotNull()).select(F.col(c).alias("value")), "value", k, "value")
        t = t.select(F.lit(c).alias("column_name"), "rank", "value", "count", "share")
        out = t if out is None else out.unionByName(t)
    return out
