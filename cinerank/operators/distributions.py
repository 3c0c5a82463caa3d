"""Distributions of catalog columns: equal-width histograms and Gaussian kernel densities.

Histogram ranges are two numbers per column, fitted on the driver. Densities
keep one row of range and bandwidth per group. The data side is pre-aggregated
to (value, frequency) pairs before any grid expansion, so repeated values
(years, vote averages) are evaluated once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.binning import left_closed_bin, linear_edges


def _long_values(df: DataFrame, columns: list[str], group: str = "column_name") -> DataFrame:
    stack = "stack({n}, {parts}) AS ({g}, value)".format(
        n=len(columns), parts=", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in columns), g=group
    )
    return df.selectExpr(stack).where(F.col("value").isNotNull())


def numeric_histogram(df: DataFrame, columns: list[str], bins: int = 50) -> DataFrame:
    """``column_name, bin, lo, hi, count``: equal-width bins over each column's range.

    Bin k holds lo ≤ v < hi and the last bin also holds the maximum. Every bin
    appears; a constant column has a single bin 0 with lo = hi; a column
    without values gives no rows.
    """
    spark = df.sparkSession
    long = _long_values(df, columns)
    ranges = {r["column_name"]: (r["a"], r["b"]) for r in long.groupBy("column_name").agg(F.min("value").alias("a"), F.max("value").alias("b")).collect()}
    frame_rows, bin_expr = [], None
    for c in columns:
        if c not in ranges:
            continue
        a, b = ranges[c]
        if a == b:
            frame_rows.append((c, 0, a, b))
            expr = F.lit(0)
        else:
            edges = linear_edges(a, b, bins)
            frame_rows += [(c, k, edges[k], edges[k + 1]) for k in range(bins)]
            expr = left_closed_bin(F.col("value"), edges)
        bin_expr = F.when(F.col("column_name") == c, expr) if bin_expr is None else bin_expr.when(F.col("column_name") == c, expr)
    schema = "column_name STRING, bin INT, lo DOUBLE, hi DOUBLE"
    frame = spark.createDataFrame(frame_rows, schema)
    if bin_expr is None:
        return frame.withColumn("count", F.lit(0).cast("bigint"))
    counts = long.select("column_name", bin_expr.cast("int").alias("bin")).groupBy("column_name", "bin").agg(
        F.count(F.lit(1)).alias("count")
    )
    return frame.join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin", "lo", "hi", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def kernel_density(
    df: DataFrame,
    columns: list[str] | None = None,
    value: str | None = None,
    group: str | None = None,
    points: int = 200,
    x_range: tuple[float, float] | None = None,
    group_name: str = "column_name",
) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid: ``<group>, point, x, density``.

    Either ``columns`` (one density per numeric column) or ``value`` with an
    optional ``group`` column (one density per group). Bandwidth is Scott's
    rule, ``h = s·n^(-1/5)``, with the sample deviation s. The grid runs from
    the group's minimum to its maximum, or over ``x_range``. Groups with fewer
    than two values or no spread give no rows.
    """
    if columns is not None:
        long = _long_values(df, columns, group_name)
    else:
        g = F.col(group) if group else F.lit(value)
        long = df.select(g.cast("string").alias(group_name), F.col(value).cast("double").alias("value")).where(
            F.col("value").isNotNull()
        )
    freq = long.groupBy(group_name, "value").agg(F.count(F.lit(1)).alias("f"))
    lo, hi = map(F.lit, x_range) if x_range else (F.min("value"), F.max("value"))
    fitted = (
        long.groupBy(group_name)
        .agg(F.count(F.lit(1)).cast("double").alias("n"), F.stddev_samp("value").alias("s"), lo.alias("lo"), hi.alias("hi"))
        .where((F.col("n") >= 2) & (F.col("s") > 0))
        .withColumn("h", F.col("s") * F.pow("n", F.lit(-0.2)))
    )
    step = (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    x = F.when(F.col("point") == points - 1, F.col("hi")).otherwise(F.col("lo") + F.col("point") * step)
    z = (F.col("x") - F.col("value")) / F.col("h")
    kern = F.col("f") * F.exp(-(z * z) / F.lit(2.0))
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    return (
        freq.join(fitted, group_name)
        .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
        .withColumn("x", x)
        .groupBy(group_name, "point", "x")
        .agg(F.sum(kern / norm).alias("density"))
        .select(group_name, "point", "x", "density")
    )
