"""Parquet and CSV sinks, and reuse of tables already written.

Nothing here replaces or removes a table. Each run writes a folder of its own,
so a result read from an earlier run stays readable.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()


def _lock_for(path: str) -> threading.Lock:
    with _LOCKS_GUARD:
        return _LOCKS.setdefault(path, threading.Lock())


def new_run(path: str) -> str:
    """A new folder name under ``path`` for the output of one run; names sort by time."""
    return f"{path.rstrip('/')}/run-{time.time_ns():020d}"


def newest_run(spark: SparkSession, path: str, table: str = "") -> str | None:
    """The newest run under ``path`` that is complete, or None.

    A run is complete when its ``table`` (by default the run's folder itself)
    has Spark's ``_SUCCESS`` marker; of several tables, name the last written.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(root):
        return None
    names = sorted((entry.getPath().getName() for entry in files.listStatus(root)), reverse=True)
    for name in names:
        marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([path.rstrip("/"), name, *filter(None, [table]), "_SUCCESS"]))
        if name.startswith("run-") and files.exists(marker):
            return f"{path.rstrip('/')}/{name}"
    return None


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet to any Hadoop-compatible URI; an existing path is an error.

    Zstandard keeps tables small that repeat long texts on many rows, also
    where the texts of a file are too many for Parquet's dictionaries.
    """
    w = df.write.option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_written(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_run(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new run under ``path`` and read it back."""
    out = new_run(path)
    write_table(df, out)
    return read_written(df.sparkSession, out)


def materialize(spark: SparkSession, path: str, build: Callable[[], DataFrame], refresh: bool = False) -> DataFrame:
    """Read the newest complete run under ``path`` if there is one, else build, write and read it.

    Reading the written table back cuts the lineage, so later jobs start from
    Parquet with real statistics instead of recomputing the build. Pass
    ``refresh=True`` to build a new run after the inputs change. Jobs of one
    application that ask for the same table at once build it once.
    """
    with _lock_for(path):
        run = None if refresh else newest_run(spark, path)
        return write_run(build(), path) if run is None else read_written(spark, run)


def write_catalog_csv(df: DataFrame, path: str) -> None:
    """Stage a table as CSV with a header line and quoting; an existing path is an error.

    Values are written verbatim: leading and trailing spaces kept, quotes
    doubled, line breaks kept inside quotes. Nulls are written as empty
    unquoted fields and empty strings as ``""``, so both survive a read.
    """
    (
        df.write.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a staged CSV back with every column as text."""
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("inferSchema", False)
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )
