"""Written tables: reuse, refresh, and results that stay readable after later runs."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from cinerank.sources import sinks


def test_refresh_builds_anew_and_keeps_earlier_results(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    assert sinks.newest_run(spark, path) is None
    first = sinks.materialize(spark, path, lambda: spark.range(3))
    assert sinks.materialize(spark, path, lambda: spark.range(5)).count() == 3
    assert sinks.materialize(spark, path, lambda: spark.range(5), refresh=True).count() == 5
    assert sinks.materialize(spark, path, lambda: spark.range(7)).count() == 5
    assert first.count() == 3


def test_unfinished_runs_are_passed_over(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    done, stopped = sinks.new_run(path), sinks.new_run(path)
    for run in (done, stopped):
        sinks.write_table(spark.range(1), f"{run}/first")
    sinks.write_table(spark.range(1), f"{done}/last")
    assert sinks.newest_run(spark, path, "last") == done
    assert sinks.newest_run(spark, path, "first") == stopped


def test_texts_repeated_on_many_rows_stay_small(spark):
    """4,000 different texts of 512 characters, too many for a dictionary, on 50 rows each."""
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    text = F.concat(*[F.sha2(F.concat_ws(":", "id", F.lit(i)), 256) for i in range(8)])
    rows = spark.range(0, 4000, 1, 1).select("id", text.alias("text")).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(50))))
    sinks.write_table(rows, path)
    assert sum(map(os.path.getsize, glob.glob(f"{path}/*.parquet"))) < 4000 * 512
