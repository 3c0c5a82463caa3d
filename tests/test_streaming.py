"""Streaming ingestion and running aggregates: restarts neither skip nor repeat a file."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from cinerank.operators import rating_stats as rs
from cinerank.operators.catalog import catalog_stages
from cinerank.plans.inputs import parse_ratings
from cinerank.sources.details import read_details
from cinerank.sources.titles import read_titles
from cinerank.streaming import ratings_stream as rsm

from .fixture_tables import frames


def test_ingest_resumes_without_loss_or_repeats(spark):
    tl, md, rl = frames(spark)
    catalog = catalog_stages(read_titles(tl), read_details(md)).final.cache()
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out, ck = (os.path.join(base, x) for x in ("landing", "ratings", "ckpt"))
    agg_out, agg_ck = os.path.join(base, "agg"), os.path.join(base, "agg_ckpt")
    names = [r[0] for r in rl.select("file_name").distinct().orderBy(F.desc("file_name")).collect()]
    for name in names:
        rl.where(F.col("file_name") == name).coalesce(1).write.mode("append").parquet(landing)
        rsm.ingest_ratings(spark, landing, catalog, out, ck, max_files_per_trigger=1).awaitTermination()
        rsm.user_activity_stream(spark, out, agg_out, agg_ck).awaitTermination()
    # A restart with nothing new must change nothing.
    rsm.ingest_ratings(spark, landing, catalog, out, ck).awaitTermination()
    rsm.user_activity_stream(spark, out, agg_out, agg_ck).awaitTermination()
    got = rsm.read_ingested(spark, out)
    want = parse_ratings(rl, catalog)
    assert got.count() == want.count() == 6
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    act = rsm.user_activity(spark, agg_out)
    batch = rs.user_activity(want)
    assert act.exceptAll(batch).count() == 0 and batch.exceptAll(act).count() == 0


def test_replayed_batch_is_not_ingested_twice(spark):
    tl, md, rl = frames(spark)
    catalog = catalog_stages(read_titles(tl), read_details(md)).final.cache()
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out, ck = (os.path.join(base, x) for x in ("landing", "ratings", "ckpt"))
    rl.coalesce(1).write.mode("append").parquet(landing)
    rsm.ingest_ratings(spark, landing, catalog, out, ck).awaitTermination()
    totals = {
        "user": (lambda o: rsm.user_activity_stream(spark, out, o, o + "_ckpt"), rsm.user_activity),
        "month": (lambda o: rsm.monthly_counts_stream(spark, out, o, o + "_ckpt"), rsm.monthly_counts),
        "genre": (lambda o: rsm.genre_stats_stream(spark, out, catalog, o, o + "_ckpt"), rsm.genre_stats),
    }

    def current():
        for name, (start, _) in totals.items():
            start(os.path.join(base, name)).awaitTermination()
        return {name: sorted(map(tuple, read(spark, os.path.join(base, name)).collect())) for name, (_, read) in totals.items()}

    counted = current()
    before = rsm.read_ingested(spark, out).count()
    # Simulate a stop after the batch wrote its rows but before its commit was recorded.
    commits = os.path.join(ck, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    rsm.ingest_ratings(spark, landing, catalog, out, ck).awaitTermination()
    assert rsm.read_ingested(spark, out).count() == before == 6
    assert sorted(d for d in os.listdir(out) if d.startswith("batch=")) == [f"batch={last}"]
    assert current() == counted


def test_parts_of_a_file_may_arrive_apart(spark):
    tl, md, rl = frames(spark)
    catalog = catalog_stages(read_titles(tl), read_details(md)).final.cache()
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out, ck, agg = (os.path.join(base, x) for x in ("landing", "ratings", "ckpt", "agg"))
    for part in (1, 0, 2):
        rl.where(F.col("line_no") % 3 == part).coalesce(1).write.mode("append").parquet(landing)
        rsm.ingest_ratings(spark, landing, catalog, out, ck, max_files_per_trigger=1).awaitTermination()
        rsm.user_activity_stream(spark, out, agg, agg + "_ckpt").awaitTermination()
    want = parse_ratings(rl, catalog)
    assert sorted(map(tuple, rsm.read_ingested(spark, out).collect())) == sorted(map(tuple, want.collect()))
    assert sorted(map(tuple, rsm.user_activity(spark, agg).collect())) == sorted(map(tuple, rs.user_activity(want).collect()))


def test_old_files_are_ingested(spark):
    tl, md, rl = frames(spark)
    catalog = catalog_stages(read_titles(tl), read_details(md)).final.cache()
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out, ck = (os.path.join(base, x) for x in ("landing", "ratings", "ckpt"))
    for age, name in enumerate(r[0] for r in rl.select("file_name").distinct().orderBy("file_name").collect()):
        known = set(os.listdir(landing)) if age else set()
        rl.where(F.col("file_name") == name).coalesce(1).write.mode("append").parquet(landing)
        for part in set(os.listdir(landing)) - known:
            os.utime(os.path.join(landing, part), (1.0e9 - age * 1e8,) * 2)
        rsm.ingest_ratings(spark, landing, catalog, out, ck, max_files_per_trigger=1).awaitTermination()
    assert rsm.read_ingested(spark, out).count() == 6


def test_ingest_raw_text_files(spark):
    tl, md, rl = frames(spark)
    catalog = catalog_stages(read_titles(tl), read_details(md)).final.cache()
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out, ck = (os.path.join(base, x) for x in ("landing", "ratings", "ckpt"))
    os.makedirs(landing)
    from .fixture_tables import RATING_FILES

    for name, lines in RATING_FILES.items():
        with open(os.path.join(landing, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")
        rsm.ingest_rating_text_files(spark, landing, catalog, out, ck, max_files_per_trigger=1).awaitTermination()
    got = rsm.read_ingested(spark, out)
    want = parse_ratings(rl, catalog)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_trending_movies_follow_late_parts_and_old_dates(spark):
    """Ratings made up so that a late file changes an earlier week and the rise after it."""
    catalog = spark.createDataFrame([(1, "One", None), (2, "Two", None)], "movie_id long, title string, genres string")
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out, agg = (os.path.join(base, x) for x in ("landing", "ratings", "weeks"))
    arrivals = [
        ("new.txt", ["1:", "7,3,2005-03-08", "8,3,2005-03-13", "9,4,2005-03-09", "2:", "7,1,2005-03-10"]),
        ("old.txt", ["1:", "5,5,2005-03-01", "6,5,2005-02-28", "2:", "5,2,2005-02-01", "6,2,bad date"]),
    ]
    found = []
    for n, (name, lines) in enumerate(arrivals):
        rows = [(100 * n + i, name, i, line) for i, line in enumerate(lines, 1)]
        spark.createDataFrame(rows, rsm.RATING_LINES_SCHEMA).write.mode("append").parquet(landing)
        rsm.ingest_ratings(spark, landing, catalog, out, os.path.join(base, "ck")).awaitTermination()
        rsm.weekly_counts_stream(spark, out, agg, os.path.join(base, "ck_weeks")).awaitTermination()
        found.append({(str(r.week_start), r.rank): (r.title, r.n_ratings, r.rise) for r in rsm.trending_movies(spark, agg, catalog).collect()})
    assert found[0] == {("2005-03-07", 1): ("One", 3, 3), ("2005-03-07", 2): ("Two", 1, 1)}
    assert found[1] == {
        ("2005-01-31", 1): ("Two", 1, 1),
        ("2005-02-28", 1): ("One", 2, 2),
        ("2005-03-07", 1): ("One", 3, 1),
        ("2005-03-07", 2): ("Two", 1, 1),
    }


def test_newest_versions_are_found_without_moving_ratings(spark):
    """Only the rows that name a version are summed up; the ratings are filtered where they are read."""
    tl, md, rl = frames(spark)
    catalog = catalog_stages(read_titles(tl), read_details(md)).final.cache()
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rl.coalesce(1).write.parquet(f"{base}/landing")
    rsm.ingest_ratings(spark, f"{base}/landing", catalog, f"{base}/ratings", f"{base}/ck").awaitTermination()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to be sent to all tasks
    try:
        plan = rsm.read_ingested(spark, f"{base}/ratings")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in plan and "IsNull(movie_id)" in plan
