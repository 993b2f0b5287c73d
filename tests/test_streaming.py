"""Streaming jobs: final results against their oracles, and restarts that neither lose nor repeat rows."""

import os

import pytest
from pyspark.sql import functions as F

from flickfactor.plans import ingest as ig
from flickfactor.plans.workspace import run_folder
from flickfactor.sources import read_table
from flickfactor.streaming import jobs as sj
from tests.oracle import assert_matches

CASES = [
    (sj.stream_item_rating_counts, sj.STREAM_ITEM_RATING_COUNTS_SQL),
    (sj.stream_latest_ratings, sj.STREAM_LATEST_RATINGS_SQL),
    (sj.stream_daily_rating_counts, sj.STREAM_DAILY_RATING_COUNTS_SQL),
    (sj.stream_first_comments, sj.STREAM_FIRST_COMMENTS_SQL),
    (sj.stream_video_audience_counts, sj.STREAM_VIDEO_AUDIENCE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_oracle(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, data_dir), sql, data_dir)


def _two_part_source(spark, data_dir, table):
    """The table cut in two in arrival (file) order, so the halves can arrive one after the other."""
    raw = read_table(spark, data_dir, table).coalesce(1).withColumn("_pos", F.monotonically_increasing_id())
    n = raw.count()
    src = os.path.join(run_folder(spark, "stream-source"), table)
    return raw, n, src


@pytest.mark.parametrize("kind", ["item_counts", "latest", "daily", "audience"])
def test_restart_resumes_without_loss_or_repeats(spark, sf0001, kind):
    table = "video_comments" if kind == "audience" else "ratings"
    raw, n, src = _two_part_source(spark, sf0001, table)
    out = run_folder(spark, f"stream-{kind}")
    job = {"item_counts": sj.item_rating_counts_stream, "latest": sj.latest_ratings_stream,
           "daily": sj.daily_rating_counts_stream, "audience": sj.video_audience_counts_stream}[kind]
    first = raw.filter(F.col("_pos") < n // 2)
    first.drop("_pos").write.mode("append").parquet(src)
    job(spark, src, out, glob="*.parquet")
    # The second part repeats the last rows of the first, so repeats span micro-batches.
    second = raw.filter(F.col("_pos") >= n // 2 - 50)
    second.drop("_pos").write.mode("append").parquet(src)
    got = job(spark, src, out, glob="*.parquet")
    again = job(spark, src, out, glob="*.parquet")
    assert got.exceptAll(again).count() == 0
    sql = {"item_counts": sj.STREAM_ITEM_RATING_COUNTS_SQL, "latest": sj.STREAM_LATEST_RATINGS_SQL,
           "daily": sj.STREAM_DAILY_RATING_COUNTS_SQL, "audience": sj.STREAM_VIDEO_AUDIENCE_COUNTS_SQL}[kind]
    assert_matches(got, sql, sf0001)


def test_folder_tables_late_and_misdated_rows(spark):
    """A table stored as a folder of part files; rows a year late and one dated far ahead all count."""
    day = 86_400
    base = 1_500_000_000
    source = run_folder(spark, "stream-folder")
    rows = lambda *r: spark.createDataFrame(r, "user_id long, item_id long, rating double, rated_ts long")
    table = os.path.join(source, "ratings.parquet")
    rows((1, 7, 4.0, base), (2, 7, 4.0, base + 8_000 * day)).repartition(2).write.parquet(table)
    out = run_folder(spark, "stream-folder-out")
    sj.item_rating_counts_stream(spark, source, out)
    rows((3, 7, 3.0, base - 365 * day), (1, 7, 4.0, base)).write.mode("append").parquet(table)
    assert [r["n"] for r in sj.item_rating_counts_stream(spark, source, out).collect()] == [3]
