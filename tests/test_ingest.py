"""Ingest jobs: oracle comparisons, the quarantine partition, tag laws and batch restarts."""

import pytest
from pyspark.sql import functions as F

from flickfactor.functions.text import normalise_tag_text
from flickfactor.functions.validation import parse_uid
from flickfactor.plans import ingest as ig
from flickfactor.plans.workspace import run_folder
from flickfactor.sources import read_table
from tests.oracle import assert_matches

CASES = [
    (ig.ingest_ratings, ig.CLEAN_RATING_LOG_SQL),
    (ig.quarantine_ratings, ig.QUARANTINE_RATINGS_SQL),
    (ig.latest_ratings, ig.LATEST_RATINGS_SQL),
    (ig.ingest_movies, ig.INGEST_MOVIES_SQL),
    (ig.ingest_links, ig.INGEST_LINKS_SQL),
    (ig.ingest_comments, ig.INGEST_COMMENTS_SQL),
    (ig.quarantine_comments, ig.QUARANTINE_COMMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_oracle(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, data_dir), sql, data_dir)


def test_every_raw_rating_is_clean_or_quarantined(spark, odd_dir):
    raw = read_table(spark, odd_dir, "ratings")
    from flickfactor.operators import ratings as rt
    n_valid = rt.valid_ratings(raw).count()
    n_bad = rt.quarantined_ratings(raw).count()
    assert n_valid + n_bad == raw.count()


def test_tag_normalisation_laws():
    # Made-up tag spellings for the test.
    assert normalise_tag_text("  Dark   Comedy ") == "dark comedy"
    assert normalise_tag_text("ＤＡＲＫ　comedy") == "dark comedy"
    assert normalise_tag_text("Café") == normalise_tag_text("CAFÉ")
    assert normalise_tag_text(None) is None


def test_tag_table_matches_python(spark, odd_dir):
    got = {(r.user_id, r.item_id, r.tag, r.tag_norm) for r in ig.ingest_tags(spark, odd_dir).collect()}
    raw = read_table(spark, odd_dir, "movie_tags").toPandas().dropna(subset=["tag"]).drop_duplicates()
    want = {(int(r.user_id), int(r.item_id), r.tag, normalise_tag_text(r.tag)) for r in raw.itertuples()}
    assert got == want
    counts = ig.movie_tag_counts(spark, odd_dir)
    assert counts.filter(F.col("n_users") > F.col("n_rows")).count() == 0


def test_monthly_batches_restart_and_match_latest(spark, sf0001):
    raw = read_table(spark, sf0001, "ratings")
    table_dir = run_folder(spark, "test_batches")
    partial = ig.apply_monthly_batches(spark, raw, table_dir, stop_after=3)
    assert partial.select("batch_month").distinct().count() <= 3
    full = ig.apply_monthly_batches(spark, raw, table_dir)
    again = ig.apply_monthly_batches(spark, raw, table_dir)
    latest = ig.latest_ratings(spark, sf0001)
    cols = ["user_id", "item_id", "rating", "rated_at"]
    assert full.select(cols).exceptAll(latest.select(cols)).count() == 0
    assert latest.select(cols).exceptAll(full.select(cols)).count() == 0
    assert again.exceptAll(full).count() == 0
    bad = full.filter(F.date_format("rated_at", "yyyy-MM") != F.col("batch_month")).count()
    assert bad == 0


def test_months_that_arrive_later_are_merged(spark):
    rows = lambda *r: spark.createDataFrame(r, "user_id long, item_id long, rating double, rated_ts long")
    early, late = (1, 7, 4.0, 1_500_000_000), (1, 7, 2.0, 1_510_000_000)
    table_dir = run_folder(spark, "late-months")
    ig.apply_monthly_batches(spark, rows(early), table_dir)
    merged = ig.apply_monthly_batches(spark, rows(early, late, (2, 7, 5.0, 1_520_000_000)), table_dir)
    assert sorted((r["user_id"], r["rating"]) for r in merged.collect()) == [(1, 2.0), (2, 5.0)]
    # An id followed by a line break is not an id.
    ids = spark.createDataFrame([("123\n",), ("123.0",)], "comment_user_uid string").select(parse_uid().alias("id"))
    assert [r["id"] for r in ids.collect()] == [None, 123]


def test_late_ratings_of_a_committed_month_are_merged(spark, sf0001):
    raw = read_table(spark, sf0001, "ratings")
    folder = run_folder(spark, "test-late")
    early = raw.filter("rated_ts < 1420070400 and user_id % 3 != 0")  # a third of the users arrives later
    ig.apply_monthly_batches(spark, early, folder).count()
    for _ in range(2):
        table = ig.apply_monthly_batches(spark, raw, folder).select("user_id", "item_id", "rating", "rated_at")
        wanted = ig.latest_ratings(spark, sf0001)
        assert table.count() == wanted.count() and wanted.exceptAll(table).count() == 0


def test_upsert_job_gives_the_latest_ratings(spark, sf0001):
    table = ig.upsert_rating_batches(spark, sf0001).select("user_id", "item_id", "rating", "rated_at")
    assert table.exceptAll(ig.latest_ratings(spark, sf0001)).count() == 0
