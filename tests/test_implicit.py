"""Implicit dataset: oracles for the deterministic steps, laws for the sampled ones."""

import math

import pytest
from pyspark.sql import functions as F
from flickfactor.plans import implicit as im
from tests.oracle import assert_matches

CASES = [
    (im.comments_complete, im.COMMENTS_COMPLETE_SQL),
    (im.comment_user_counts, im.COMMENT_USER_COUNTS_SQL),
    (im.active_commenters, im.ACTIVE_COMMENTERS_SQL),
    (im.active_user_comments, im.ACTIVE_USER_COMMENTS_SQL),
    (im.comment_positives, im.COMMENT_POSITIVES_SQL),
    (im.commenter_pool, im.COMMENTER_POOL_SQL),
    (im.video_audiences, im.VIDEO_AUDIENCES_SQL),
    (im.top_videos_by_audience, im.TOP_VIDEOS_BY_AUDIENCE_SQL),
    (im.implicit_funnel_counts, im.IMPLICIT_FUNNEL_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_oracle(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, data_dir), sql, data_dir)


def _tiny_comments(spark):
    # Made-up comment rows: user 1 passes the threshold on a repeat, user 7 has
    # one empty comment, and pairs (1, 23) and (12, 3) would collide without a separator.
    rows = [(1, 1, 23, "first"), (2, 1, 23, "repeat"), (3, 1, 24, "a"), (4, 1, 25, "a"), (5, 1, 26, "a"),
            (6, 12, 3, "collides"), (7, 12, 24, "b"), (8, 12, 25, "b"), (9, 12, 26, "b"), (10, 12, 27, "b"),
            (11, 7, 23, None), (12, 7, 24, "c"), (13, 7, 25, "c"), (14, 7, 26, "c"), (15, 7, 27, "c")]
    df = spark.createDataFrame(rows, "row_id long, user int, video_id long, comment_text string")
    return df.select("row_id", "video_id", "comment_text", F.lit(1_600_000_000).cast("long").alias("create_time"),
                     F.col("user").cast("string").alias("comment_user_uid"),
                     F.lit("clip").alias("description"), F.lit("#tag").alias("tag"))


def test_examples_split_is_exact(spark, sf001):
    split = im.implicit_examples_split(spark, sf001).cache()
    n = split.count()
    assert split.filter("split = 'test'").count() == math.ceil(0.1 * n)
    users = split.select("user_id", "user_code").distinct().orderBy("user_id").collect()
    assert [r.user_code for r in users] == list(range(len(users)))
    videos = split.select("video_id", "video_code").distinct().orderBy("video_id").collect()
    assert [r.video_code for r in videos] == list(range(len(videos)))
    examples = im.implicit_examples(spark, sf001)
    assert examples.filter("label = 1").count() == im.comment_positives(spark, sf001).count()
    assert n == examples.count()
