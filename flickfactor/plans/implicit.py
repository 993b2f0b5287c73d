"""Implicit-feedback jobs: from the raw comment export to labelled, split examples.

Order of the cleaning steps: distinct export rows, readable commenter ids,
complete rows, then ONE activity threshold (at least five complete comments,
repeats on a video included), then each user's first comment per video.
The threshold is not re-applied after deduplication.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flickfactor.operators import comments as cm, encoding, negatives as ng, sampling
from flickfactor.operators.related import related_videos as similar_audiences
from flickfactor.plans.workspace import checkpointed, run_folder
from flickfactor.sources import read_table

MIN_EVENTS = 5
DRAWS = 5
SEED = 42


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "video_comments")


def comments_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    return cm.complete_comments(_raw(spark, data_dir))


def comment_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cm.commenter_counts(cm.complete_ids(_raw(spark, data_dir)))


def active_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    return cm.active_commenters(cm.complete_ids(_raw(spark, data_dir)), MIN_EVENTS)


def active_user_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return cm.active_user_comments(cm.complete_comments(_raw(spark, data_dir)), MIN_EVENTS)


def comment_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    return cm.comment_positives(_raw(spark, data_dir), MIN_EVENTS)


def commenter_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    return ng.commenter_pool(comment_positives(spark, data_dir))


def video_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    return cm.video_audiences(comment_positives(spark, data_dir))


def top_videos_by_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    return cm.top_videos_by_audience(comment_positives(spark, data_dir))


def related_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each video, the ten videos whose engaged commenters overlap most with its own."""
    return similar_audiences(checkpointed(cm.positive_pairs(_raw(spark, data_dir), MIN_EVENTS)))


def engaged_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """The part of the comment log in which every user and every video keeps at least five partners."""
    return cm.mutual_core(cm.complete_ids(_raw(spark, data_dir)).select("user_id", "video_id").distinct(), MIN_EVENTS)


def negative_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ng.negative_candidates(checkpointed(comment_positives(spark, data_dir)), DRAWS, SEED)


def implicit_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    return ng.implicit_negatives(checkpointed(comment_positives(spark, data_dir)), DRAWS, SEED)


def build_implicit_examples(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the labelled example table and return it read back."""
    positives = cm.comment_positives(raw, MIN_EVENTS).cache()
    path = os.path.join(out_dir, "implicit_examples")
    ng.implicit_examples(positives, DRAWS, SEED).write.mode("overwrite").parquet(path)
    positives.unpersist()
    return spark.read.parquet(path)


def implicit_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_implicit_examples(spark, _raw(spark, data_dir), run_folder(spark, "implicit_examples"))


def split_examples(spark: SparkSession, examples: DataFrame, out_dir: str) -> DataFrame:
    """Codes over all examples (before the split), then an exact seeded 90/10 split.

    Writes both code dictionaries and the train and test sets; returns the
    split table read back.
    """
    users = encoding.dense_codes(examples, "user_id", "user_code")
    videos = encoding.dense_codes(examples, "video_id", "video_code")
    users.write.mode("overwrite").parquet(os.path.join(out_dir, "user_codes"))
    videos.write.mode("overwrite").parquet(os.path.join(out_dir, "video_codes"))
    users = spark.read.parquet(os.path.join(out_dir, "user_codes"))
    videos = spark.read.parquet(os.path.join(out_dir, "video_codes"))
    # Membership depends on the example's own columns, so the code joins run once, after the split.
    split = (sampling.holdout_split(examples, ["user_id", "video_id", "draw"], 0.1, SEED)
             .join(users, "user_id").join(videos, "video_id")
             .select("user_id", "video_id", "user_code", "video_code", "label", "draw", "split"))
    path = os.path.join(out_dir, "examples_split")
    split.write.mode("overwrite").partitionBy("split").parquet(path)
    return spark.read.parquet(path).select("user_id", "video_id", "user_code", "video_code", "label", "draw", "split")


def implicit_examples_split(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "implicit_examples_split")
    examples = build_implicit_examples(spark, _raw(spark, data_dir), out)
    return split_examples(spark, examples, out)


def implicit_funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and user counts after each cleaning step, as one row."""
    raw = _raw(spark, data_dir)
    first = raw.agg(F.count(F.lit(1)).alias("raw_rows"), F.count_distinct("row_id").alias("distinct_rows")).first()
    complete = cm.complete_comments(raw).cache()
    parsed = cm.parsed_comments(raw).count()
    active = cm.active_commenters(complete, MIN_EVENTS)
    active_rows = cm.active_user_comments(complete, MIN_EVENTS)
    positives = cm.first_comments(active_rows)
    pos = positives.agg(F.count(F.lit(1)).alias("p"), F.count_distinct("video_id").alias("v")).first()
    row = (first["raw_rows"], first["distinct_rows"], parsed, complete.count(), active.count(),
           active_rows.count(), pos["p"], pos["v"])
    complete.unpersist()
    cols = ["raw_rows", "distinct_rows", "valid_uid_rows", "complete_rows", "active_users",
            "active_rows", "positives", "videos"]
    return spark.createDataFrame([tuple(int(x) for x in row)], ", ".join(f"{c} bigint" for c in cols))


# --- DuckDB statements of the same results, used as test oracles -----------

COMPLETE_COMMENTS_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id) AS rn FROM video_comments) WHERE rn = 1),
p AS (SELECT *, TRY_CAST(NULLIF(regexp_extract(trim(comment_user_uid, ' '), '^([0-9]+)(\\.0+)?$', 1), '') AS BIGINT) AS uid FROM d),
cc AS (
  SELECT row_id, video_id, comment_text, make_timestamp(create_time * 1000000) AS created_at,
         uid AS user_id, description, tag
  FROM p WHERE uid IS NOT NULL AND video_id IS NOT NULL AND comment_text IS NOT NULL
    AND create_time IS NOT NULL AND description IS NOT NULL AND tag IS NOT NULL
    AND comment_text <> '' AND description <> '' AND tag <> ''
),
act AS (SELECT user_id, count(*) AS n FROM cc GROUP BY user_id HAVING count(*) >= 5),
ac AS (SELECT * FROM cc WHERE user_id IN (SELECT user_id FROM act)),
pos AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, video_id ORDER BY row_id) AS rn FROM ac) WHERE rn = 1)
"""

COMMENTS_COMPLETE_SQL = COMPLETE_COMMENTS_SQL + "SELECT * FROM cc"

COMMENT_USER_COUNTS_SQL = COMPLETE_COMMENTS_SQL + "SELECT user_id, count(*) AS n FROM cc GROUP BY user_id"

ACTIVE_COMMENTERS_SQL = COMPLETE_COMMENTS_SQL + "SELECT user_id, n FROM act"

ACTIVE_USER_COMMENTS_SQL = COMPLETE_COMMENTS_SQL + "SELECT * FROM ac"

COMMENT_POSITIVES_SQL = COMPLETE_COMMENTS_SQL + """
SELECT row_id, video_id, comment_text, created_at, user_id, description, tag, 1 AS label,
       CAST(user_id AS VARCHAR) || ':' || CAST(video_id AS VARCHAR) AS pair_key
FROM pos
"""

COMMENTER_POOL_SQL = COMPLETE_COMMENTS_SQL + "SELECT DISTINCT user_id FROM pos"

VIDEO_AUDIENCES_SQL = COMPLETE_COMMENTS_SQL + """
SELECT video_id, list(user_id ORDER BY row_id) AS users, count(*) AS n FROM pos GROUP BY video_id
"""

TOP_VIDEOS_BY_AUDIENCE_SQL = COMPLETE_COMMENTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, video_id) AS INTEGER) AS rank, video_id, n, description, tag
FROM (SELECT video_id, count(*) AS n, arg_min(description, row_id) AS description, arg_min(tag, row_id) AS tag
      FROM pos GROUP BY video_id)
ORDER BY n DESC, video_id LIMIT 15
"""

IMPLICIT_FUNNEL_COUNTS_SQL = COMPLETE_COMMENTS_SQL + """
SELECT (SELECT count(*) FROM video_comments) AS raw_rows,
       (SELECT count(DISTINCT row_id) FROM video_comments) AS distinct_rows,
       (SELECT count(*) FROM p WHERE uid IS NOT NULL) AS valid_uid_rows,
       (SELECT count(*) FROM cc) AS complete_rows,
       (SELECT count(*) FROM act) AS active_users,
       (SELECT count(*) FROM ac) AS active_rows,
       (SELECT count(*) FROM pos) AS positives,
       (SELECT count(DISTINCT video_id) FROM pos) AS videos
"""

RELATED_VIDEOS_SQL = COMPLETE_COMMENTS_SQL + """,
sizes AS (SELECT video_id, count(*) AS n FROM pos GROUP BY video_id),
met AS (
  SELECT a.video_id, b.video_id AS other, count(*) AS n_shared
  FROM pos a JOIN pos b ON a.user_id = b.user_id AND a.video_id <> b.video_id GROUP BY ALL
)
SELECT m.video_id,
       CAST(row_number() OVER (PARTITION BY m.video_id ORDER BY n_shared * n_shared / o.n DESC, n_shared DESC, other) AS INTEGER) AS rank,
       other AS related_video_id, n_shared, n_shared / sqrt(CAST(s.n AS DOUBLE) * o.n) AS similarity
FROM met m JOIN sizes s ON s.video_id = m.video_id JOIN sizes o ON o.video_id = other
QUALIFY rank <= 10
"""
