"""Streaming maintenance jobs.

* item rating counts: exact repeats removed by streaming deduplication
  over all keys seen (use the RocksDB state store for large logs), counts per
  micro-batch summed;
* latest ratings: a streaming max-per-pair aggregation (the keyed table is the
  state), updated pairs upserted by batch;
* first comments: a streaming min-per-(user, video) aggregation;
* daily rating counts: deduplicated events bucketed by their UTC event day,
  per-(day, user) counts per batch, so rows land in their own day however late
  they come;
* video audience counts: export rows deduplicated by row id, per-(video,
  user) comment counts per batch.

Each job function takes the folder the table's files arrive in and an output
folder (which holds the checkpoint and the batch folders); calling it again
with the same output folder resumes after the last committed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flickfactor.functions.timecols import utc_date
from flickfactor.functions.validation import is_valid_rating
from flickfactor.operators.comments import complete_rows, with_parsed_uid
from flickfactor.plans.workspace import run_folder
from flickfactor.streaming.sinks import (
    batch_folder_sink, read_stream, read_updates, run_until_caught_up,
)

_RAW = ["user_id", "item_id", "rating", "rated_ts"]


def _valid_events(spark, source_dir, glob, max_files):
    rows = read_stream(spark, source_dir, "ratings", glob, max_files).filter(is_valid_rating())
    # No watermark: however late a row comes, it counts, and a wrong date in the future closes nothing.
    return rows.dropDuplicates(_RAW)


def item_rating_counts_stream(spark: SparkSession, source_dir: str, out_dir: str,
                              glob: str | None = None, max_files: int | None = None) -> DataFrame:
    events = _valid_events(spark, source_dir, glob, max_files)
    sink = batch_folder_sink(out_dir, lambda b: b.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")))
    run_until_caught_up(events, out_dir, sink)
    schema = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("n", T.LongType())])
    return read_updates(spark, out_dir, schema).groupBy("item_id").agg(F.sum("n").cast("bigint").alias("n"))


def latest_ratings_stream(spark: SparkSession, source_dir: str, out_dir: str,
                          glob: str | None = None, max_files: int | None = None) -> DataFrame:
    rows = read_stream(spark, source_dir, "ratings", glob, max_files).filter(is_valid_rating())
    latest = (rows.groupBy("user_id", "item_id")
              .agg(F.max(F.struct(F.col("rated_ts").alias("t"), F.col("rating").alias("r"))).alias("m")))
    sink = batch_folder_sink(out_dir, lambda b: b.select("user_id", "item_id", F.col("m.t").alias("rated_ts"),
                                                         F.col("m.r").alias("rating")))
    run_until_caught_up(latest, out_dir, sink, "update")
    schema = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("item_id", T.LongType()),
                           T.StructField("rated_ts", T.LongType()), T.StructField("rating", T.DoubleType())])
    best = (read_updates(spark, out_dir, schema).groupBy("user_id", "item_id")
            .agg(F.max(F.struct("rated_ts", "rating")).alias("m")))
    return best.select("user_id", "item_id", F.col("m.rating").alias("rating"),
                       F.timestamp_seconds("m.rated_ts").alias("rated_at"))


def daily_rating_counts_stream(spark: SparkSession, source_dir: str, out_dir: str,
                               glob: str | None = None, max_files: int | None = None) -> DataFrame:
    events = _valid_events(spark, source_dir, glob, max_files)
    sink = batch_folder_sink(out_dir, lambda b: b.groupBy(utc_date("rated_ts").alias("day"), "user_id")
                             .agg(F.count(F.lit(1)).alias("n")))
    run_until_caught_up(events, out_dir, sink)
    schema = T.StructType([T.StructField("day", T.DateType()), T.StructField("user_id", T.LongType()),
                           T.StructField("n", T.LongType())])
    return (read_updates(spark, out_dir, schema).groupBy("day")
            .agg(F.sum("n").cast("bigint").alias("n"), F.count_distinct("user_id").alias("n_users")))


def _complete_comment_stream(spark, source_dir, glob, max_files):
    rows = read_stream(spark, source_dir, "video_comments", glob, max_files)
    return complete_rows(with_parsed_uid(rows))


def first_comments_stream(spark: SparkSession, source_dir: str, out_dir: str,
                          glob: str | None = None, max_files: int | None = None) -> DataFrame:
    rows = _complete_comment_stream(spark, source_dir, glob, max_files)
    first = rows.groupBy("user_id", "video_id").agg(F.min(F.struct("row_id", "created_at")).alias("f"))
    sink = batch_folder_sink(out_dir, lambda b: b.select("user_id", "video_id", F.col("f.row_id").alias("row_id"),
                                                         F.col("f.created_at").alias("created_at")))
    run_until_caught_up(first, out_dir, sink, "update")
    schema = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("video_id", T.LongType()),
                           T.StructField("row_id", T.LongType()), T.StructField("created_at", T.TimestampType())])
    best = (read_updates(spark, out_dir, schema).groupBy("user_id", "video_id")
            .agg(F.min(F.struct("row_id", "created_at")).alias("f")))
    return best.select("user_id", "video_id", "f.row_id", "f.created_at")


def video_audience_counts_stream(spark: SparkSession, source_dir: str, out_dir: str,
                                 glob: str | None = None, max_files: int | None = None) -> DataFrame:
    rows = _complete_comment_stream(spark, source_dir, glob, max_files)
    rows = rows.dropDuplicates(["row_id"])
    sink = batch_folder_sink(out_dir, lambda b: b.groupBy("video_id", "user_id").agg(F.count(F.lit(1)).alias("n")))
    run_until_caught_up(rows, out_dir, sink)
    schema = T.StructType([T.StructField("video_id", T.LongType()), T.StructField("user_id", T.LongType()),
                           T.StructField("n", T.LongType())])
    return (read_updates(spark, out_dir, schema).groupBy("video_id")
            .agg(F.count_distinct("user_id").alias("n_users"), F.sum("n").cast("bigint").alias("n_comments")))


# --- Jobs over a data folder holding one file per table ---------------------

def stream_item_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_rating_counts_stream(spark, data_dir, run_folder(spark, "stream_item_rating_counts"))


def stream_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_ratings_stream(spark, data_dir, run_folder(spark, "stream_latest_ratings"))


def stream_daily_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_rating_counts_stream(spark, data_dir, run_folder(spark, "stream_daily_rating_counts"))


def stream_first_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_comments_stream(spark, data_dir, run_folder(spark, "stream_first_comments"))


def stream_video_audience_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return video_audience_counts_stream(spark, data_dir, run_folder(spark, "stream_video_audience_counts"))


# --- DuckDB statements of the final results, used as test oracles -----------

_VALID = """item_id IS NOT NULL AND rated_ts > 0 AND NOT isnan(rating)
  AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)"""

STREAM_ITEM_RATING_COUNTS_SQL = f"""
SELECT item_id, count(*) AS n FROM (SELECT DISTINCT * FROM ratings WHERE {_VALID}) GROUP BY item_id
"""

STREAM_LATEST_RATINGS_SQL = f"""
SELECT user_id, item_id, rating, make_timestamp(rated_ts * 1000000) AS rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_ts DESC, rating DESC) AS rn
  FROM ratings WHERE {_VALID}) WHERE rn = 1
"""

STREAM_DAILY_RATING_COUNTS_SQL = f"""
SELECT CAST(make_timestamp(rated_ts * 1000000) AS DATE) AS day, count(*) AS n, count(DISTINCT user_id) AS n_users
FROM (SELECT DISTINCT * FROM ratings WHERE {_VALID}) GROUP BY 1
"""

_CC = """
WITH p AS (SELECT *, TRY_CAST(NULLIF(regexp_extract(trim(comment_user_uid, ' '), '^([0-9]+)(\\.0+)?$', 1), '') AS BIGINT) AS uid
           FROM (SELECT DISTINCT * FROM video_comments)),
cc AS (SELECT row_id, video_id, make_timestamp(create_time * 1000000) AS created_at, uid AS user_id FROM p
       WHERE uid IS NOT NULL AND video_id IS NOT NULL AND comment_text IS NOT NULL AND create_time IS NOT NULL
         AND description IS NOT NULL AND tag IS NOT NULL AND comment_text <> '' AND description <> '' AND tag <> '')
"""

STREAM_FIRST_COMMENTS_SQL = _CC + """
SELECT user_id, video_id, min(row_id) AS row_id, arg_min(created_at, row_id) AS created_at FROM cc GROUP BY 1, 2
"""

STREAM_VIDEO_AUDIENCE_COUNTS_SQL = _CC + """
SELECT video_id, count(DISTINCT user_id) AS n_users, count(*) AS n_comments FROM cc GROUP BY video_id
"""
