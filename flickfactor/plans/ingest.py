"""Ingest jobs: read raw exports with explicit schemas, validate, write tables.

Each job writes its table(s) under a fresh run folder in the shared
checkpoint folder and returns the written table read back, so the returned
DataFrame has no lineage into the raw files. Writes use overwrite mode, so a
re-run on the same input leaves the same table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flickfactor.functions.text import normalise_tag
from flickfactor.functions.timecols import utc_month, utc_year
from flickfactor.functions.validation import is_valid_rating
from flickfactor.operators import batches as bt, comments as cm, ratings as rt
from flickfactor.plans.workspace import checkpointed, run_folder
from flickfactor.sources import read_table
from flickfactor.sources.comment_csv import COMMENT_EXPORT, FILE, RAW, read_by_header


def write_rating_log(raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the clean rating log (partitioned by year) and the quarantine table."""
    clean_path = os.path.join(out_dir, "ratings_clean")
    quarantine_path = os.path.join(out_dir, "ratings_quarantine")
    (rt.clean_rating_log(raw).withColumn("year", utc_year(F.unix_seconds("rated_at")))
     .write.mode("overwrite").partitionBy("year").parquet(clean_path))
    rt.quarantined_ratings(raw).write.mode("overwrite").parquet(quarantine_path)
    return {"clean": clean_path, "quarantine": quarantine_path}


def ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rating log: one row per distinct valid raw row, rated_at as a timestamp."""
    paths = write_rating_log(read_table(spark, data_dir, "ratings"), run_folder(spark, "ingest_ratings"))
    return spark.read.parquet(paths["clean"]).select("user_id", "item_id", "rating", "rated_at")


def quarantine_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid raw rating rows with the first rule each breaks."""
    paths = write_rating_log(read_table(spark, data_dir, "ratings"), run_folder(spark, "ingest_ratings"))
    return spark.read.parquet(paths["quarantine"])


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the current rating table (one latest valid rating per pair)."""
    path = os.path.join(run_folder(spark, "latest_ratings"), "ratings_current")
    rt.current_ratings(read_table(spark, data_dir, "ratings")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ingest_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    path = os.path.join(run_folder(spark, "ingest_movies"), "movies")
    read_table(spark, data_dir, "movies").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ingest_links(spark: SparkSession, data_dir: str) -> DataFrame:
    path = os.path.join(run_folder(spark, "ingest_links"), "movie_links")
    read_table(spark, data_dir, "movie_links").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def tag_table(raw_tags: DataFrame) -> DataFrame:
    """Distinct non-null tags with a normalised form and a timestamp."""
    tags = raw_tags.filter(F.col("tag").isNotNull()).dropDuplicates(["user_id", "item_id", "tag", "tagged_ts"])
    return tags.select("user_id", "item_id", "tag", normalise_tag("tag").alias("tag_norm"),
                       F.timestamp_seconds("tagged_ts").alias("tagged_at"))


def ingest_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    path = os.path.join(run_folder(spark, "ingest_tags"), "movie_tags")
    tag_table(read_table(spark, data_dir, "movie_tags")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def movie_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and rows per (movie, normalised tag)."""
    tags = tag_table(read_table(spark, data_dir, "movie_tags"))
    return tags.groupBy("item_id", "tag_norm").agg(F.count_distinct("user_id").alias("n_users"),
                                                   F.count(F.lit(1)).alias("n_rows"))


def write_comment_tables(raw: DataFrame, out_dir: str) -> dict[str, str]:
    comments_path = os.path.join(out_dir, "comments")
    quarantine_path = os.path.join(out_dir, "comments_quarantine")
    cm.parsed_comments(raw).write.mode("overwrite").parquet(comments_path)
    cm.quarantined_comments(raw).write.mode("overwrite").parquet(quarantine_path)
    return {"comments": comments_path, "quarantine": quarantine_path}


def load_comment_csv(spark: SparkSession, path: str, out_dir: str) -> dict[str, str]:
    """Load a CSV export of the comment log into a comment table and two quarantine tables.

    `malformed` has the records that don't fit their columns, with their raw
    text; `quarantine` the rows whose commenter id is missing or unreadable.
    Returns the tables' paths.
    """
    parsed = checkpointed(read_by_header(spark, path, COMMENT_EXPORT))  # every file is parsed once
    malformed_path = os.path.join(out_dir, "comments_malformed")
    parsed.where(F.col(RAW).isNotNull()).select(RAW, FILE).write.mode("overwrite").parquet(malformed_path)
    return write_comment_tables(parsed.where(F.col(RAW).isNull()).drop(RAW, FILE), out_dir) | {"malformed": malformed_path}


def ingest_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = write_comment_tables(read_table(spark, data_dir, "video_comments"), run_folder(spark, "ingest_comments"))
    return spark.read.parquet(paths["comments"])


def quarantine_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = write_comment_tables(read_table(spark, data_dir, "video_comments"), run_folder(spark, "ingest_comments"))
    return spark.read.parquet(paths["quarantine"])


# --- DuckDB statements of the same results, used as test oracles -----------

VALID_RATING_SQL = """(item_id IS NOT NULL AND rated_ts > 0 AND NOT isnan(rating)
  AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0))"""

CLEAN_RATING_LOG_SQL = f"""
SELECT DISTINCT user_id, item_id, rating, make_timestamp(rated_ts * 1000000) AS rated_at
FROM ratings WHERE {VALID_RATING_SQL}
"""

QUARANTINE_RATINGS_SQL = """
SELECT user_id, item_id, rating, rated_ts,
  CASE WHEN item_id IS NULL THEN 'missing_item'
       WHEN rating IS NULL OR isnan(rating) THEN 'missing_rating'
       WHEN rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'off_scale'
       WHEN rated_ts IS NULL OR rated_ts <= 0 THEN 'bad_time' END AS reason
FROM ratings
WHERE reason IS NOT NULL
"""

LATEST_RATINGS_SQL = f"""
SELECT user_id, item_id, rating, make_timestamp(rated_ts * 1000000) AS rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_ts DESC, rating DESC) AS rn
  FROM ratings WHERE {VALID_RATING_SQL}) WHERE rn = 1
"""

INGEST_MOVIES_SQL = "SELECT item_id, title, genres FROM movies"

INGEST_LINKS_SQL = "SELECT item_id, imdb_id, tmdb_id FROM movie_links"

# Commenter ids: trimmed text of digits with an optional '.000' tail that fits BIGINT.
PARSED_UID_SQL = """TRY_CAST(NULLIF(regexp_extract(trim(comment_user_uid, ' '), '^([0-9]+)(\\.0+)?$', 1), '') AS BIGINT)"""

DISTINCT_COMMENTS_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id) AS rn FROM video_comments) WHERE rn = 1
"""

INGEST_COMMENTS_SQL = f"""
SELECT row_id, video_id, comment_text, make_timestamp(create_time * 1000000) AS created_at,
       {PARSED_UID_SQL} AS user_id, description, tag
FROM ({DISTINCT_COMMENTS_SQL}) WHERE user_id IS NOT NULL
"""

QUARANTINE_COMMENTS_SQL = f"""
SELECT row_id, comment_user_uid,
  CASE WHEN comment_user_uid IS NULL OR trim(comment_user_uid, ' ') = ''
         OR lower(trim(comment_user_uid, ' ')) IN ('na', 'null') THEN 'missing_uid'
       ELSE 'bad_uid' END AS reason
FROM ({DISTINCT_COMMENTS_SQL}) WHERE {PARSED_UID_SQL} IS NULL
"""


# --- Monthly batch maintenance of the current rating table -----------------


KEYED = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("item_id", T.LongType()), T.StructField("rating", T.DoubleType()),
                      T.StructField("rated_ts", T.LongType()), T.StructField("batch_month", T.StringType())])


def _month_batches(raw: DataFrame) -> DataFrame:
    valid = raw.filter(is_valid_rating())
    return valid.withColumn("batch_month", utc_month("rated_ts"))


def _latest_of_month(rows: DataFrame) -> DataFrame:
    """One row per month and pair: its latest rating, of equally late ones the highest."""
    return (rows.groupBy("batch_month", "user_id", "item_id")
            .agg(F.max(F.struct(F.col("rated_ts").alias("t"), F.col("rating").alias("r"))).alias("m"))
            .select("user_id", "item_id", F.col("m.r").alias("rating"), F.col("m.t").alias("rated_ts"), "batch_month"))


def _merge_late_ratings(spark: SparkSession, raw: DataFrame, table_dir: str, log: bt.BatchLog) -> None:
    """Commit what committed months have gained, each as a batch named '<month>+<number of batches before>'."""
    done = log.applied()
    merged = bt.read_partitions(spark, table_dir, KEYED, "batch_month", done).drop("batch_month")
    months = _month_batches(raw).where(F.col("batch_month").isin(done))
    late = checkpointed(_latest_of_month(months).join(merged, merged.columns, "left_anti"))
    gained = sorted(row["batch_month"] for row in late.select("batch_month").distinct().collect())
    if gained:
        suffix = f"+{len(done)}"
        bt.write_batch_partitions(late.withColumn("batch_month", F.concat("batch_month", F.lit(suffix))), table_dir, "batch_month")
        log.record_many(len(done), [month + suffix for month in gained])


def apply_monthly_batches(spark: SparkSession, raw: DataFrame, table_dir: str,
                          stop_after: int | None = None, months_per_job: int = 12) -> DataFrame:
    """Merge valid ratings into the keyed table one UTC month at a time, in month order.

    Pending months are applied in order, `months_per_job` consecutive months
    per Spark job (each month reduced to one row per pair in its own
    partition), and committed after their job. Committed months are not merged
    again, so calling this again resumes after a stop. Ratings that `raw` has got
    since then for a committed month are merged as a late batch of that month.
    `stop_after` applies at most that many new months (used to exercise
    restarts). Returns the keyed table.
    """
    log = bt.BatchLog(spark, table_dir)
    done = log.applied()
    if done:
        _merge_late_ratings(spark, raw, table_dir, log)
        done = log.applied()
    new = _month_batches(raw).filter(~F.col("batch_month").isin(done)) if done else _month_batches(raw)
    months = sorted(r["batch_month"] for r in new.select("batch_month").distinct().collect())
    # One pass over the months that aren't committed yet, partitioned by month; each job then reads only its months.
    staged = os.path.join(table_dir, f"staged_after_{len(done)}")
    if months:
        new.repartition("batch_month", "user_id").write.mode("overwrite").partitionBy("batch_month").parquet(staged)
    pending = list(enumerate(months, len(done)))
    if stop_after is not None:
        pending = pending[:stop_after]
    for start in range(0, len(pending), months_per_job):
        chunk = pending[start:start + months_per_job]
        labels = [m for _, m in chunk]
        batch = spark.read.parquet(staged).filter(F.col("batch_month").isin(labels))
        bt.write_batch_partitions(_latest_of_month(batch), table_dir, "batch_month")
        log.record_many(chunk[0][0], labels)
    return keyed_rating_table(spark, table_dir)


def keyed_rating_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The keyed table over committed batches: one row per pair with its batch month."""
    committed = bt.BatchLog(spark, table_dir).applied()
    if not committed:
        return spark.createDataFrame([], "user_id bigint, item_id bigint, rating double, rated_at timestamp, batch_month string")
    rows = bt.read_partitions(spark, table_dir, KEYED, "batch_month", committed)
    best = (rows.groupBy("user_id", "item_id")
            .agg(F.max(F.struct("rated_ts", "rating", "batch_month")).alias("m")))
    return best.select("user_id", "item_id", F.col("m.rating").alias("rating"),
                       F.timestamp_seconds("m.rated_ts").alias("rated_at"), F.substring("m.batch_month", 1, 7).alias("batch_month"))


def upsert_rating_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every monthly batch and write the compacted current table."""
    table_dir = run_folder(spark, "upsert_rating_batches")
    keyed = apply_monthly_batches(spark, read_table(spark, data_dir, "ratings"), table_dir)
    out = os.path.join(table_dir, "current")
    keyed.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
