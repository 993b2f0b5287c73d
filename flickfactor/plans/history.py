"""Jobs over the rating log's past: rating history, features without a look ahead, lasting id codes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flickfactor.functions.timecols import utc_month
from flickfactor.operators import history as hs
from flickfactor.operators.id_dictionary import extend_dictionary
from flickfactor.operators.ratings import valid_ratings
from flickfactor.plans.ingest import VALID_RATING_SQL
from flickfactor.plans.workspace import checkpointed, run_folder
from flickfactor.sources import read_table


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each rating with the time it held; `ratings_as_of` reads the table as of any date."""
    path = os.path.join(run_folder(spark, "rating_history"), "rating_history")
    versions = hs.rating_versions(read_table(spark, data_dir, "ratings"))
    (versions.select("user_id", "item_id", "rating", F.timestamp_seconds("rated_ts").alias("valid_from"), F.timestamp_seconds("next_ts").alias("valid_to"))
     .write.mode("overwrite").parquet(path))
    return spark.read.parquet(path)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each current rating, how much and how well its user and its movie had been rated until then."""
    path = os.path.join(run_folder(spark, "point_in_time_features"), "features")
    hs.point_in_time_features(checkpointed(hs.rating_versions(read_table(spark, data_dir, "ratings")))).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def rated_ids(raw: DataFrame) -> DataFrame:
    """Users and movies of the valid ratings with the months they occur in: (kind, id, month)."""
    rows = valid_ratings(raw).select("user_id", "item_id", utc_month("rated_ts").alias("month"))
    return (rows.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "month").distinct()
            .union(rows.select(F.lit("item"), "item_id", "month").distinct()))


def lasting_id_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all users and movies, given out month by month and never changed."""
    return extend_dictionary(spark, checkpointed(rated_ids(read_table(spark, data_dir, "ratings"))), run_folder(spark, "lasting_id_codes"))


RATING_VERSIONS_SQL = f"""
WITH v AS (SELECT user_id, item_id, rated_ts, max(rating) AS rating FROM ratings WHERE {VALID_RATING_SQL} GROUP BY ALL)
"""

RATING_HISTORY_SQL = RATING_VERSIONS_SQL + """
SELECT user_id, item_id, rating, make_timestamp(rated_ts * 1000000) AS valid_from,
       make_timestamp(lead(rated_ts) OVER (PARTITION BY user_id, item_id ORDER BY rated_ts) * 1000000) AS valid_to
FROM v
"""

POINT_IN_TIME_FEATURES_SQL = RATING_VERSIONS_SQL + """,
spans AS (SELECT *, lead(rated_ts) OVER (PARTITION BY user_id, item_id ORDER BY rated_ts) AS next_ts FROM v),
r AS (SELECT * FROM spans WHERE next_ts IS NULL),
u AS (SELECT r.user_id, r.item_id, count(*) AS n, avg(s.rating) AS mean FROM r JOIN spans s
      ON s.user_id = r.user_id AND s.rated_ts < r.rated_ts AND (s.next_ts IS NULL OR s.next_ts >= r.rated_ts) GROUP BY ALL),
i AS (SELECT r.user_id, r.item_id, count(*) AS n, avg(s.rating) AS mean FROM r JOIN spans s
      ON s.item_id = r.item_id AND s.rated_ts < r.rated_ts AND (s.next_ts IS NULL OR s.next_ts >= r.rated_ts) GROUP BY ALL)
SELECT r.user_id, r.item_id, r.rating, make_timestamp(r.rated_ts * 1000000) AS rated_at,
       coalesce(u.n, 0) AS user_n, u.mean AS user_mean, coalesce(i.n, 0) AS item_n, i.mean AS item_mean
FROM r LEFT JOIN u USING (user_id, item_id) LEFT JOIN i USING (user_id, item_id)
"""

LASTING_ID_CODES_SQL = f"""
WITH ids AS (
  SELECT unnest(['user', 'item']) AS kind, unnest([user_id, item_id]) AS id, strftime(make_timestamp(rated_ts * 1000000), '%Y-%m') AS month
  FROM ratings WHERE {VALID_RATING_SQL}
), first AS (SELECT kind, id, min(month) AS batch_month FROM ids GROUP BY kind, id)
SELECT kind, id, row_number() OVER (PARTITION BY kind ORDER BY batch_month, id) - 1 AS code, batch_month FROM first
"""
