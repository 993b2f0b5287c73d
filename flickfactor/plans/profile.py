"""Profile jobs over the current rating table: counts, top lists, the top block.

Every job reads the raw rating log and derives R (see
`flickfactor.operators.ratings.current_ratings`) before profiling it. The
SQL constants state the same results in DuckDB SQL over the raw tables and
serve as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flickfactor.operators import encoding, ratings as rt, sampling, sketches
from flickfactor.sources import read_table

TOP_K = 15


def load_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.current_ratings(read_table(spark, data_dir, "ratings"))


def user_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.counts_by(load_current_ratings(spark, data_dir), "user_id")


def item_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.counts_by(load_current_ratings(spark, data_dir), "item_id")


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.top_k(rt.counts_by(load_current_ratings(spark, data_dir), "user_id"), "user_id", TOP_K)


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.top_k(rt.counts_by(load_current_ratings(spark, data_dir), "item_id"), "item_id", TOP_K)


def top_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.top_user_ratings(load_current_ratings(spark, data_dir), TOP_K)


def top_block_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.top_block_ratings(load_current_ratings(spark, data_dir), TOP_K)


def top_block_rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the 15 most active raters rated the 15 most rated movies, as long-form cells."""
    block = rt.top_block_ratings(load_current_ratings(spark, data_dir), TOP_K).cache()
    return rt.rating_matrix_cells(block)


def top_block_rating_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same block pivoted: users as rows, movie ids as columns, empty cells null."""
    return rt.rating_matrix_pivot(rt.top_block_ratings(load_current_ratings(spark, data_dir), TOP_K))


def top_block_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per block cell: valid rating events (re-ratings included) and their mean rating."""
    raw = read_table(spark, data_dir, "ratings")
    cells = top_block_rating_matrix(spark, data_dir).select("user_id", "item_id")
    # At most 15 users and 15 items: restrict the raw log to them before deduplicating.
    in_block = (raw.join(F.broadcast(cells.select("user_id").distinct()), "user_id", "left_semi")
                .join(F.broadcast(cells.select("item_id").distinct()), "item_id", "left_semi"))
    events = (rt.clean_rating_log(in_block)
              .groupBy("user_id", "item_id")
              .agg(F.count(F.lit(1)).alias("n_events"), F.avg("rating").alias("mean_rating")))
    return (cells.join(events, ["user_id", "item_id"], "left")
            .select("user_id", "item_id", F.coalesce("n_events", F.lit(0)).alias("n_events"), "mean_rating"))


def rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.rating_profile(load_current_ratings(spark, data_dir))


def rating_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.rating_value_histogram(load_current_ratings(spark, data_dir))


def ratings_unknown_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.unknown_items(load_current_ratings(spark, data_dir), read_table(spark, data_dir, "movies"))


def top_items_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    movies = read_table(spark, data_dir, "movies")
    top = top_items(spark, data_dir)
    return (top.join(movies, "item_id", "left")
            .select("rank", "item_id", "n", "title", "genres"))


def encode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the user and movie dictionaries; return both as (kind, id, code)."""
    import os

    from flickfactor.plans.workspace import run_folder

    out = run_folder(spark, "encode_ids")
    r = load_current_ratings(spark, data_dir).cache()
    encoding.dense_codes(r, "user_id").write.mode("overwrite").parquet(os.path.join(out, "user_codes"))
    encoding.dense_codes(r, "item_id").write.mode("overwrite").parquet(os.path.join(out, "item_codes"))
    r.unpersist()
    users = spark.read.parquet(os.path.join(out, "user_codes"))
    items = spark.read.parquet(os.path.join(out, "item_codes"))
    return (users.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "code")
            .unionByName(items.select(F.lit("item").alias("kind"), F.col("item_id").alias("id"), "code")))


def holdout_split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    from flickfactor.plans.workspace import checkpointed

    r = checkpointed(load_current_ratings(spark, data_dir))
    split = sampling.holdout_split(r, ["user_id", "item_id"], 0.1, 42)
    return sampling.split_sizes(split)


def approx_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimates of distinct users, movies and pairs among valid ratings."""
    return sketches.approx_entity_counts(rt.valid_ratings(read_table(spark, data_dir, "ratings")))


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most rated movies from a frequent-items sketch of the current ratings."""
    return sketches.approx_top_items(load_current_ratings(spark, data_dir), TOP_K)


# --- DuckDB statements of the same results, used as test oracles -----------

# R: valid ratings reduced to the latest row per (user, item), ties by higher rating.
CURRENT_RATINGS_SQL = """
WITH valid AS (
  SELECT user_id, item_id, rating, rated_ts FROM ratings
  WHERE item_id IS NOT NULL AND rated_ts > 0 AND NOT isnan(rating)
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
), r AS (
  SELECT user_id, item_id, rating, rated_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_ts DESC, rating DESC) AS rn
    FROM valid) WHERE rn = 1
)
"""

USER_RATING_COUNTS_SQL = CURRENT_RATINGS_SQL + "SELECT user_id, count(*) AS n FROM r GROUP BY user_id"

ITEM_RATING_COUNTS_SQL = CURRENT_RATINGS_SQL + "SELECT item_id, count(*) AS n FROM r GROUP BY item_id"

TOP_USERS_SQL = CURRENT_RATINGS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, user_id) AS INTEGER) AS rank, user_id, n
FROM (SELECT user_id, count(*) AS n FROM r GROUP BY user_id) ORDER BY n DESC, user_id LIMIT 15
"""

TOP_ITEMS_SQL = CURRENT_RATINGS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, item_id) AS INTEGER) AS rank, item_id, n
FROM (SELECT item_id, count(*) AS n FROM r GROUP BY item_id) ORDER BY n DESC, item_id LIMIT 15
"""

TOP_LISTS_SQL = """,
un AS (SELECT user_id, count(*) AS user_n FROM r GROUP BY user_id),
inn AS (SELECT item_id, count(*) AS item_n FROM r GROUP BY item_id),
tu AS (SELECT * FROM un ORDER BY user_n DESC, user_id LIMIT 15),
ti AS (SELECT * FROM inn ORDER BY item_n DESC, item_id LIMIT 15),
blk AS (SELECT r.user_id, r.item_id, r.rating, tu.user_n, ti.item_n
        FROM r JOIN tu USING (user_id) JOIN ti USING (item_id))
"""

TOP_USER_RATINGS_SQL = CURRENT_RATINGS_SQL + TOP_LISTS_SQL + """
SELECT r.user_id, r.item_id, r.rating, tu.user_n FROM r JOIN tu USING (user_id)
"""

TOP_BLOCK_RATINGS_SQL = CURRENT_RATINGS_SQL + TOP_LISTS_SQL + "SELECT * FROM blk"

TOP_BLOCK_RATING_MATRIX_SQL = CURRENT_RATINGS_SQL + TOP_LISTS_SQL + """,
bu AS (SELECT DISTINCT user_id, user_n FROM blk),
bi AS (SELECT DISTINCT item_id, item_n FROM blk)
SELECT bu.user_id, bi.item_id, CAST(s.rating AS DOUBLE) AS rating, bu.user_n, bi.item_n
FROM bu CROSS JOIN bi
LEFT JOIN (SELECT user_id, item_id, sum(rating) AS rating FROM blk GROUP BY ALL) s
  ON s.user_id = bu.user_id AND s.item_id = bi.item_id
"""

TOP_BLOCK_RATING_COUNTS_SQL = CURRENT_RATINGS_SQL + TOP_LISTS_SQL + """,
bu AS (SELECT DISTINCT user_id FROM blk),
bi AS (SELECT DISTINCT item_id FROM blk),
ev AS (SELECT DISTINCT user_id, item_id, rating, rated_ts FROM valid)
SELECT bu.user_id, bi.item_id, count(ev.rating) AS n_events, avg(ev.rating) AS mean_rating
FROM bu CROSS JOIN bi
LEFT JOIN ev ON ev.user_id = bu.user_id AND ev.item_id = bi.item_id
GROUP BY bu.user_id, bi.item_id
"""

RATING_PROFILE_SQL = CURRENT_RATINGS_SQL + """
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       min(rating) AS min_rating, max(rating) AS max_rating FROM r
"""

RATING_VALUE_HISTOGRAM_SQL = CURRENT_RATINGS_SQL + """
SELECT rating, count(*) AS n, count(*) / (SELECT count(*) FROM r) AS share FROM r GROUP BY rating
"""

RATINGS_UNKNOWN_ITEMS_SQL = CURRENT_RATINGS_SQL + """
SELECT item_id, count(*) AS n, count(DISTINCT user_id) AS n_users FROM r
WHERE item_id NOT IN (SELECT item_id FROM movies) GROUP BY item_id
"""

TOP_ITEMS_WITH_TITLES_SQL = CURRENT_RATINGS_SQL + """
SELECT t.rank, t.item_id, t.n, m.title, m.genres FROM (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, item_id) AS INTEGER) AS rank, item_id, n
  FROM (SELECT item_id, count(*) AS n FROM r GROUP BY item_id) ORDER BY n DESC, item_id LIMIT 15) t
LEFT JOIN movies m USING (item_id)
"""

ENCODE_IDS_SQL = CURRENT_RATINGS_SQL + """
SELECT 'user' AS kind, user_id AS id, CAST(dense_rank() OVER (ORDER BY user_id) - 1 AS BIGINT) AS code
FROM (SELECT DISTINCT user_id FROM r)
UNION ALL
SELECT 'item', item_id, CAST(dense_rank() OVER (ORDER BY item_id) - 1 AS BIGINT) FROM (SELECT DISTINCT item_id FROM r)
"""

HOLDOUT_SPLIT_SIZES_SQL = CURRENT_RATINGS_SQL + """
SELECT 'test' AS split, CAST(ceil(0.1 * count(*)) AS BIGINT) AS n FROM r
UNION ALL
SELECT 'train', CAST(count(*) - ceil(0.1 * count(*)) AS BIGINT) FROM r
"""
