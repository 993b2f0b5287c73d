"""Rating-log operators: validation, the current-rating table and its profile.

`current_ratings` is the table every profile, model and recommendation job
reads: valid rows reduced to one per (user, item), the latest by time, ties
broken by the higher rating. The reduction is a `max` over a struct, so it is
a hash aggregate with map-side partial aggregation rather than a sorted window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flickfactor.functions.validation import is_valid_rating, rating_reject_reason

RAW_COLUMNS = ["user_id", "item_id", "rating", "rated_ts"]


def valid_ratings(raw: DataFrame) -> DataFrame:
    """Raw rows that pass validation, unchanged."""
    return raw.filter(is_valid_rating())


def clean_rating_log(raw: DataFrame) -> DataFrame:
    """Distinct valid rows with a proper timestamp; re-ratings stay separate rows."""
    return (valid_ratings(raw).select(*RAW_COLUMNS).dropDuplicates(RAW_COLUMNS)
            .select("user_id", "item_id", "rating",
                    F.timestamp_seconds("rated_ts").alias("rated_at")))


def quarantined_ratings(raw: DataFrame) -> DataFrame:
    """Every invalid raw row, repeats kept, with the first rule it breaks."""
    return (raw.withColumn("reason", rating_reject_reason())
            .filter(F.col("reason").isNotNull())
            .select(*RAW_COLUMNS, "reason"))


def latest_per_pair(valid: DataFrame, time_col: str = "rated_ts") -> DataFrame:
    """One row per (user_id, item_id): greatest time, ties by higher rating.

    Valid ratings are half stars from 0.5 to 5.0, so 2 * rating fits in four
    bits: (time * 16 + 2 * rating) orders rows by time, then rating. Its max is
    a fixed-width hash aggregate with partial aggregation before the shuffle.
    """
    packed = F.col(time_col) * F.lit(16) + (F.col("rating") * F.lit(2)).cast("long")
    best = valid.groupBy("user_id", "item_id").agg(F.max(packed).alias("_m"))
    return best.select("user_id", "item_id",
                       (F.col("_m").bitwiseAND(F.lit(15)).cast("double") / F.lit(2.0)).alias("rating"),
                       F.shiftright("_m", 4).alias(time_col))


def current_ratings(raw: DataFrame) -> DataFrame:
    """The current rating table R: (user_id, item_id, rating, rated_at)."""
    latest = latest_per_pair(valid_ratings(raw))
    return latest.select("user_id", "item_id", "rating",
                         F.timestamp_seconds("rated_ts").alias("rated_at"))


def counts_by(df: DataFrame, key: str) -> DataFrame:
    """Rows per key as (key, n)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def top_k(counts: DataFrame, key: str, k: int = 15) -> DataFrame:
    """The k keys with the greatest n, ties by smaller key, ranked 1..k.

    The limit runs as a per-partition top-k followed by a merge of k rows per
    partition, so the ranking window below only ever sees k rows.
    """
    top = counts.orderBy(F.desc("n"), F.asc(key)).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc(key))
    return top.select(F.row_number().over(w).alias("rank"), key, "n")


def top_user_ratings(r: DataFrame, k: int = 15) -> DataFrame:
    top = top_k(counts_by(r, "user_id"), "user_id", k).select("user_id", F.col("n").alias("user_n"))
    return r.join(F.broadcast(top), "user_id").select("user_id", "item_id", "rating", "user_n")


def top_block_ratings(r: DataFrame, k: int = 15) -> DataFrame:
    """Observed cells where a top-k user rated a top-k item; both tops chosen independently."""
    users = top_k(counts_by(r, "user_id"), "user_id", k).select("user_id", F.col("n").alias("user_n"))
    items = top_k(counts_by(r, "item_id"), "item_id", k).select("item_id", F.col("n").alias("item_n"))
    return (r.join(F.broadcast(users), "user_id").join(F.broadcast(items), "item_id")
            .select("user_id", "item_id", "rating", "user_n", "item_n"))


def rating_matrix_pivot(block: DataFrame, agg=F.sum) -> DataFrame:
    """Users as rows, items as columns (both ascending), empty cells null.

    The block has at most k x k cells, so collecting its item ids to name the
    pivot columns is bounded by k.
    """
    item_ids = sorted(r["item_id"] for r in block.select("item_id").distinct().collect())
    return (block.groupBy("user_id").pivot("item_id", item_ids).agg(agg("rating"))
            .orderBy("user_id"))


def rating_matrix_cells(block: DataFrame, agg=F.sum) -> DataFrame:
    """The pivoted block back in long form, one row per (block user, block item), nulls kept."""
    pivot = rating_matrix_pivot(block, agg)
    value_cols = [c for c in pivot.columns if c != "user_id"]
    users = block.select("user_id", "user_n").distinct()
    items = block.select("item_id", "item_n").distinct()
    if not value_cols:
        return block.select("user_id", "item_id", "rating", "user_n", "item_n")
    long = (pivot.unpivot(["user_id"], value_cols, "item", "rating")
            .select("user_id", F.col("item").cast("bigint").alias("item_id"),
                    F.col("rating").cast("double").alias("rating")))
    return (long.join(F.broadcast(users), "user_id").join(F.broadcast(items), "item_id")
            .select("user_id", "item_id", "rating", "user_n", "item_n"))


def rating_profile(r: DataFrame) -> DataFrame:
    return r.agg(F.count(F.lit(1)).alias("n_ratings"),
                 F.count_distinct("user_id").alias("n_users"),
                 F.count_distinct("item_id").alias("n_items"),
                 F.min("rating").alias("min_rating"),
                 F.max("rating").alias("max_rating"))


def rating_range(r: DataFrame) -> tuple[float, float]:
    """(lo, hi) of the current ratings, the range bounded scorers rescale to; (0, 0) without ratings."""
    row = r.agg(F.min("rating").alias("lo"), F.max("rating").alias("hi")).first()
    return float(row["lo"] or 0), float(row["hi"] or 0)


def rating_value_histogram(r: DataFrame) -> DataFrame:
    # At most ten star values exist after validation, so the window is tiny.
    hist = r.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return hist.select("rating", "n", (F.col("n") / total).alias("share"))


def unknown_items(r: DataFrame, movies: DataFrame) -> DataFrame:
    orphans = r.join(movies.select("item_id"), "item_id", "left_anti")
    return orphans.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"),
                                          F.count_distinct("user_id").alias("n_users"))
