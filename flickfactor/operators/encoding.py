"""Dense 0-based codes in key order, computed without a single-task window.

A global `row_number()` with no partition runs in one task. Instead the keys
are cut into buckets by sampled quantile boundaries (any boundaries work, as
long as the bucket is a non-decreasing function of the key), each bucket is
counted, and a key's code is its bucket's offset plus its row number within
the bucket. Only the boundaries (a few dozen numbers) and the per-bucket
counts pass through the Spark driver; buckets are sized so one bucket fits a task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 4_000_000


def _bucket_of(c: Column, bounds: list[int], lo: int = 0, hi: int | None = None) -> Column:
    """Index of the bucket holding c: bucket i covers bounds[i-1] <= c < bounds[i]."""
    if hi is None:
        hi = len(bounds)
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi + 1) // 2
    return F.when(c >= F.lit(bounds[mid - 1]), _bucket_of(c, bounds, mid, hi)).otherwise(
        _bucket_of(c, bounds, lo, mid - 1))


def _boundaries(keys: DataFrame, key: str, n: int) -> list[int]:
    n_buckets = max(1, math.ceil(n / ROWS_PER_BUCKET))
    if n_buckets == 1:
        return []
    probs = [i / n_buckets for i in range(1, n_buckets)]
    qs = keys.approxQuantile(key, probs, 0.001)
    return sorted({int(q) for q in qs})


def dense_codes(keys: DataFrame, key: str, code: str = "code") -> DataFrame:
    """Codes 0..n-1 for the distinct values of numeric column `key`, ascending."""
    ids = keys.select(key).where(F.col(key).isNotNull()).distinct()
    n = ids.count()
    bounds = _boundaries(ids, key, n)
    ids = ids.withColumn("_b", _bucket_of(F.col(key), bounds))
    sizes = ids.groupBy("_b").agg(F.count(F.lit(1)).alias("_size"))
    # One row per bucket: the prefix sum is a window over at most a few hundred rows.
    offsets = sizes.select("_b", (F.sum("_size").over(Window.orderBy("_b")) - F.col("_size")).alias("_off"))
    within = Window.partitionBy("_b").orderBy(key)
    return (ids.join(F.broadcast(offsets), "_b")
            .select(key, (F.col("_off") + F.row_number().over(within) - 1).alias(code)))


def ordered_codes(counts: DataFrame, key: str, by: str, code: str = "rank") -> DataFrame:
    """1-based position of each key ordered by `by` descending, then key ascending.

    Used to rank items by popularity. Keys are unique in `counts`. Positions are
    (number of keys with a greater `by`) + (position among keys with equal `by`).
    The first term comes from the table of distinct `by` values, whose size is
    at most sqrt(2 * sum(by)) for counts; the second from key buckets as in
    `dense_codes`.
    """
    n = counts.count()
    bounds = _boundaries(counts.select(key), key, n)
    keyed = counts.select(key, by).withColumn("_b", _bucket_of(F.col(key), bounds))
    cells = keyed.groupBy(by, "_b").agg(F.count(F.lit(1)).alias("_size"))
    per_value = cells.groupBy(by).agg(F.sum("_size").alias("_vsize"))
    value_off = per_value.select(by, (F.sum("_vsize").over(Window.orderBy(F.desc(by))) - F.col("_vsize")).alias("_voff"))
    cell_off = cells.select(by, "_b", (F.sum("_size").over(Window.partitionBy(by).orderBy("_b")) - F.col("_size")).alias("_boff"))
    within = Window.partitionBy(by, "_b").orderBy(key)
    return (keyed.join(cell_off, [by, "_b"]).join(value_off, by)
            .select(key, by, (F.col("_voff") + F.col("_boff") + F.row_number().over(within)).alias(code)))


def encode_pairs(r: DataFrame, user_col: str = "user_id", item_col: str = "item_id"):
    """(user dictionary, item dictionary, r with user_code and item_code)."""
    users = dense_codes(r, user_col, "user_code")
    items = dense_codes(r, item_col, "item_code")
    coded = r.join(users, user_col).join(items, item_col)
    return users, items, coded
