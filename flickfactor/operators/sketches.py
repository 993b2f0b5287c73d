"""Bounded-memory summaries for very large rating logs.

Distinct counts use HyperLogLog sketches (lgK = 16: about 0.4% relative
standard error, 64 KiB per sketch) merged across partitions. Heavy items use
a frequent-items sketch that tracks at most a fixed number of items, so the
memory per task does not grow with the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 16
TRACKED_ITEMS = 10_000


def approx_entity_counts(valid: DataFrame) -> DataFrame:
    pair = F.xxhash64("user_id", "item_id")
    return valid.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K)).alias("n_users"),
        F.hll_sketch_estimate(F.hll_sketch_agg("item_id", HLL_LG_K)).alias("n_items"),
        F.hll_sketch_estimate(F.hll_sketch_agg(pair, HLL_LG_K)).alias("n_pairs"))


def approx_top_items(r: DataFrame, k: int = 15) -> DataFrame:
    """Up to k items by estimated count, ties by smaller item id, ranked 1..k."""
    from flickfactor.operators.ratings import top_k
    sketch = r.select(F.expr(f"approx_top_k(item_id, {int(k)}, {TRACKED_ITEMS})").alias("t"))
    est = sketch.select(F.explode("t").alias("e")).select(F.col("e.item").alias("item_id"), F.col("e.count").alias("n"))
    return top_k(est, "item_id", k)
