"""Connected components of a link table, computed by joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flickfactor.plans.workspace import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked id: (id, component_id).

    `links` has columns a and b in any order; nulls, self-links and repeats
    don't matter. Alternates the large-star and small-star steps, which hang
    every node under its smallest neighbour, until the links stay as they are.
    Minima are combined before the shuffle, so nodes with very many links
    don't gather them in one task.
    """
    edges = checkpointed(links.where("a != b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return (edges.select(F.col("v").alias("id"), F.col("u").alias("component_id"))
                    .union(edges.select("u", "u")).distinct())
        seen = state
        both = edges.select("u", "v").union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        large = both.where("v > u").join(lowest, "u").select("v", F.col("m").alias("u")).distinct()
        lowest = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(lowest, "v")
        edges = checkpointed(small.where("u != m").select(F.col("u").alias("v"), F.col("m").alias("u"))
                             .union(lowest.select("v", F.col("m").alias("u"))).distinct())
