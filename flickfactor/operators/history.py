"""The rating log over time: versions of each rating, and what was known before each of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flickfactor.operators.ratings import valid_ratings

DAY = 86_400


def rating_versions(raw: DataFrame) -> DataFrame:
    """One row per pair and second of the valid ratings: (user_id, item_id, rated_ts, rating, next_ts, replaced).

    Of several ratings in one second the highest counts. `next_ts` is when the
    pair's next version begins, `replaced` the rating of the one before.
    """
    versions = valid_ratings(raw).groupBy("user_id", "item_id", "rated_ts").agg(F.max("rating").alias("rating"))
    pair = Window.partitionBy("user_id", "item_id").orderBy("rated_ts")
    return versions.withColumn("next_ts", F.lead("rated_ts").over(pair)).withColumn("replaced", F.lag("rating").over(pair))


def ratings_as_of(history: DataFrame, seconds: int) -> DataFrame:
    """The current rating table as it was at a time, from a history table with valid_from and valid_to."""
    at = F.timestamp_seconds(F.lit(seconds))
    return (history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
            .select("user_id", "item_id", "rating", F.col("valid_from").alias("rated_at")))


def known_before(versions: DataFrame, key: str, prefix: str) -> DataFrame:
    """Number and mean of a user's or movie's ratings just before each second in which one changes.

    Returns (key, rated_ts, <prefix>_n, <prefix>_mean). Changes are summed up by
    day first, so a very active key is added up in one task only by its days.
    """
    changes = (versions.groupBy(key, "rated_ts")
               .agg(F.count(F.when(F.col("replaced").isNull(), 1)).alias("new"), F.sum(F.col("rating") - F.coalesce("replaced", F.lit(0.0))).alias("added"))
               .withColumn("day", F.floor(F.col("rated_ts") / DAY)))
    before = lambda order: order.rowsBetween(Window.unboundedPreceding, -1)
    days = before(Window.partitionBy(key).orderBy("day"))
    by_day = (changes.groupBy(key, "day").agg(F.sum("new").alias("new"), F.sum("added").alias("added"))
              .select(key, "day", F.sum("new").over(days).alias("day_n"), F.sum("added").over(days).alias("day_sum")))
    seconds = before(Window.partitionBy(key, "day").orderBy("rated_ts"))
    within = changes.select(key, "day", "rated_ts", F.sum("new").over(seconds).alias("n"), F.sum("added").over(seconds).alias("sum"))
    zero = lambda name: F.coalesce(name, F.lit(0))
    total = within.join(by_day, [key, "day"]).select(key, "rated_ts", (zero("day_n") + zero("n")).alias("n"), (zero("day_sum") + zero("sum")).alias("sum"))
    return total.select(key, "rated_ts", F.col("n").alias(f"{prefix}_n"), F.when(F.col("n") > 0, F.col("sum") / F.col("n")).alias(f"{prefix}_mean"))


def point_in_time_features(versions: DataFrame) -> DataFrame:
    """Each pair's last version, with its user's and movie's number and mean of ratings until then."""
    last = versions.where("next_ts is null").select("user_id", "item_id", "rating", "rated_ts")
    return (last.join(known_before(versions, "user_id", "user"), ["user_id", "rated_ts"])
            .join(known_before(versions, "item_id", "item"), ["item_id", "rated_ts"])
            .select("user_id", "item_id", "rating", F.timestamp_seconds("rated_ts").alias("rated_at"), "user_n", "user_mean", "item_n", "item_mean"))
