"""Videos whose audiences overlap most, exactly, from (user, video) pairs.

Videos are compared through the users they share, which makes a user with n
videos worth n * n pairs. The few most active users would dominate the work, so
they are left out of that join and handled by pattern instead: each video is
marked with the set of most active users in its audience. Videos that share
nobody else differ only in that set, their size and their id, so for each set
the best few videos of every other set are enough. There are at most 2 ** 10
sets, whatever the size of the data. The pairs of all other users are dealt out
to several tasks in proportion to their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flickfactor.operators.ratings import counts_by, top_k
from flickfactor.plans.workspace import checkpointed

ACTIVE_USERS = 10
VIDEOS_PER_PART = 1000


def _closeness(shared: Column, size: Column) -> Column:
    """shared ** 2 / size in exact decimals: orders one video's partners as the similarity does, ties included."""
    return (shared * shared).cast("decimal(28,10)") / size.cast("decimal(10,0)")


def _best(rows: DataFrame, key: str, n: int) -> DataFrame:
    """The n closest partners of each key: closest, then most shared users, then smallest id."""
    order = Window.partitionBy(key).orderBy(F.desc(_closeness(F.col("n_shared"), F.col("size"))), F.desc("n_shared"), "other")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def _marked_videos(pairs: DataFrame, active: DataFrame) -> DataFrame:
    """(video_id, size, marks): number of users, and a bit for each of the most active ones among them."""
    bit = F.coalesce(F.expr("shiftleft(1L, rank - 1)"), F.lit(0).cast("long"))
    return (pairs.join(F.broadcast(active), "user_id", "left").groupBy("video_id")
            .agg(F.count("*").alias("size"), F.sum(bit).alias("marks")))


def _shared_through_few(videos: DataFrame, n: int) -> DataFrame:
    """Each set of marks with the best n + 1 videos that share at least one of them: (marks, other, size, other_marks)."""
    first = Window.partitionBy("marks").orderBy("size", "video_id")
    marked = checkpointed(videos.where("marks > 0").withColumn("place", F.row_number().over(first)).where(F.col("place") <= n + 1).drop("place"))
    sets = marked.select("marks").distinct()
    candidates = marked.select(F.col("video_id").alias("other"), "size", F.col("marks").alias("other_marks"))
    shared = F.bit_count(F.col("marks").bitwiseAND(F.col("other_marks"))).cast("long")
    # Both sides are bounded by the number of sets.
    met = sets.join(F.broadcast(candidates), F.col("marks").bitwiseAND(F.col("other_marks")) > 0).withColumn("n_shared", shared)
    return _best(met, "marks", n + 1).select("marks", "other", "size", "other_marks")


def dealt_pairs(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pairs twice, so that a join on (user_id, part) makes all pairs of a user's videos, in several parts for active users."""
    parts = pairs.groupBy("user_id").agg(F.ceil(F.count("*") / VIDEOS_PER_PART).alias("parts"))
    rows = pairs.join(parts, "user_id")
    return (rows.select("user_id", "video_id", F.pmod(F.xxhash64("video_id"), F.col("parts")).alias("part")),
            rows.select("user_id", F.col("video_id").alias("other"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")))


def _shared_through_many(pairs: DataFrame) -> DataFrame:
    """Number of users that two videos share: (video_id, other, n), each pair once, with the smaller id first."""
    left, right = dealt_pairs(pairs)
    return (left.join(right, ["user_id", "part"]).where(F.col("video_id") < F.col("other"))
            .groupBy("video_id", "other").agg(F.count("*").alias("n")))


def related_videos(pairs: DataFrame, n: int = 10) -> DataFrame:
    """Each video's n most similar others: (video_id, rank, related_video_id, n_shared, similarity).

    `pairs` has distinct (user_id, video_id). Similarity is the number of shared
    users over the root of the product of both audiences' sizes. Ties go to the
    greater number of shared users, then to the smaller id, and are told exactly.
    Videos that share no user with another have no row.
    """
    active = checkpointed(top_k(counts_by(pairs, "user_id"), "user_id", ACTIVE_USERS).select("user_id", "rank"))
    videos = checkpointed(_marked_videos(pairs, active))
    common = checkpointed(_shared_through_many(pairs.join(F.broadcast(active), "user_id", "left_anti")))
    both = common.union(common.select("other", "video_id", "n"))
    others = videos.select(F.col("video_id").alias("other"), "size", F.col("marks").alias("other_marks"))
    own = videos.select("video_id", F.col("size").alias("own_size"), "marks")
    many = both.join(others, "other").join(own, "video_id")
    few = own.join(F.broadcast(_shared_through_few(videos, n)), "marks").where(F.col("video_id") != F.col("other")).withColumn("n", F.lit(0).cast("long"))
    met = many.unionByName(few).withColumn("n_shared", F.col("n") + F.bit_count(F.col("marks").bitwiseAND(F.col("other_marks"))))
    # A pair can come both ways; the greater count is the whole one.
    met = met.groupBy("video_id", "own_size", "other", "size").agg(F.max("n_shared").alias("n_shared"))
    similarity = F.col("n_shared") / F.sqrt(F.col("own_size").cast("double") * F.col("size"))
    return _best(met, "video_id", n).select("video_id", "rank", F.col("other").alias("related_video_id"), "n_shared", similarity.alias("similarity"))
