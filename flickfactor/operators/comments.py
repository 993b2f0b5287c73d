"""Comment-export operators: parsing, completeness, activity and first comments.

The export repeats rows (same row_id, identical content), carries commenter
ids as text and has gaps in every field. These operators turn it into clean
rows, pick active commenters (one threshold pass, before deduplication) and
keep each user's first comment per video as the positive example.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flickfactor.functions.validation import parse_uid, uid_reject_reason
from flickfactor.plans.workspace import checkpointed

COMMENT_COLUMNS = ["row_id", "video_id", "comment_text", "created_at", "user_id", "description", "tag"]


def distinct_export_rows(rows: DataFrame) -> DataFrame:
    """One row per row_id; rows sharing a row_id are exact copies.

    All columns are grouping keys, which a hash aggregate can hold; keeping the
    first text per row_id would need a sort. Filter before, not after.
    """
    return rows.distinct()


def with_parsed_uid(rows: DataFrame) -> DataFrame:
    """Rows with a readable commenter id, in the comment-table columns (no deduplication)."""
    rows = rows.withColumn("user_id", parse_uid())
    return (rows.filter(F.col("user_id").isNotNull())
            .select("row_id", "video_id", "comment_text",
                    F.timestamp_seconds("create_time").alias("created_at"),
                    "user_id", "description", "tag"))


def parsed_comments(raw: DataFrame) -> DataFrame:
    """Distinct rows with a readable commenter id, in the comment-table columns."""
    return distinct_export_rows(with_parsed_uid(raw))


def quarantined_comments(raw: DataFrame) -> DataFrame:
    rows = raw.select("row_id", "comment_user_uid", uid_reject_reason().alias("reason"))
    return distinct_export_rows(rows.filter(F.col("reason").isNotNull()))


def complete_comments(raw: DataFrame) -> DataFrame:
    """Distinct parsed rows with no missing field and no empty text."""
    return distinct_export_rows(complete_rows(with_parsed_uid(raw)))


def complete_rows(rows: DataFrame) -> DataFrame:
    """Row-wise completeness filter over parsed rows (usable on a stream)."""
    present = F.lit(True)
    for c in ["video_id", "comment_text", "created_at", "description", "tag"]:
        present = present & F.col(c).isNotNull()
    for c in ["comment_text", "description", "tag"]:
        present = present & (F.col(c) != "")
    return rows.filter(present)


def complete_ids(raw: DataFrame) -> DataFrame:
    """Ids of the distinct complete rows, told apart without moving their texts."""
    return complete_rows(with_parsed_uid(raw)).select("row_id", "user_id", "video_id").distinct()


def commenter_counts(complete: DataFrame) -> DataFrame:
    return complete.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))


def active_commenters(complete: DataFrame, min_events: int = 5) -> DataFrame:
    return commenter_counts(complete).filter(F.col("n") >= min_events)


def active_user_comments(complete: DataFrame, min_events: int = 5) -> DataFrame:
    active = active_commenters(complete, min_events).select("user_id")
    return complete.join(active, "user_id", "left_semi").select(*COMMENT_COLUMNS)


def first_comments(active_rows: DataFrame) -> DataFrame:
    """Per (user_id, video_id), the row with the smallest row_id.

    The minimum is taken over ids alone, a hash aggregate that is reduced
    before the shuffle; the texts of the chosen rows follow by a semi-join.
    """
    first = active_rows.groupBy("user_id", "video_id").agg(F.min("row_id").alias("row_id"))
    return active_rows.join(first.select("row_id"), "row_id", "left_semi").select(*COMMENT_COLUMNS)


def comment_positives(raw: DataFrame, min_events: int = 5) -> DataFrame:
    """Positive examples: label 1 and an unambiguous 'user:video' pair key."""
    ids = complete_ids(raw)
    active = ids.join(active_commenters(ids, min_events), "user_id", "left_semi")
    chosen = active.groupBy("user_id", "video_id").agg(F.min("row_id").alias("row_id")).select("row_id")
    rows = complete_rows(with_parsed_uid(raw))
    firsts = distinct_export_rows(rows.join(chosen, "row_id", "left_semi")).select(*COMMENT_COLUMNS)
    return (firsts.withColumn("label", F.lit(1))
            .withColumn("pair_key", F.concat_ws(":", F.col("user_id").cast("string"), F.col("video_id").cast("string"))))


def positive_pairs(raw: DataFrame, min_events: int = 5) -> DataFrame:
    """The distinct (user_id, video_id) pairs of the positive examples, without their texts."""
    ids = complete_ids(raw)
    return ids.join(active_commenters(ids, min_events), "user_id", "left_semi").select("user_id", "video_id").distinct()


def mutual_core(pairs: DataFrame, least: int = 5) -> DataFrame:
    """The largest subset of distinct (user_id, video_id) pairs in which every user and every video has `least` partners.

    Users and videos with fewer are dropped until none is left; each round works
    on what the last one kept. Adds user_n and video_n, the partners within the core.
    """
    core, size = checkpointed(pairs.select("user_id", "video_id")), None
    while True:
        videos = core.groupBy("video_id").agg(F.count("*").alias("video_n")).where(F.col("video_n") >= least)
        users = core.groupBy("user_id").agg(F.count("*").alias("user_n")).where(F.col("user_n") >= least)
        counted = checkpointed(core.join(videos, "video_id").join(users, "user_id").select("user_id", "video_id", "user_n", "video_n"))
        before, size = size if size is not None else core.count(), counted.count()
        if size == before:
            return counted
        core = counted.select("user_id", "video_id")


def video_audiences(positives: DataFrame) -> DataFrame:
    """Per video, its positive users ordered by the positive's row_id.

    The output is one array per video by definition, so a viral video's list
    is built in one task; the aggregation itself is partial per partition.
    """
    agg = positives.groupBy("video_id").agg(F.sort_array(F.collect_list(F.struct("row_id", "user_id"))).alias("a"))
    return agg.select("video_id", F.col("a.user_id").alias("users"), F.size("a").cast("bigint").alias("n"))


def top_videos_by_audience(positives: DataFrame, k: int = 15) -> DataFrame:
    from flickfactor.operators.ratings import top_k
    per_video = positives.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("row_id", "description", "tag")).alias("first"))
    top = top_k(per_video.select("video_id", "n"), "video_id", k)
    info = per_video.select("video_id", F.col("first.description").alias("description"), F.col("first.tag").alias("tag"))
    return info.join(F.broadcast(top), "video_id").select("rank", "video_id", "n", "description", "tag")
