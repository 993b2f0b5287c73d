"""Catalogue reports: what a movie page shows, and how genres are rated over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flickfactor.functions.timecols import utc_year
from flickfactor.plans.ingest import tag_table
from flickfactor.plans.profile import CURRENT_RATINGS_SQL, load_current_ratings
from flickfactor.plans.workspace import checkpointed
from flickfactor.sources import read_table


def _genres() -> Column:
    return F.filter(F.split("genres", r"\|", -1), lambda g: g != "")


def genre_ratings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, raters and mean rating of each genre and UTC year; a movie's rating counts once in each of its genres."""
    genres = read_table(spark, data_dir, "movies").select("item_id", F.explode(F.array_distinct(_genres())).alias("genre"))
    return (load_current_ratings(spark, data_dir).join(genres, "item_id")
            .groupBy("genre", utc_year(F.unix_seconds("rated_at")).alias("year"))
            .agg(F.count("*").alias("n"), F.count_distinct("user_id").alias("n_users"), F.avg("rating").alias("mean_rating")))


def catalogue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per movie with its year, genres, external ids, rating statistics and most used tag."""
    movies = read_table(spark, data_dir, "movies")
    year = F.regexp_extract("title", r"(?U)\(([0-9]{4})\)\s*\z", 1)
    ratings = load_current_ratings(spark, data_dir).groupBy("item_id").agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    tags = checkpointed(tag_table(read_table(spark, data_dir, "movie_tags")).select("item_id", "user_id", "tag_norm").distinct())
    taggers = tags.groupBy("item_id").agg(F.count_distinct("user_id").alias("n_taggers"))
    top = (tags.groupBy("item_id", "tag_norm").agg(F.count_distinct("user_id").alias("n"))
           .groupBy("item_id").agg(F.min(F.struct((-F.col("n")).alias("n"), "tag_norm")).alias("top")))
    return (movies.join(read_table(spark, data_dir, "movie_links"), "item_id", "left").join(ratings, "item_id", "left")
            .join(taggers, "item_id", "left").join(top, "item_id", "left")
            .select("item_id", "title", F.when(year != "", year.cast("int")).alias("year"), _genres().alias("genres"), "imdb_id", "tmdb_id",
                    F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"), "mean_rating",
                    F.coalesce("n_taggers", F.lit(0)).alias("n_taggers"), F.col("top.tag_norm").alias("top_tag")))


# --- DuckDB statements of the same results, used as test oracles -----------

GENRE_RATINGS_BY_YEAR_SQL = CURRENT_RATINGS_SQL + """
SELECT genre, CAST(year(make_timestamp(rated_ts * 1000000)) AS INTEGER) AS year, count(*) AS n,
       count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM r JOIN (SELECT DISTINCT item_id, unnest(string_split(genres, '|')) AS genre FROM movies) USING (item_id)
WHERE genre <> '' GROUP BY 1, 2
"""
