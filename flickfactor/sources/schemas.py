"""Explicit schemas of the input tables; nothing is inferred on read."""

from pyspark.sql import types as T

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_ts", T.LongType()),
])

MOVIES = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

MOVIE_LINKS = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("imdb_id", T.StringType()),
    T.StructField("tmdb_id", T.LongType()),
])

MOVIE_TAGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("tagged_ts", T.LongType()),
])

# The commenter id is read as text: the export mixes digits, '.0' suffixes,
# spaces and junk, and ids above 2**53 must not pass through a double.
VIDEO_COMMENTS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("video_id", T.LongType()),
    T.StructField("comment_text", T.StringType()),
    T.StructField("create_time", T.LongType()),
    T.StructField("comment_user_uid", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("tag", T.StringType()),
])

USER_VECTORS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("factors", T.ArrayType(T.FloatType())),
    T.StructField("bias", T.DoubleType()),
])

MOVIE_VECTORS = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("factors", T.ArrayType(T.FloatType())),
    T.StructField("bias", T.DoubleType()),
])

DENSE_WEIGHTS = T.StructType([
    T.StructField("unit_id", T.LongType()),
    T.StructField("layer", T.StringType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("bias", T.DoubleType()),
])

SCHEMAS = {
    "ratings": RATINGS,
    "movies": MOVIES,
    "movie_links": MOVIE_LINKS,
    "movie_tags": MOVIE_TAGS,
    "video_comments": VIDEO_COMMENTS,
    "user_vectors": USER_VECTORS,
    "movie_vectors": MOVIE_VECTORS,
    "dense_weights": DENSE_WEIGHTS,
}
