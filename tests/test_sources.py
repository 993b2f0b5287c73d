"""CSV readers and small hand-checked cases for counts, blocks and codes."""

import os

from pyspark.sql import functions as F

from flickfactor.functions.validation import parse_uid
from flickfactor.operators import encoding, ratings as rt
from flickfactor.plans.workspace import run_folder
from flickfactor.sources import read_table


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_quoting_newlines_and_scripts(spark):
    folder = run_folder(spark, "test-csv")
    # Made-up catalogue rows covering quoting edge cases.
    _write(os.path.join(folder, "movies.csv"),
           'movieId,title,genres\n'
           '1,"Heat, The (1995)",Action|Crime\n'
           '2,"Say ""Hi"" (2001)",Comedy\n'
           '3,"Line one\nline two",Drama\n'
           '4,  Amélie 天使 Ёж  ,(no genres listed)\n'
           '5,,Drama\n')
    movies = {r.item_id: r for r in read_table(spark, folder, "movies", "csv").collect()}
    assert movies[1].title == "Heat, The (1995)"
    assert movies[2].title == 'Say "Hi" (2001)'
    assert movies[3].title == "Line one\nline two"
    assert movies[4].title.strip() == "Amélie 天使 Ёж"
    assert movies[5].title is None
    assert len(movies) == 5


def test_csv_both_rating_dialects_and_header_only(spark):
    folder = run_folder(spark, "test-csv-ratings")
    _write(os.path.join(folder, "camel", "ratings.csv"), "userId,movieId,rating,timestamp\n1,10,4.5,964982703\n")
    _write(os.path.join(folder, "snake", "ratings.csv"), "user_id,item_id,rating,timestamp\n1,10,4.5,964982703\n")
    _write(os.path.join(folder, "empty", "ratings.csv"), "user_id,item_id,rating,timestamp\n")
    camel = read_table(spark, os.path.join(folder, "camel"), "ratings", "csv").collect()
    snake = read_table(spark, os.path.join(folder, "snake"), "ratings", "csv").collect()
    assert camel == snake and camel[0].rating == 4.5 and camel[0].rated_ts == 964982703
    assert read_table(spark, os.path.join(folder, "empty"), "ratings", "csv").count() == 0


def test_commenter_ids_parse_losslessly(spark):
    # Made-up commenter id spellings as an export might hold them.
    df = spark.createDataFrame([("12.0",), (" 9007199254740993 ",), ("NA",), ("-1e3",), ("12a",),
                                ("9223372036854775808",), ("007",)], "comment_user_uid string")
    got = [r.u for r in df.select(parse_uid().alias("u")).collect()]
    assert got == [12, 9007199254740993, None, None, None, None, 7]


def _tiny_ratings(spark):
    # Hand case: ties at the top, a re-rated pair and a missing rating.
    rows = [(1, 10, 4.0, 100), (1, 2, 3.0, 100), (2, 10, 5.0, 100), (2, 10, 0.5, 50),
            (10, 2, 2.5, 100), (10, 7, None, 100)]
    return spark.createDataFrame(rows, "user_id long, item_id long, rating double, rated_ts long")


def test_tiny_counts_block_and_codes(spark):
    r = rt.current_ratings(_tiny_ratings(spark)).cache()
    users = {x.user_id: x.n for x in rt.counts_by(r, "user_id").collect()}
    items = {x.item_id: x.n for x in rt.counts_by(r, "item_id").collect()}
    assert users == {1: 2, 2: 1, 10: 1}
    assert items == {2: 2, 10: 2}
    top = rt.top_k(rt.counts_by(r, "user_id"), "user_id", 2).collect()
    assert [(x.rank, x.user_id) for x in top] == [(1, 1), (2, 2)]
    cells = {(c.user_id, c.item_id): c.rating for c in rt.rating_matrix_cells(rt.top_block_ratings(r, 2)).collect()}
    assert cells == {(1, 2): 3.0, (1, 10): 4.0, (2, 2): None, (2, 10): 5.0}
    codes = {x.user_id: x.code for x in encoding.dense_codes(r, "user_id").collect()}
    assert codes == {1: 0, 2: 1, 10: 2}
    row = rt.rating_profile(r).first()
    assert (row.n_users, row.n_items, row.min_rating, row.max_rating) == (3, 2, 2.5, 5.0)


def test_dense_codes_with_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(encoding, "ROWS_PER_BUCKET", 7)
    ids = spark.range(0, 200).select((F.col("id") * 37 % 1000 + 10).alias("k"))
    got = sorted((r.k, r.code) for r in encoding.dense_codes(ids, "k").collect())
    assert [c for _, c in got] == list(range(len(got)))
    counts = spark.createDataFrame([(i, i % 5) for i in range(60)], "item_id long, n long")
    ranked = sorted((r.rank, r.item_id) for r in encoding.ordered_codes(counts, "item_id", "n").collect())
    want = sorted(range(60), key=lambda i: (-(i % 5), i))
    assert [i for _, i in ranked] == want
