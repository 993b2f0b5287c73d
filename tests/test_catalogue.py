"""Catalogue reports against their statements and hand cases."""

import os

from flickfactor.plans.catalogue import GENRE_RATINGS_BY_YEAR_SQL, catalogue_report, genre_ratings_by_year
from flickfactor.plans.workspace import run_folder
from tests.oracle import assert_matches


def test_genre_ratings_by_year(spark, sf0001, odd_dir):
    for data_dir in (sf0001, odd_dir):
        assert_matches(genre_ratings_by_year(spark, data_dir), GENRE_RATINGS_BY_YEAR_SQL, data_dir)


def test_catalogue_report(spark):
    # Rows made up for the test.
    tables = {
        "movies": ("item_id long, title string, genres string", [(1, "A (1999) ", "Drama||War"), (2, "B (20)", "(no genres listed)")]),
        "movie_links": ("item_id long, imdb_id string, tmdb_id long", [(1, "0012", None)]),
        "ratings": ("user_id long, item_id long, rating double, rated_ts long", [(1, 1, 3.0, 5), (1, 1, 4.0, 9), (2, 1, 2.0, 5), (3, 9, 5.0, 5)]),
        "movie_tags": ("user_id long, item_id long, tag string, tagged_ts long",
                       [(1, 1, "dark", 5), (1, 1, "Dark ", 6), (2, 1, "best", 5), (3, 1, "dark", 5), (1, 1, None, 5)]),
    }
    folder = run_folder(spark, "catalogue-test")
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    assert [tuple(r) for r in catalogue_report(spark, folder).orderBy("item_id").collect()] == [
        (1, "A (1999) ", 1999, ["Drama", "War"], "0012", None, 2, 3.0, 3, "dark"),
        (2, "B (20)", None, ["(no genres listed)"], None, None, 0, None, 0, None)]
