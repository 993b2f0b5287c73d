"""Profile jobs against their DuckDB statements, on a scale folder and the odd copy."""

import pytest

from flickfactor.plans import profile as pf
from tests.oracle import assert_matches

CASES = [
    (pf.user_rating_counts, pf.USER_RATING_COUNTS_SQL),
    (pf.item_rating_counts, pf.ITEM_RATING_COUNTS_SQL),
    (pf.top_users, pf.TOP_USERS_SQL),
    (pf.top_items, pf.TOP_ITEMS_SQL),
    (pf.top_user_ratings, pf.TOP_USER_RATINGS_SQL),
    (pf.top_block_ratings, pf.TOP_BLOCK_RATINGS_SQL),
    (pf.top_block_rating_matrix, pf.TOP_BLOCK_RATING_MATRIX_SQL),
    (pf.top_block_rating_counts, pf.TOP_BLOCK_RATING_COUNTS_SQL),
    (pf.rating_profile, pf.RATING_PROFILE_SQL),
    (pf.rating_value_histogram, pf.RATING_VALUE_HISTOGRAM_SQL),
    (pf.ratings_unknown_items, pf.RATINGS_UNKNOWN_ITEMS_SQL),
    (pf.top_items_with_titles, pf.TOP_ITEMS_WITH_TITLES_SQL),
    (pf.encode_ids, pf.ENCODE_IDS_SQL),
    (pf.holdout_split_sizes, pf.HOLDOUT_SPLIT_SIZES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_oracle(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, data_dir), sql, data_dir)


def test_pivot_axes_ascend(spark, sf001):
    pivot = pf.top_block_rating_pivot(spark, sf001)
    cols = [int(c) for c in pivot.columns[1:]]
    assert cols == sorted(cols)
    users = [r["user_id"] for r in pivot.collect()]
    assert users == sorted(users)
