"""Rating history, features without a look ahead, and id codes that last."""

import pytest
from pyspark.sql import functions as F

from flickfactor.operators import ratings as rt
from flickfactor.operators.history import ratings_as_of
from flickfactor.operators.id_dictionary import extend_dictionary, read_dictionary
from flickfactor.plans import history
from flickfactor.plans.workspace import run_folder
from flickfactor.sources import read_table
from tests.oracle import assert_matches


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
@pytest.mark.parametrize("job, sql", [
    (history.rating_history, history.RATING_HISTORY_SQL),
    (history.point_in_time_features, history.POINT_IN_TIME_FEATURES_SQL),
    (history.lasting_id_codes, history.LASTING_ID_CODES_SQL),
])
def test_matches_statement(spark, request, folder, job, sql):
    data = request.getfixturevalue(folder)
    assert_matches(job(spark, data), sql, data)


def test_history_gives_the_table_of_any_date(spark, sf0001):
    raw = read_table(spark, sf0001, "ratings")
    table = history.rating_history(spark, sf0001)
    for seconds in (1_300_000_000, 1_450_000_000, raw.agg(F.max("rated_ts")).first()[0]):
        then = rt.current_ratings(raw.where(F.col("rated_ts") <= seconds))
        now = ratings_as_of(table, seconds)
        assert then.count() == now.count() and then.exceptAll(now.select(*then.columns)).count() == 0


def codes(rows):
    return {(r.kind, r.id): r.code for r in rows.collect()}


def test_codes_never_change(spark, sf0001):
    folder = run_folder(spark, "test-codes")
    ids = history.rated_ids(read_table(spark, sf0001, "ratings"))
    early = ids.where("month < '2015'").where("id % 7 != 0")  # some ids of these months arrive later
    first = codes(extend_dictionary(spark, early, folder, stop_after=20, months_per_job=7))
    second = codes(extend_dictionary(spark, early, folder))
    assert first and first.items() <= second.items() and len(first) < len(second)
    third = codes(extend_dictionary(spark, ids, folder))
    assert second.items() < third.items()
    assert codes(extend_dictionary(spark, ids, folder)) == third
    assert set(third) == {(r.kind, r.id) for r in ids.select("kind", "id").distinct().collect()}
    for kind in ("user", "item"):
        given = sorted(code for (k, _), code in third.items() if k == kind)
        assert given == list(range(len(given)))
    assert codes(read_dictionary(spark, folder, until="2010-06")).items() < first.items()
