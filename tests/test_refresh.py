"""Training a saved model on: better scores, complete tables, and no epoch done twice."""

import os

import numpy as np

from flickfactor.plans.training import run_refresh
from flickfactor.plans.workspace import run_folder
from flickfactor.sources import read_table


def written(folder):
    return {os.path.join(place, name): os.stat(os.path.join(place, name)).st_mtime_ns for place, _, names in os.walk(folder) for name in names}


def rmse(rows, guess):
    return float(np.sqrt(np.mean([(r.rating - guess(r)) ** 2 for r in rows])))


def test_refresh(spark, sf001):
    out = run_folder(spark, "test-refresh")
    rows = run_refresh(spark, sf001, out).collect()
    ratings = spark.read.parquet(os.path.join(out, "ratings_current"))
    low, high = ratings.selectExpr("min(rating)", "max(rating)").first()
    assert len(rows) == -(-ratings.count() // 10)
    assert all(low <= r.score_after <= high for r in rows)
    known = [r for r in rows if r.score_before is not None]
    assert 0 < len(known) < len(rows)
    assert rmse(known, lambda r: r.score_after) < rmse(known, lambda r: r.score_before)
    mean = spark.read.parquet(os.path.join(out, "split")).where("split = 'train'").selectExpr("avg(rating)").first()[0]
    assert rmse(rows, lambda r: r.score_after) < rmse(rows, lambda r: mean)

    for table, key in [("user_vectors", "user_id"), ("movie_vectors", "item_id")]:
        fresh = spark.read.parquet(os.path.join(out, "refreshed", table))
        wanted = read_table(spark, sf001, table).select(key).union(ratings.select(key)).distinct()
        assert fresh.count() == wanted.count() and wanted.join(fresh, key, "left_anti").count() == 0
    history = spark.read.parquet(os.path.join(out, "refreshed", "rated", "loss_history")).orderBy("epoch").collect()
    assert [h.epoch for h in history] == [1, 2, 3, 4, 5] and history[-1].loss < history[0].loss

    states = written(os.path.join(out, "neural", "state"))
    again = run_refresh(spark, sf001, out)
    assert written(os.path.join(out, "neural", "state")) == states
    assert sorted(map(tuple, again.select("user_id", "item_id", "score_after").collect())) == sorted((r.user_id, r.item_id, r.score_after) for r in rows)
