"""Trained models: acceptance on held-out data, range laws, split exactness and restarts."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from flickfactor.plans import training as tr
from flickfactor.plans.workspace import run_folder


@pytest.fixture(scope="module")
def explicit(spark, sf001):
    return tr.prepare_explicit(spark, sf001, run_folder(spark, "test-explicit"))


def _mean_rmse(data):
    mean = data.train.agg(F.avg("rating")).first()[0]
    return data.test.agg(F.sqrt(F.avg((F.col("rating") - mean) ** 2))).first()[0]


def test_split_is_exact_and_codes_dense(explicit):
    n = explicit.split.count()
    assert explicit.test.count() == math.ceil(0.1 * n)
    users = explicit.split.select("user_id", "user_code").distinct().orderBy("user_id").collect()
    assert [r.user_code for r in users] == list(range(len(users)))


def test_dot_model_beats_mean(explicit):
    preds = tr.als_predict(tr.fit_als(explicit.train), explicit.test)
    row = preds.agg(F.count("*").alias("n"), F.count(F.nanvl("prediction", F.lit(None))).alias("k"),
                    F.sqrt(F.avg(F.when(~F.isnan("prediction"), (F.col("rating") - F.col("prediction")) ** 2)))
                    .alias("rmse")).first()
    assert row.k >= 0.95 * row.n
    assert row.rmse <= 0.9 * _mean_rmse(explicit)


def test_implicit_model_ranks_positives_first(spark, sf001):
    df = tr.implicit_comment_training(spark, sf001).toPandas()
    assert df.prediction.between(0, 1).all()
    pos = df[df.label == 1].prediction.to_numpy()
    neg = df[df.label == 0].prediction.to_numpy()
    auc = (pos[:, None] > neg[None, :]).mean() + 0.5 * (pos[:, None] == neg[None, :]).mean()
    assert auc >= 0.6


def test_trained_recommendations_are_unseen(spark, sf0001):
    from flickfactor.plans.profile import load_current_ratings
    recs = tr.recommend_unseen_trained(spark, sf0001).cache()
    r = load_current_ratings(spark, sf0001)
    assert recs.join(r, ["user_id", "item_id"]).count() == 0
    rows = recs.orderBy("user_id", "rank").collect()
    by_user = {}
    for row in rows:
        by_user.setdefault(row.user_id, []).append(row)
    for items in by_user.values():
        assert [x.rank for x in items] == list(range(1, len(items) + 1))
        scores = [round(x.score, 6) for x in items]
        assert scores == sorted(scores, reverse=True)


def test_explicit_job_rerun_on_same_folder_resumes(spark, sf0001):
    out = run_folder(spark, "test-explicit-rerun")
    first = tr.run_explicit_training(spark, sf0001, out).collect()
    again = tr.run_explicit_training(spark, sf0001, out).collect()
    key = lambda r: (r.user_id, r.item_id)
    assert [(key(r), r.prediction) for r in sorted(first, key=key)] == \
        [(key(r), r.prediction) for r in sorted(again, key=key)]
    lo = min(r.rating for r in first)
    assert all(r.prediction is not None for r in first)
    assert lo >= 0.5


def test_implicit_loss_history_has_five_epochs(spark, sf0001):
    rows = tr.implicit_loss_history(spark, sf0001).orderBy("epoch").collect()
    assert [r.epoch for r in rows] == [1, 2, 3, 4, 5]
    assert all(r.loss is not None and r.val_loss is not None for r in rows)


def _made_up_ratings(spark):
    """Invented ratings in which one user gives a third of all."""
    rng = np.random.default_rng(3)
    pairs = {(0, i) for i in range(300)} | {(int(u), int(i)) for u, i in rng.integers(0, 300, (600, 2))}
    rows = [(u, i, float(1 + (u + i) % 5)) for u, i in sorted(pairs)]
    return spark.createDataFrame(rows, "user_code long, item_code long, y double")


@pytest.mark.parametrize("job", [tr.train_dot, tr.train_biased, tr.explicit_rating_training])
def test_registered_training_jobs_predict_the_holdout(spark, sf0001, job):
    rows = job(spark, sf0001).collect()
    split = tr.rating_examples_split(spark, sf0001)
    assert {(r.user_id, r.item_id) for r in rows} == \
        {(r.user_id, r.item_id) for r in split.where("split = 'test'").collect()}
    known = [r.prediction for r in rows if not math.isnan(r.prediction)]
    assert len(known) >= 0.5 * len(rows)
    if job is not tr.train_dot:
        assert all(0.5 <= p <= 5 for p in known)


def test_model_comparison_covers_one_holdout(spark, sf0001):
    rows = {r.model: r for r in tr.compare_model_variants(spark, sf0001).collect()}
    assert set(rows) == {"mean", "dot", "biased", "neural"}
    assert rows["mean"].n == rows["biased"].n == rows["neural"].n >= rows["dot"].n
    assert all(r.mae <= r.rmse for r in rows.values())


def test_implicit_recommendations_are_new_and_ordered(spark, sf0001):
    from flickfactor.plans.implicit import comment_positives
    recs = tr.recommend_videos_implicit(spark, sf0001)
    assert recs.join(comment_positives(spark, sf0001), ["user_id", "video_id"]).count() == 0
    by_user = {}
    for r in recs.orderBy("user_id", "rank").collect():
        by_user.setdefault(r.user_id, []).append(r)
    for rows in by_user.values():
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
