"""Users that the saved model lacks: fitted vectors, held-out accuracy, recommendations."""

import os

import numpy as np
import pytest

from flickfactor.operators import fold_in


@pytest.mark.parametrize("per_part", [4, 5_000])
def test_vectors_equal_least_squares(spark, monkeypatch, per_part):
    monkeypatch.setattr(fold_in, "RATINGS_PER_PART", per_part)
    rng = np.random.default_rng(1)
    q, bias, start = rng.normal(size=(30, 3)), rng.normal(size=30), rng.normal(size=4)
    rated = {7: range(30), 8: [4], 9: [1, 2]}
    rows = [(u, i, float(rng.integers(1, 11)) / 2) for u, items in rated.items() for i in items]
    ratings = spark.createDataFrame([*rows, (10, 99, 3.0)], "user_id long, item_id long, rating double")
    items = spark.createDataFrame([(i, q[i].tolist(), float(bias[i])) for i in range(30)], "item_id long, item_factors array<double>, item_bias double")
    got = {r.user_id: [*r.user_factors, r.user_bias] for r in fold_in.fit_users(ratings, items, start, 0.5, 5.0).collect()}
    assert set(got) == set(rated)
    pull = np.sqrt([fold_in.FACTOR_PENALTY] * 3 + [fold_in.BIAS_PENALTY])
    for user, found in got.items():
        own = [(i, r) for u, i, r in rows if u == user]
        x = np.array([[*q[i], 1.0] for i, _ in own])
        share = 1 / (1 + np.exp(-(x @ start + bias[[i for i, _ in own]])))
        slope = x * (4.5 * share * (1 - share))[:, None]
        error = np.array([r for _, r in own]) - 0.5 - 4.5 * share
        step = np.linalg.lstsq(np.vstack([slope, np.diag(pull)]), np.append(error, np.zeros(4)), rcond=None)[0]
        assert np.allclose(found, start + step)
