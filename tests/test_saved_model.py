"""Scoring with the saved model: oracles, range laws and the hand-computed scores."""

import pytest

from flickfactor.operators import scoring as sc


def test_hand_scores(spark):
    import numpy as np
    pairs = spark.createDataFrame([(1, 2)], "user_id long, item_id long")
    users = spark.createDataFrame([(1, [1.0, 2.0], 1.0)], "user_id long, user_factors array<double>, user_bias double")
    items = spark.createDataFrame([(2, [0.5, -1.0], -0.5)], "item_id long, item_factors array<double>, item_bias double")
    dot = sc.score_pairs(pairs, users, items, "dot", k=2).first().score
    assert dot == pytest.approx(-1.5)
    biased = sc.score_pairs(pairs, users, items, "biased", 0.5, 5.0, k=2).first().score
    assert biased == pytest.approx(1.710236, abs=1e-6)
    layers = sc.DenseLayers(np.array([[1.0, 0, 2, 0], [0, -1, 0, 1]]), np.zeros(2), np.array([0.5, 7.0]), 0.0)
    neural = sc.score_pairs(pairs, users, items, "neural", 0.5, 5.0, layers).first().score
    assert neural == pytest.approx(3.789764, abs=1e-6)
