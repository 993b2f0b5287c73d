"""Scoring and gradients of many pairs in the cells of a grid."""

import numpy as np
import pytest

from flickfactor.operators import adam, scoring as sc
from flickfactor.plans import training as tr


def _sides(spark, repeated=False):
    rng = np.random.default_rng(5)
    users = [(u, rng.random(2).tolist(), float(u)) for u in range(6)]
    items = [(i, rng.random(2).tolist(), float(-i)) for i in range(5)]
    return [spark.createDataFrame(rows + rows[:1] * repeated, f"{s}_id long, {s}_factors array<double>, {s}_bias double")
            for rows, s in ((users, "user"), (items, "item"))]


@pytest.mark.parametrize("repeated", [False, True])
def test_grid_scores_equal_joined_scores(spark, repeated):
    users, items = _sides(spark, repeated)
    pairs = spark.createDataFrame([(u, i, 3.0) for u in (*range(7), None) for i in (*range(6), None)], "user_id long, item_id long, rating double")
    layers = sc.DenseLayers(np.arange(12.0).reshape(3, 4) / 9 - 0.5, np.ones(3), np.array([1.0, -2.0, 0.5]), 0.25)
    found = sc.score_all_pairs(pairs, users, items, {m: m for m in ("dot", "biased", "neural")}, 0.5, 5.0, layers, k=2)
    order = lambda df, name: sorted((r.user_id is None, r.user_id or 0, r.item_id is None, r.item_id or 0, r[name] or 0) for r in df.collect())
    for model in ("dot", "biased", "neural"):
        want = order(sc.score_pairs(pairs, users, items, model, 0.5, 5.0, layers, k=2), "score")
        assert np.allclose(np.array(order(found, model), float), np.array(want, float), rtol=1e-12)


def _joins(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("Join")


def test_gradients_of_a_grid_move_no_vector_with_a_rating(spark):
    rng = np.random.default_rng(6)
    p, q = rng.random((6, 2)), rng.random((5, 2))
    rated = [(u, i, float(1 + (u + i) % 5)) for u in range(5) for i in range(4)]
    state = spark.createDataFrame([(s, n, w.tolist()) for s, side in (("user", p), ("item", q)) for n, w in enumerate(side)], "side string, id long, w array<double>")
    grads = adam._grad_sums(spark.createDataFrame(rated, "user_id long, item_id long, rating double"), state, 2)
    assert _joins(grads) == 0
    want = {}
    for u, i, r in rated:
        err = p[u] @ q[i] - r
        want["user", u] = want.get(("user", u), 0) + err * q[i]
        want["item", i] = want.get(("item", i), 0) + err * p[u]
    found = {(r.side, r.id): [r.g0, r.g1] for r in grads.collect()}
    assert found.keys() == want.keys() and all(np.allclose(found[key], want[key]) for key in want)


def test_one_adam_step_evaluates_no_loss(spark, sf0001, monkeypatch):
    monkeypatch.setattr(adam, "dot_loss", lambda *_: pytest.fail("the step returns no loss"))
    assert tr.adam_step_dot(spark, sf0001).count() > 0
