"""Deterministic model jobs: Adam against a NumPy version, init laws, sketch accuracy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from flickfactor.plans import profile as pf, training as tr
from flickfactor.sources import read_table


def _numpy_adam(spark, data_dir, steps):
    r = pf.load_current_ratings(spark, data_dir).toPandas()
    uv = read_table(spark, data_dir, "user_vectors").toPandas()
    mv = read_table(spark, data_dir, "movie_vectors").toPandas()
    U = {int(i): np.array(f, dtype=float) for i, f in zip(uv.user_id, uv.factors)}
    V = {int(i): np.array(f, dtype=float) for i, f in zip(mv.item_id, mv.factors)}
    rows = [(int(u), int(i), float(x)) for u, i, x in zip(r.user_id, r.item_id, r.rating) if u in U and i in V]
    n = len(rows)
    mu = {k: np.zeros(50) for k in U}; vu = {k: np.zeros(50) for k in U}
    mi = {k: np.zeros(50) for k in V}; vi = {k: np.zeros(50) for k in V}

    def loss():
        e = [(U[u] @ V[i] - x) ** 2 for u, i, x in rows]
        return np.mean(e) + 1e-6 * (sum((w ** 2).sum() for w in U.values()) + sum((w ** 2).sum() for w in V.values()))

    start = loss()
    for t in range(1, steps + 1):
        gu = {k: 2e-6 * w for k, w in U.items()}
        gi = {k: 2e-6 * w for k, w in V.items()}
        for u, i, x in rows:
            e = U[u] @ V[i] - x
            gu[u] = gu[u] + 2.0 / n * e * V[i]
            gi[i] = gi[i] + 2.0 / n * e * U[u]
        scale = 0.001 * math.sqrt(1 - 0.999 ** t) / (1 - 0.9 ** t)
        for W, G, M, Vv in ((U, gu, mu, vu), (V, gi, mi, vi)):
            for k in W:
                M[k] = 0.9 * M[k] + 0.1 * G[k]
                Vv[k] = 0.999 * Vv[k] + 0.001 * G[k] ** 2
                W[k] = W[k] - scale * M[k] / (np.sqrt(Vv[k]) + 1e-7)
    return U, V, start, loss()


def test_full_batch_adam_matches_numpy(spark, sf0001):
    got = tr.full_batch_adam_dot(spark, sf0001).collect()
    U, V, start, end = _numpy_adam(spark, sf0001, 5)
    assert len(got) == len(U) + len(V)
    for row in got:
        want = U[row.id] if row.side == "user" else V[row.id]
        assert np.allclose(row.factors, want, atol=1e-9)
    assert got[0].loss_start == pytest.approx(start, rel=1e-9)
    assert got[0].loss_end == pytest.approx(end, rel=1e-9)
    assert got[0].loss_end < got[0].loss_start


def test_one_adam_step_matches_numpy(spark, sf0001):
    got = tr.adam_step_dot(spark, sf0001).collect()
    U, V, _, _ = _numpy_adam(spark, sf0001, 1)
    for row in got:
        want = U[row.id] if row.side == "user" else V[row.id]
        assert np.allclose(row.factors, want, atol=1e-9)


def test_init_factor_laws(spark, sf001):
    df = tr.init_factors(spark, sf001).cache()
    again = tr.init_factors(spark, sf001)
    assert df.exceptAll(again).count() == 0
    for side in ("user", "item"):
        rows = df.filter(F.col("side") == side).collect()
        n = len(rows)
        vals = np.array([v for r in rows for v in r.factors])
        assert all(len(r.factors) == 50 for r in rows)
        s = math.sqrt(2 / n) / 0.87962566
        assert np.abs(vals).max() <= 2 * s + 1e-12
        assert abs(vals.mean()) <= 0.05 * math.sqrt(2 / n)
        assert abs(vals.std() / math.sqrt(2 / n) - 1) <= 0.05


def test_sketches_are_close(spark, sf001):
    est = pf.approx_entity_counts(spark, sf001).first()
    exact = pf.rating_profile(spark, sf001).first()
    assert abs(est.n_users - exact.n_users) <= 0.02 * exact.n_users
    assert abs(est.n_items - exact.n_items) <= 0.02 * exact.n_items
    assert abs(est.n_pairs - exact.n_ratings) <= 0.02 * exact.n_ratings
    approx = pf.approx_top_items(spark, sf001).collect()
    true = {r.item_id: r.n for r in pf.item_rating_counts(spark, sf001).collect()}
    total = sum(true.values())
    for row in approx:
        assert abs(row.n - true[row.item_id]) <= 0.001 * total
    fifteenth = sorted(true.values(), reverse=True)[14]
    must = {i for i, c in true.items() if c > fifteenth + 0.002 * total}
    assert must <= {r.item_id for r in approx}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_one_adam_step_matches_sql(spark, request, folder):
    from tests.oracle import assert_matches
    data_dir = request.getfixturevalue(folder)
    assert_matches(tr.adam_step_dot(spark, data_dir), tr.ADAM_STEP_DOT_SQL, data_dir)
