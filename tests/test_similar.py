"""Nearest neighbours against all pairs, and the comparisons that bounds save."""

import numpy as np
from pyspark.sql import functions as F

from flickfactor.operators.similar import Groups, nearest_by_cosine

rng = np.random.default_rng(3)


def all_pairs(vectors, k):
    """(id, rank, other) by rounded cosine, then id."""
    ids = [i for i, v in vectors if any(v)]
    unit = np.array([np.array(v) / np.linalg.norm(v) for _, v in vectors if any(v)])
    cosine = np.round(unit @ unit.T, 6)
    rows = set()
    for a, i in enumerate(ids):
        best = sorted((-cosine[a, b], j) for b, j in enumerate(ids) if b != a)[:k]
        rows |= {(i, rank, j) for rank, (_, j) in enumerate(best, 1)}
    return rows


def test_neighbours_in_several_blocks(spark):
    points = rng.normal(size=(300, 8)).tolist() + rng.integers(-1, 2, size=(200, 8)).astype(float).tolist() + [[0.0] * 8]  # many exact ties
    vectors = [(3 * k, point) for k, point in enumerate(points)]
    frame = spark.createDataFrame(vectors, "id long, factors array<double>")
    found = nearest_by_cosine(frame, 5, per_block=150).collect()
    assert {(r.id, r.rank, r.other) for r in found} == all_pairs(vectors, 5)
    longer = nearest_by_cosine(frame.withColumn("factors", F.transform("factors", lambda x: x * (1 + F.col("id") % 5))), 5).collect()
    assert {(r.id, r.rank, r.other) for r in longer} == {(r.id, r.rank, r.other) for r in found}
    assert nearest_by_cosine(frame.limit(0)).count() == 0
    assert nearest_by_cosine(frame.limit(1)).count() == 0


def test_bounds_leave_out_far_groups():
    centres = rng.normal(size=(20, 16))
    points = np.repeat(centres, 50, axis=0) + 0.05 * rng.normal(size=(1000, 16))
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    ids = np.arange(1000)
    best, saved = Groups(ids, unit, unit[::50]).nearest(ids[:100], unit[:100], 10)
    assert saved > 0.8 * 100 * 1000
    assert {(int(i), int(o)) for i, _, o in zip(*best.found(ids[:100]))} == {(i, o) for i, _, o in all_pairs(list(enumerate(unit.tolist())), 10) if i < 100}
