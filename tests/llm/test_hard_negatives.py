"""Hard negatives against scores of all pairs."""

import math
import random

from pyspark.sql import functions as F

from flickfactor.llm import hard_negatives as module
from flickfactor.llm.hard_negatives import hard_negatives

draw = random.Random(6)


def brute_force(rows, every):
    vectors = {}
    for name, label, vector in rows:
        if name is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        vectors[name] = min(vectors.get(name, (math.inf, [])), (label, [math.floor(256 * x) for x in vector]))
    out = set()
    for anchor, (label, vector) in vectors.items():
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), name) for name, (_, other) in vectors.items() if name != anchor)
        positives = [(-score, name) for score, name in scored if vectors[name][0] == label][:5]
        negatives = [(-score, name) for score, name in scored if vectors[name][0] != label]
        for p_score, positive in positives:
            inside = [(n, s) for s, n in negatives if 50 * p_score <= 100 * s <= 95 * p_score][:3]
            out |= {(anchor, positive, k + 1, name, p_score, score) for k, (name, score) in enumerate(inside)}
    return out


def mined(spark, rows, every):
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("anchor", F.lit("x"))
    found = [tuple(row) for row in hard_negatives(frame.repartition(5), F.col("vec_id") % every == 0).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_every_window(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_ANCHORS", 30)  # several blocks
    rows = [(k, draw.randrange(4), [draw.gauss(0.3, 0.5) for _ in range(6)]) for k in range(400)]
    rows += [(k, draw.randrange(3), [0.5] * 6) for k in range(400, 600)]  # many equal scores
    rows += [(600, 1, [0.0] * 6), (602, 1, [0.0] * 6), (601, 2, [0.0] * 6)]
    assert mined(spark, rows, 5) == brute_force(rows, 5)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(k, k % 2, [1.0 + k / 50, 1.0]) for k in range(40)]
    rows += [(None, 1, [1.0, 1.0]), (50, None, [1.0, 1.0]), (51, 1, None), (52, 1, [nan, 1.0]), (53, 0, [inf, 1.0]), (54, 1, [None, 1.0]),
             (55, 1, []), (56, 0, [1.0]), (0, 0, [1.0, 1.0]), (1, 1, [1.02, 1.0]), (57, 1, [3e5, 1.0]), (58, 0, [1e9, -1e9])]
    assert mined(spark, rows, 2) == brute_force(rows, 2)
    assert mined(spark, [], 2) == set()
    assert mined(spark, [(0, 1, [1.0])], 2) == set()
