"""Factors for users that a trained model has never seen, fitted to their own ratings.

The movie side stays as it is, so every user is a small least-squares problem:
one Gauss-Newton step from the average known user, held near that user by a
penalty. What a step needs from the ratings are sums, so the ratings of a very
active user are summed in parts, by several tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flickfactor.functions.hashing import hash63

RATINGS_PER_PART = 5_000
# Pull towards the average user; the bias varies more between users than a factor does.
FACTOR_PENALTY, BIAS_PENALTY = 5.0, 1.0


def average_user(users: DataFrame, k: int = 50) -> np.ndarray:
    """Mean factors and, last, mean bias of (user_factors, user_bias); zeros without users."""
    row = users.agg(*[F.avg(F.col("user_factors")[i]) for i in range(k)], F.avg("user_bias")).first()
    return np.array([value or 0.0 for value in row])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.asarray(column.combine_chunks().flatten(), float).reshape(len(column), -1)


def fit_users(ratings: DataFrame, items: DataFrame, start: np.ndarray, lo: float, hi: float) -> DataFrame:
    """(user_id, user_factors, user_bias) of every user with a rated item in `items`.

    ratings: (user_id, item_id, rating), one row per pair; items: (item_id,
    item_factors, item_bias). The model is the biased one, squashed into [lo, hi].
    """
    above = np.triu_indices(len(start))
    penalty = np.diag(np.append(np.full(len(start) - 1, FACTOR_PENALTY), BIAS_PENALTY))

    def add_up(table: pa.Table) -> pa.Table:
        x = np.column_stack([_matrix(table["item_factors"]), np.ones(len(table))])
        share = 1 / (1 + np.exp(-(x @ start + np.asarray(table["item_bias"], float))))
        slope = x * ((hi - lo) * share * (1 - share))[:, None]
        error = np.asarray(table["rating"], float) - lo - (hi - lo) * share
        return pa.table({"user_id": table["user_id"].slice(0, 1),
                         "sums": pa.array([np.concatenate([(slope.T @ slope)[above], slope.T @ error])])})

    def solve(table: pa.Table) -> pa.Table:
        sums = _matrix(table["sums"]).sum(axis=0)
        upper = np.zeros((len(start), len(start)))
        upper[above] = sums[:len(above[0])]
        fitted = start + np.linalg.solve(upper + np.triu(upper, 1).T + penalty, sums[len(above[0]):])
        return pa.table({"user_id": table["user_id"].slice(0, 1), "user_factors": pa.array([fitted[:-1]]), "user_bias": fitted[-1:]})

    parts = ratings.groupBy("user_id").agg(F.ceil(F.count("*") / RATINGS_PER_PART).alias("parts"))
    rows = (ratings.join(parts, "user_id").withColumn("part", F.pmod(hash63("fold-in", 0, "item_id"), "parts")).join(items, "item_id")
            .select("user_id", "part", "rating", "item_factors", F.coalesce("item_bias", F.lit(0.0)).alias("item_bias")))
    sums = rows.groupBy("user_id", "part").applyInArrow(add_up, "user_id long, sums array<double>")
    return sums.groupBy("user_id").applyInArrow(solve, "user_id long, user_factors array<double>, user_bias double")
