"""Full-batch Adam on the inner-product model, as table updates.

One step takes each rating's error and gives it to the user with the item's
vector and to the item with the user's. This happens in the cells of a grid of
user and item blocks, which return one sum of err * vector for each of their ids,
so that no vector moves with a single rating. The sums of all cells are
left-joined to the factor table, so ids without ratings still decay under L2, and
Adam is applied element-wise as Column arithmetic. Both sides are one table
with the moments as columns, written to the shared folder after each step, which cuts the lineage.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flickfactor.operators.pair_grid import Cell, in_cells
from flickfactor.operators.scoring import score_all_pairs
from flickfactor.plans.workspace import checkpointed

BETA1, BETA2, EPS = 0.9, 0.999, 1e-7


def _factor_state(vectors: DataFrame, id_col: str, side: str, k: int) -> DataFrame:
    zeros = F.array(*[F.lit(0.0)] * k)
    return vectors.select(F.lit(side).alias("side"), F.col(id_col).alias("id"),
                          F.col("factors").cast("array<double>").alias("w"), zeros.alias("m"), zeros.alias("v"))


def _sides(state: DataFrame) -> list[DataFrame]:
    """The users' and the items' vectors as a grid of pairs takes them."""
    return [state.where(F.col("side") == side).select(F.col("id").alias(f"{side}_id"), F.col("w").alias(f"{side}_factors"),
                                                      F.lit(0.0).alias(f"{side}_bias")) for side in ("user", "item")]


def _cell_grads(k: int):
    def sums(pairs: pa.Table, vectors: pa.Table) -> pa.Table:
        cell = Cell(pairs, vectors, k)
        err = cell.dot() - pairs["rating"].to_numpy()[cell.rows]
        scored = ~np.isnan(err)
        err, u, i = err[scored], cell.u[scored], cell.i[scored]
        found = []
        for side, own, at, other, other_at in (("user", cell.users, u, cell.items, i), ("item", cell.items, i, cell.users, u)):
            rated = np.unique(at)
            place = np.searchsorted(rated, at)
            grads = np.stack([np.bincount(place, err * factor[other_at], len(rated)) for factor in other.factors], axis=1)
            lists = pa.ListArray.from_arrays(np.arange(0, grads.size + 1, k, dtype=np.int32), grads.ravel())
            found.append(pa.table({"side": pa.array([side] * len(rated), pa.string()), "id": pa.array(own.ids[rated], pa.int64()), "g": lists}))
        return pa.concat_tables(found)
    return sums


def _grad_sums(rated: DataFrame, state: DataFrame, k: int) -> DataFrame:
    """Sums of err * the other side's vector for each (side, id)."""
    cells = in_cells(rated, *_sides(state), _cell_grads(k), "side string, id long, g array<double>")
    return cells.groupBy("side", "id").agg(*[F.sum(F.col("g").getItem(j)).alias(f"g{j}") for j in range(k)])


def _adam_update(state: DataFrame, grads: DataFrame, n: int, l2: float, lr: float, t: int, k: int) -> DataFrame:
    """Element-wise Adam in three projections (gradient, moments, weights) over array columns."""
    scale = lr * math.sqrt(1 - BETA2 ** t) / (1 - BETA1 ** t)
    data_grad = F.array(*[F.coalesce(F.col(f"g{j}"), F.lit(0.0)) for j in range(k)])
    step1 = state.join(grads, ["side", "id"], "left").select(
        "side", "id", "w", "m", "v",
        F.zip_with(data_grad, "w", lambda d, w: F.lit(2.0 / n) * d + F.lit(2.0 * l2) * w).alias("g"))
    step2 = step1.select(
        "side", "id", "w",
        F.zip_with("m", "g", lambda m, g: F.lit(BETA1) * m + F.lit(1 - BETA1) * g).alias("m"),
        F.zip_with("v", "g", lambda v, g: F.lit(BETA2) * v + F.lit(1 - BETA2) * g * g).alias("v"))
    ratio = F.zip_with("m", "v", lambda m, v: m / (F.sqrt(v) + F.lit(EPS)))
    return step2.select("side", "id", F.zip_with("w", ratio, lambda w, r: w - F.lit(scale) * r).alias("w"), "m", "v")


def dot_loss(rated: DataFrame, state: DataFrame, l2: float, k: int) -> float:
    """Mean squared error over rated pairs with both vectors plus l2 times all squared factors."""
    err = F.col("score") - F.col("rating")
    mse = score_all_pairs(rated, *_sides(state), {"score": "dot"}, k=k).agg(F.avg(err * err)).first()[0] or 0.0
    squares = state.agg(F.sum(F.aggregate("w", F.lit(0.0), lambda a, x: a + x * x))).first()[0] or 0.0
    return float(mse) + l2 * squares


def adam_dot(spark: SparkSession, r: DataFrame, user_vectors: DataFrame, movie_vectors: DataFrame,
             out_dir: str, steps: int = 1, lr: float = 0.001, l2: float = 1e-6, k: int = 50, with_loss: bool = True):
    """Run `steps` full-batch Adam steps; returns (state, loss_start, loss_end), the losses None unless `with_loss`.

    The state is (side, id, w, m, v), read back from the last step's files.
    """
    state = (_factor_state(user_vectors, "user_id", "user", k)
             .unionByName(_factor_state(movie_vectors, "item_id", "item", k)))
    ids = lambda side, name: state.where(F.col("side") == side).select(F.col("id").alias(name))
    # Every step and both loss evaluations read the same rated pairs.
    rated = checkpointed(r.select("user_id", "item_id", "rating").join(ids("user", "user_id"), "user_id", "left_semi")
                         .join(ids("item", "item_id"), "item_id", "left_semi"))
    n = max(rated.count(), 1)
    loss_start = dot_loss(rated, state, l2, k) if with_loss else None
    for t in range(1, steps + 1):
        path = os.path.join(out_dir, f"step={t}")
        grads = _grad_sums(rated, state, k)
        _adam_update(state, grads, n, l2, lr, t, k).write.mode("overwrite").parquet(path)
        state = spark.read.parquet(path)
    return state, loss_start, dot_loss(rated, state, l2, k) if with_loss else None
