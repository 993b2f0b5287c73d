"""Scoring rating pairs with a latent-factor model held as two factor tables.

A model is a user table (user_id, factors, bias), an item table
(item_id, factors, bias) and, for the neural variant, ten hidden units and one
output unit. Pairs are scored by joining each side's vector (equi-joins on the
id, so the tables never pass through the Spark driver) and evaluating the
score as one arithmetic Column expression inside generated code. Large tables
of pairs are scored in the cells of a grid instead (`score_all_pairs`), since a
join would move both vectors once for each pair.

Neural scoring uses W.[p; q] = Wu.p + Wi.q: each factor table is projected
to the ten hidden pre-activations once, before the join, so the join carries
ten numbers per side instead of fifty.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from flickfactor.functions.vectors import as_double_array, dot, rescale, sigmoid
from flickfactor.operators.pair_grid import Cell, in_cells

FACTORS = 50
L2 = 1e-6


@dataclass(frozen=True)
class DenseLayers:
    """Hidden layer (units x 2k weights, units biases) and output unit (units weights, bias)."""

    hidden_w: np.ndarray
    hidden_b: np.ndarray
    out_w: np.ndarray
    out_b: float

    @property
    def k(self) -> int:
        return self.hidden_w.shape[1] // 2

    @classmethod
    def from_table(cls, dense: DataFrame) -> "DenseLayers":
        """Read the dense-weight table; it has a fixed, data-independent size (11 rows)."""
        rows = dense.limit(1000).collect()
        if len(rows) >= 1000:
            raise ValueError("dense weight table is larger than a dense layer can be")
        hidden = sorted((r for r in rows if r["layer"] == "hidden"), key=lambda r: r["unit_id"])
        out = [r for r in rows if r["layer"] == "output"]
        if len(out) != 1 or not hidden:
            raise ValueError("dense weights need hidden units and exactly one output unit")
        return cls(np.array([r["weights"] for r in hidden], dtype=float),
                   np.array([r["bias"] for r in hidden], dtype=float),
                   np.array(out[0]["weights"], dtype=float), float(out[0]["bias"]))


def user_table(user_vectors: DataFrame) -> DataFrame:
    return user_vectors.select("user_id", as_double_array("factors").alias("user_factors"),
                               F.col("bias").alias("user_bias"))


def item_table(movie_vectors: DataFrame, id_col: str = "item_id") -> DataFrame:
    return movie_vectors.select(F.col(id_col).alias("item_id"), as_double_array("factors").alias("item_factors"),
                                F.col("bias").alias("item_bias"))


def stored_side(vectors: DataFrame, id_col: str, side: str) -> DataFrame:
    """A vector table as `score_all_pairs` takes it, with the factors in their stored precision."""
    return vectors.select(F.col(id_col).alias(f"{side}_id"), F.col("factors").alias(f"{side}_factors"), F.col("bias").alias(f"{side}_bias"))


def attach_vectors(pairs: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Left-join both sides' factors and biases; pairs without a vector keep nulls."""
    return pairs.join(users, "user_id", "left").join(items, "item_id", "left")


def dot_score(k: int = FACTORS) -> Column:
    return dot("user_factors", "item_factors", k)


def biased_score(lo: float, hi: float, k: int = FACTORS) -> Column:
    return rescale(sigmoid(dot_score(k) + F.col("user_bias") + F.col("item_bias")), lo, hi)


def _project(vec: str, weights: np.ndarray) -> Column:
    """Weights (units x k) times a length-k array column, as an array of units values.

    Runs once per id, before the join, as higher-order array functions; an
    unrolled form would exceed the 64 KB limit of a generated method.
    """
    units = []
    for row in weights:
        w = F.array(*[F.lit(float(x)) for x in row])
        units.append(F.aggregate(F.zip_with(F.col(vec), w, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x))
    return F.array(*units)


def project_users(users: DataFrame, layers: DenseLayers) -> DataFrame:
    """Users' share of the hidden pre-activations: Wu.p per hidden unit."""
    return users.select("user_id", _project("user_factors", layers.hidden_w[:, :layers.k]).alias("user_hidden"))


def project_items(items: DataFrame, layers: DenseLayers) -> DataFrame:
    """Items' share of the hidden pre-activations: Wi.q per hidden unit."""
    return items.select("item_id", _project("item_factors", layers.hidden_w[:, layers.k:]).alias("item_hidden"))


def neural_score(layers: DenseLayers, lo: float, hi: float) -> Column:
    out = F.lit(layers.out_b)
    for u in range(layers.hidden_w.shape[0]):
        pre = F.col("user_hidden").getItem(u) + F.col("item_hidden").getItem(u) + F.lit(float(layers.hidden_b[u]))
        out = out + F.lit(float(layers.out_w[u])) * F.greatest(pre, F.lit(0.0))
    missing = F.col("user_hidden").isNull() | F.col("item_hidden").isNull()
    return F.when(~missing, rescale(sigmoid(out), lo, hi))


def score_pairs(pairs: DataFrame, users: DataFrame, items: DataFrame, model: str,
                lo: float | None = None, hi: float | None = None,
                layers: DenseLayers | None = None, k: int = FACTORS) -> DataFrame:
    """Adds `score` to each pair under model 'dot', 'biased' or 'neural'; null without vectors."""
    if model == "neural":
        joined = (pairs.join(project_users(users, layers), "user_id", "left")
                  .join(project_items(items, layers), "item_id", "left"))
        return joined.withColumn("score", neural_score(layers, lo, hi)).drop("user_hidden", "item_hidden")
    joined = attach_vectors(pairs, users, items)
    expr = dot_score(k) if model == "dot" else biased_score(lo, hi, k)
    return joined.withColumn("score", expr).drop("user_factors", "item_factors", "user_bias", "item_bias")


def _cell_scores(cell: Cell, model: str, lo: float, hi: float, layers: DenseLayers | None) -> np.ndarray:
    if model == "dot":
        return cell.dot()
    if model == "biased":
        out = cell.dot() + cell.users.bias[cell.u] + cell.items.bias[cell.i]
    else:
        user_hidden = layers.hidden_w[:, :layers.k] @ cell.users.factors
        item_hidden = layers.hidden_w[:, layers.k:] @ cell.items.factors
        out = np.full(len(cell.rows), layers.out_b)
        for w, b, p, q in zip(layers.out_w, layers.hidden_b, user_hidden, item_hidden):
            out += w * np.maximum(p[cell.u] + q[cell.i] + b, 0)
    with np.errstate(over="ignore"):
        return lo + (hi - lo) / (1 + np.exp(-out))


def score_all_pairs(pairs: DataFrame, users: DataFrame, items: DataFrame, models: dict[str, str],
                    lo: float | None = None, hi: float | None = None,
                    layers: DenseLayers | None = None, k: int = FACTORS) -> DataFrame:
    """Adds a column for each of `models` (column name: model) to many pairs; null without vectors."""
    kept = pairs.columns

    def score(rows: pa.Table, vectors: pa.Table) -> pa.Table:
        cell = Cell(rows, vectors, k)
        found = cell.pairs.select(kept).take(pa.array(cell.rows))
        for name, model in models.items():
            found = found.append_column(name, pa.array(_cell_scores(cell, model, lo, hi, layers), from_pandas=True))
        return found

    schema = StructType([*pairs.schema.fields, *(StructField(name, DoubleType()) for name in models)])
    return in_cells(pairs, users, items, score, schema)


def error_summary(scored: DataFrame, model: str, target: str = "rating", score: str = "score") -> DataFrame:
    """(model, n_scored, n_unscored, mse, rmse, mae) over one scored table."""
    err = F.col(target) - F.col(score)
    agg = scored.agg(F.count(score).alias("n_scored"),
                     F.sum(F.when(F.col(score).isNull(), 1).otherwise(0)).cast("bigint").alias("n_unscored"),
                     F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"))
    return agg.select(F.lit(model).alias("model"), "n_scored", "n_unscored", "mse",
                      F.sqrt("mse").alias("rmse"), "mae")


def squared_sum(vectors: DataFrame) -> DataFrame:
    """One row: sum of squared factor values and of squared biases over a vector table."""
    f = as_double_array("factors")
    sq = F.aggregate(f, F.lit(0.0), lambda acc, x: acc + x * x)
    return vectors.agg(F.sum(sq).alias("factor_sq"), F.sum(F.col("bias") * F.col("bias")).alias("bias_sq"))
