"""Bring rated pairs together with the vectors of both their sides.

Joining a vector to every pair moves fifty numbers a pair. Here users and items
are cut into blocks, and each cell of the grid (user block x item block) holds
its pairs and one copy of both blocks' vectors. A pair thus moves with its ids
alone, and a vector once for each block of the other side. The number of blocks
grows with the root of the number of pairs, so that a cell fits a task.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PAIRS_PER_CELL = 3_000_000
LEAST_BLOCKS = 4
NO_ID = np.iinfo(np.int64).min


def blocks_per_side(n_pairs: int, pairs_per_cell: int = PAIRS_PER_CELL) -> int:
    return max(LEAST_BLOCKS, math.ceil(math.sqrt(n_pairs / pairs_per_cell)))


class Block:
    """The vectors of one side in a cell, by ascending id; place -1 is a vector of NaNs, for ids without any."""

    def __init__(self, rows: pa.Table, k: int):
        rows = rows.filter(pc.and_(pc.is_valid(rows["_id"]), pc.is_valid(rows["_factors"]))).sort_by("_id").combine_chunks()
        self.ids = rows["_id"].to_numpy()
        factors = pc.list_flatten(rows["_factors"]).to_numpy().astype(float).reshape(-1, k)
        self.factors = np.ascontiguousarray(np.vstack([factors, np.full((1, k), np.nan)]).T)  # a row for each factor
        self.bias = np.append(rows["_bias"].to_numpy().astype(float), np.nan)

    def match(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A left join of `ids`: their places in it, repeated for repeated vectors, and the places of the vectors."""
        first, last = np.searchsorted(self.ids, ids), np.searchsorted(self.ids, ids, side="right")
        missing = first == last
        n = np.where(missing, 1, last - first)
        place = np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())
        place[np.repeat(missing, n)] = -1
        return np.repeat(np.arange(len(ids)), n), place


class Cell:
    """A cell's pairs; `rows` names them, `u` and `i` are the places of their vectors in `users` and `items`."""

    def __init__(self, pairs: pa.Table, vectors: pa.Table, k: int):
        self.pairs = pairs
        self.users, self.items = (Block(vectors.filter(pc.equal(vectors["_side"], side)), k) for side in ("user", "item"))
        user_ids, item_ids = (self.pairs[name].fill_null(NO_ID).to_numpy() for name in ("user_id", "item_id"))
        rows, u = self.users.match(user_ids)
        again, self.i = self.items.match(item_ids[rows])
        self.rows, self.u = rows[again], u[again]

    def dot(self) -> np.ndarray:
        """Inner products of the pairs' vectors, summed from the first factor to the last."""
        total = np.zeros(len(self.rows))
        for p, q in zip(self.users.factors, self.items.factors):
            total += p[self.u] * q[self.i]
        return total


def in_cells(pairs: DataFrame, users: DataFrame, items: DataFrame,
             work: Callable[[pa.Table, pa.Table], pa.Table], schema: StructType | str) -> DataFrame:
    """Run `work` on the pairs and vectors of every cell, from which it makes a `Cell`.

    `pairs` has user_id and item_id and is counted first. The sides are
    (user_id, user_factors, user_bias) and (item_id, item_factors, item_bias).
    """
    d = blocks_per_side(pairs.count())
    row, column = (F.pmod(F.xxhash64(name), F.lit(d)).cast("int") for name in ("user_id", "item_id"))

    def copies(side: DataFrame, name: str, cell: Callable[[Column], Column]) -> DataFrame:
        return side.select(F.explode(F.transform(F.sequence(F.lit(0), F.lit(d - 1)), cell)).alias("_cell"), F.lit(name).alias("_side"),
                           F.col(f"{name}_id").alias("_id"), F.col(f"{name}_factors").alias("_factors"), F.col(f"{name}_bias").alias("_bias"))

    vectors = copies(users, "user", lambda c: row * d + c).unionByName(copies(items, "item", lambda c: c * d + column))
    # Two inputs, not one union: an empty array in each pair's row would cost far more than the pair.
    return (pairs.withColumn("_cell", row * d + column).groupBy("_cell").cogroup(vectors.groupBy("_cell"))
            .applyInArrow(work, schema))
