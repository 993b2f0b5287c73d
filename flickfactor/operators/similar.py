"""Exact nearest neighbours by cosine, without comparing every pair of vectors.

A sample of the vectors serves as pivots, and every vector belongs to its
nearest pivot. Angles obey the triangle inequality, so the angles to a pivot
bound the angle between a vector and any member of a group. A task visits the
groups of a block of vectors from the nearest pivot on and leaves out those
whose bound can't beat the neighbours that it already has.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flickfactor.functions.hashing import hash63
from flickfactor.operators.best_rows import Best
from flickfactor.plans.workspace import checkpointed

VECTORS_PER_BLOCK = 50_000
MOST_PIVOTS = 1_000
DECIMALS = 6
QUERIES_AT_ONCE = 512


def _unit_rows(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = np.asarray(column.flatten(), float).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(a @ b.T, -1.0, 1.0))


class Groups:
    """A block of unit vectors, grouped by their nearest pivot."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray):
        angle = _angles(vectors, pivots)
        nearest = angle.argmin(axis=1)
        order = np.lexsort((ids, nearest))
        self.ids, self.vectors = ids[order], vectors[order]
        used, self.begin = np.unique(nearest[order], return_index=True)
        self.end = np.append(self.begin[1:], len(ids))
        self.pivots = pivots[used]
        own = angle[np.arange(len(ids)), nearest][order]
        self.least, self.most = np.minimum.reduceat(own, self.begin), np.maximum.reduceat(own, self.begin)

    def nearest(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[Best, int]:
        """The k nearest others of each vector by rounded cosine, and how many comparisons the bounds saved."""
        best, saved = Best(len(ids), k), 0
        to_pivot = _angles(vectors, self.pivots)
        # The least angle that a member can have; rounding and arithmetic get some room.
        bound = np.maximum(np.maximum(to_pivot - self.most, self.least - to_pivot), 0.0)
        highest = np.floor(np.cos(np.minimum(bound, math.pi)) * 10**DECIMALS) + 2
        for group in np.argsort(to_pivot.min(axis=0)):
            open_ = np.flatnonzero(~best.filled[:, -1] | (highest[:, group] >= best.score[:, -1]))
            members = slice(self.begin[group], self.end[group])
            saved += (len(ids) - len(open_)) * (members.stop - members.start)
            if len(open_):
                score = np.round((vectors[open_] @ self.vectors[members].T) * 10**DECIMALS).astype(np.int64)
                best.add(open_, score, self.ids[members], ids[open_][:, None] != self.ids[members])
        return best, saved


def nearest_by_cosine(vectors: DataFrame, k: int = 10, per_block: int = VECTORS_PER_BLOCK) -> DataFrame:
    """Each id's k nearest others: (id, rank, other, similarity).

    `vectors` has a unique `id` and `factors`, all of one length. Neighbours are
    ordered by cosine rounded to six decimals, then by id; `similarity` is not
    rounded. Vectors of zeros have no direction: they have no neighbours and are
    nobody's. Vectors go to the tasks in blocks of about `per_block`.
    """
    spark = vectors.sparkSession
    longest = F.aggregate("factors", F.lit(0.0), lambda most, x: F.greatest(most, F.abs(x.cast("double"))))
    rows = checkpointed(vectors.select(F.col("id").cast("long").alias("id"), F.transform("factors", lambda x: x.cast("double")).alias("factors"))
                        .where(longest > 0))
    total = rows.count()
    blocks = max(1, math.ceil(total / per_block))
    pivots = _unit_rows(rows.orderBy(hash63("pivot", 0, "id"), "id").limit(min(MOST_PIVOTS, math.isqrt(total) + 1)).toArrow()["factors"]) if total else None
    found = spark.createDataFrame([], "id long, other long, similarity double")
    for block in range(blocks if total else 0):
        part = rows.where(F.pmod(hash63("block", 0, "id"), F.lit(blocks)) == block).toArrow()
        if not len(part):
            continue
        shared = spark.sparkContext.broadcast(Groups(np.asarray(part["id"]), _unit_rows(part["factors"]), pivots))

        def run(batches, shared=shared):
            groups = shared.value
            by_id = np.argsort(groups.ids)
            for batch in batches:
                for start in range(0, batch.num_rows, QUERIES_AT_ONCE):
                    part = batch.slice(start, QUERIES_AT_ONCE)
                    ids, unit = np.asarray(part.column(0)), _unit_rows(part.column(1))
                    best, _ = groups.nearest(ids, unit, k)
                    row, place = np.nonzero(best.filled)
                    other = best.id[row, place]
                    there = groups.vectors[by_id[np.searchsorted(groups.ids[by_id], other)]]
                    yield pa.RecordBatch.from_arrays([pa.array(ids[row]), pa.array(other), pa.array(np.einsum("ij,ij->i", unit[row], there))],
                                                     ["id", "other", "similarity"])

        found = found.union(checkpointed(rows.mapInArrow(run, found.schema)))
        shared.unpersist()
    order = Window.partitionBy("id").orderBy(F.desc(F.round("similarity", DECIMALS)), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("id", "rank", "other", "similarity")
