"""Hard negatives for contrastive training: rows of other labels that an anchor scores close to its positives.

Scores are integer inner products, so they don't depend on the order of
summation. Anchors go to the tasks in blocks of bounded size. Each task scores
its rows against a block and keeps the few that can matter for each anchor: in a
first pass the best positives, in a second pass the best negatives below each of
them. These candidates are dealt out by anchor and sorted by (anchor, descending
score, id) within the shuffle. One iterator then reads them as a stream: a
positive opens a window of scores, and following negatives inside an open window
are returned until it has enough. No anchor's rows are ever held together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flickfactor.operators.best_rows import Best
from flickfactor.plans.workspace import checkpointed

BLOCK_ANCHORS = 16_384
TILE_ANCHORS = 256
TILE_ROWS = 4096
SCALE = 256
# Products of components up to this size add up exactly in doubles for vectors of up to 8,192 components.
EXACT_COMPONENT = 1 << 20
LONG = np.iinfo(np.int64)
CANDIDATE = "anchor_id long, score long, id long"
NEGATIVE = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones end in zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    counts = np.asarray(vectors.value_lengths())
    out = np.zeros((len(vectors), int(counts.max(initial=0))))
    out[np.arange(out.shape[1]) < counts[:, None]] = np.floor(SCALE * np.asarray(vectors.flatten()))
    return out


def _inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows; beyond 64 bits, the nearest 64-bit number."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    large_a, large_b = (np.abs(x).max(axis=1, initial=0) > EXACT_COMPONENT for x in (a, b))
    out = (np.where(large_a[:, None], 0, a) @ np.where(large_b[:, None], 0, b).T).astype(np.int64)
    for row in np.flatnonzero(large_a):
        out[row] = _exact(a[row], b)
    for row in np.flatnonzero(large_b):
        out[:, row] = _exact(b[row], a)
    return out


def _exact(vector: np.ndarray, rows: np.ndarray) -> list[int]:
    whole = [int(x) for x in vector]
    return [min(max(sum(x * int(y) for x, y in zip(whole, row)), LONG.min), LONG.max) for row in rows]


def _batch(anchor: np.ndarray, score: np.ndarray, name: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(score), pa.array(name)], ["anchor_id", "score", "id"])


def _row_tiles(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, TILE_ROWS):
            part = batch.slice(start, TILE_ROWS)
            yield np.asarray(part.column(0)), np.asarray(part.column(1)), _matrix(part.column(2))


def _positives(rows: DataFrame, shared, k: int) -> DataFrame:
    """Each task's best k rows of an anchor's own label."""
    def run(batches):
        ids, labels, vectors = shared.value
        best = Best(len(ids), k)
        for row_id, row_label, row_vector in _row_tiles(batches):
            for label in np.unique(row_label):
                here, anchors = row_label == label, np.flatnonzero(labels == label)
                for start in range(0, len(anchors), TILE_ANCHORS):
                    at = anchors[start:start + TILE_ANCHORS]
                    best.add(at, _inner_products(vectors[at], row_vector[here]), row_id[here], ids[at][:, None] != row_id[here])
        yield _batch(*best.found(ids))

    return rows.mapInArrow(run, CANDIDATE)


def _windows(ids: np.ndarray, found: pa.Table, low: int, high: int, positives: int) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest whole scores that low * p <= 100 * score <= high * p allows, for each anchor's positives p."""
    lowest, highest = np.full((positives, len(ids)), LONG.max), np.full((positives, len(ids)), LONG.min)
    order = np.argsort(ids)
    anchor = order[np.searchsorted(ids[order], np.asarray(found["anchor_id"]))]
    for at, place, p in zip(anchor, np.asarray(found["place"]), found["score"].to_pylist()):
        lowest[place - 1, at], highest[place - 1, at] = -(-low * p // 100), high * p // 100
    return lowest, highest


def _negatives(rows: DataFrame, shared, windows, k: int) -> DataFrame:
    """Each task's best k rows of other labels within each positive's window."""
    def run(batches):
        ids, labels, vectors = shared.value
        best = [Best(len(ids), k) for _ in windows.value[0]]
        for row_id, row_label, row_vector in _row_tiles(batches):
            for start in range(0, len(ids), TILE_ANCHORS):
                at = np.arange(start, min(start + TILE_ANCHORS, len(ids)))
                scores = _inner_products(vectors[at], row_vector)
                other = labels[at][:, None] != row_label
                for window, lowest, highest in zip(best, *windows.value):
                    window.add(at, scores, row_id, other & (scores >= lowest[at][:, None]) & (scores <= highest[at][:, None]))
        found = np.concatenate([np.column_stack(window.found(ids)) for window in best])
        yield _batch(*np.unique(found, axis=0).T)  # overlapping windows share rows

    return rows.mapInArrow(run, CANDIDATE)


def _emit(candidates: DataFrame, k: int, low: int, high: int) -> DataFrame:
    """Reads candidates in the order (anchor, descending score, id) and returns the negatives of each positive."""
    def run(batches):
        anchor, open_windows = None, []
        for batch in batches:
            out = []
            for name, score, other, row in zip(*(column.to_pylist() for column in batch.columns)):
                if name != anchor:
                    anchor, open_windows = name, []
                if not other:
                    open_windows.append([row, score, 0])
                    continue
                for window in open_windows:
                    if low * window[1] <= 100 * score <= high * window[1]:
                        window[2] += 1
                        out.append((anchor, window[0], window[2], row, window[1], score))
                open_windows = [w for w in open_windows if w[2] < k and 100 * score >= low * w[1]]
            if out:
                columns = zip(NEGATIVE.split(", "), zip(*out))
                yield pa.RecordBatch.from_pydict({field.split()[0]: pa.array(values, pa.int32() if field.endswith("int") else pa.int64())
                                                  for field, values in columns})

    # The DataFrame form of repartitionAndSortWithinPartitions. At equal scores a positive comes first, so that its window is open.
    keyed = candidates.select("anchor_id", "score", "negative", "id")
    return keyed.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "id").mapInArrow(run, NEGATIVE)


def hard_negatives(rows: DataFrame, is_anchor, positives: int = 5, negatives: int = 3, low_percent: int = 50, high_percent: int = 95,
                   id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding") -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that score a little lower.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score. Anchors are the rows for which the condition `is_anchor`
    holds. Positives are the other rows of the anchor's label with the highest
    scores, negatives the rows of other labels whose score is between
    `low_percent` and `high_percent` of the positive's. Ties go to the smaller
    id. A score is the inner product of floor(256 * component).

    Rows with a null id or label, a null vector, or a null or non-finite
    component take no part. Rows that repeat an id count once, with the smallest
    label and vector. A shorter vector counts as ending in zeros. Ids must be
    whole numbers.
    """
    spark = rows.sparkSession
    sound = F.forall(vector_column, lambda x: F.coalesce(F.abs(SCALE * x.cast("double")) < float("inf"), F.lit(False)))
    scored = checkpointed(
        rows.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & sound)
        .select(F.col(id_column).cast("long").alias("id"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
                F.struct(F.col(label_column).alias("label"), F.transform(vector_column, lambda x: x.cast("double")).alias("vector")).alias("row"))
        .groupBy("id").agg(F.max("anchor").alias("anchor"), F.min("row").alias("row"))
        .select("id", F.xxhash64("row.label").alias("label"), "row.vector", "anchor"))
    anchors = scored.where("anchor").drop("anchor")
    blocks = -(-anchors.count() // BLOCK_ANCHORS)
    scored = scored.drop("anchor")
    candidates = spark.createDataFrame([], f"{CANDIDATE}, negative boolean")
    best_first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    for block in range(blocks):
        asked = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        ids = np.asarray(asked["id"])
        shared = spark.sparkContext.broadcast((ids, np.asarray(asked["label"]), _matrix(asked["vector"])))
        near = checkpointed(_positives(scored, shared, positives).withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= positives))
        windows = spark.sparkContext.broadcast(_windows(ids, near.toArrow(), low_percent, high_percent, positives))
        below = checkpointed(_negatives(scored, shared, windows, negatives))
        candidates = (candidates.union(near.select("anchor_id", "score", "id", F.lit(False)))
                      .union(below.select("anchor_id", "score", "id", F.lit(True))))
        shared.unpersist()
        windows.unpersist()
    return _emit(candidates, negatives, low_percent, high_percent)
