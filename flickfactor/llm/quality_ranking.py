"""Quality scores learned from preference pairs (Bradley-Terry).

Each pair sets a text labelled good against one labelled bad. The model gives
every text a strength, a weighted sum of its features, and the probability
that the first is preferred is the logistic function of the difference. Weights
come from logistic loss on feature differences. A quantile of the strengths
then fixes where the score threshold lies.

All labelled texts take part. Their features are kept in blocks, and every step
of the fit is a sum over the blocks, of which only the totals reach the caller.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flickfactor.llm.id_filter import likely_rows
from flickfactor.llm.textblocks import span_hashes, string_blocks, word_spans
from flickfactor.plans.workspace import checkpointed

THRESHOLD = 0.3
TEXTS_PER_BLOCK = 8192
# Each text is set against so many random ones of its block with the other label.
PARTNERS = 4
_SIGNS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def features(column: pa.Array):
    """Yield a matrix of bounded features, one row per text, for blocks of rows."""
    for _, _, data, offsets in string_blocks(column):
        n = len(offsets) - 1
        starts, ends, first = word_spans(data, offsets)
        size, words = np.diff(offsets), np.diff(first)
        row_of_byte = np.repeat(np.arange(n), size)
        row_of_word = np.repeat(np.arange(n), words)
        kind = row_of_byte * 256 + data
        counts = np.bincount(kind, minlength=256 * n).reshape(n, 256).astype(float)
        per_byte = 1 / np.maximum(size, 1)
        per_word = 1 / np.maximum(words, 1)
        upper, lower, digit = counts[:, 65:91].sum(1), counts[:, 97:123].sum(1), counts[:, 48:58].sum(1)
        signs = counts[:, list(_SIGNS)]
        beyond = counts[:, 128:].sum(1)
        letters = np.maximum(upper + lower + beyond, 1)
        hashes = span_hashes(data, starts, ends)
        same = np.zeros(len(hashes), bool)
        same[1:] = (hashes[1:] == hashes[:-1]) & (row_of_word[1:] == row_of_word[:-1])
        order = np.lexsort((hashes, row_of_word))
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (row_of_word[order][1:] != row_of_word[order][:-1])
        distinct = np.bincount(row_of_word[order][new], minlength=n)
        sum_by_word = lambda x: np.bincount(row_of_word, x, minlength=n)
        lengths = (ends - starts).astype(float)
        mean = sum_by_word(lengths) * per_word
        spread = np.sqrt(np.maximum(sum_by_word(lengths ** 2) * per_word - mean ** 2, 0))
        last = data[ends - 1] if len(ends) else data[:0]
        signed = sum_by_word(np.isin(last, np.frombuffer(b"!#$%&*@^~|=+", np.uint8)))
        shouted = sum_by_word((data[starts] >= 65) & (data[starts] < 91) & (data[np.minimum(starts + 1, ends - 1)] < 97) & (lengths > 1)
                              if len(starts) else lengths)
        yield np.column_stack([
            np.log1p(size) / 10, np.log1p(words) / 8, upper / letters, digit * per_byte, beyond * per_byte, np.sqrt(signs * per_byte[:, None]),
            np.sqrt(signs.sum(1) * per_byte), counts[:, 10] * per_byte * 10, mean / 10, spread / 10, np.sqrt(sum_by_word(same) * per_word),
            distinct * per_word, distinct / np.maximum(words, 1) ** 0.8, signed * per_word, shouted * per_word,
            (words == 0).astype(float), (words < 10).astype(float)])


@dataclass(frozen=True)
class QualityModel:
    """Weights of the strength, and the line that turns strengths into scores."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float
    slope: float

    def score(self, matrix: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; strengths at the cut score exactly the threshold."""
        strength = np.clip((matrix - self.mean) / self.scale, -8, 8) @ self.weights
        line = self.slope * (strength - self.cut) + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(line, -500, 500)))


# Calls a function on every block (features, good, number) and combines the results.
Total = Callable[[Callable[[np.ndarray, np.ndarray, int], np.ndarray], np.ufunc], np.ndarray]


def _cut(total: Total, strength: Callable[[np.ndarray], np.ndarray], rank: int) -> float:
    """Midway between the strengths at `rank`, counted from 1, and after it; bins close in on them."""
    ends = total(lambda x, good, _: np.array([-strength(x).min(), strength(x).max()]), np.maximum)
    low, high = -ends[0], ends[1]
    for _ in range(4):
        edges = np.linspace(low, high, 1025)
        counts = total(lambda x, good, _: np.bincount(np.searchsorted(edges[:-1], strength(x)), minlength=1025), np.add)
        at = int(np.searchsorted(np.cumsum(counts), rank))
        low, high = edges[max(at - 1, 0)], edges[at]

    def beside(x: np.ndarray, good: np.ndarray, _: int) -> np.ndarray:
        s = strength(x)
        return np.array([s[s <= high].max(initial=-np.inf), -s[s > high].min(initial=np.inf)])

    below, above = total(beside, np.maximum) * [1, -1]
    return float((below + above) / 2) if np.isfinite(above) else float(below)


def _fit(total: Total, penalty: float = 1e-3, steps: int = 60, seed: int = 7) -> QualityModel:
    """Fit weights on random good-bad pairs by Newton's method, then place the cut.

    With labels of one kind only there is no pair: every text then scores 1 for
    good labels or none, and 0 for bad ones.
    """
    width = next(features(pa.array([""]))).shape[1]
    sums = total(lambda x, good, _: np.concatenate([[len(x), good.sum()], x.sum(0), (x * x).sum(0)]), np.add)
    n, n_good = (int(v) for v in sums[:2]) if len(sums) else (0, 0)
    mean, scale = np.zeros(width), np.ones(width)
    if n:
        mean = sums[2:2 + width] / n
        scale = np.sqrt(np.maximum(sums[2 + width:] / n - mean ** 2, 0)) + 1e-6
    if n_good in (0, n):
        return QualityModel(mean, scale, np.zeros(width), -1e3 if n_good == n else 1e3, 1.0)
    scaled = lambda x: np.clip((x - mean) / scale, -8, 8)
    weights = np.zeros(width)

    def pairs(x: np.ndarray, good: np.ndarray, number: int) -> np.ndarray:
        """Number of pairs, slope and curve of their loss at the present weights."""
        better, worse = np.flatnonzero(good), np.flatnonzero(~good)
        if not len(better) or not len(worse):
            return np.zeros(1 + width + width ** 2)
        draw, x = np.random.default_rng([seed, number]), scaled(x)
        difference = (x[np.concatenate([np.repeat(better, PARTNERS), draw.choice(better, PARTNERS * len(worse))])]
                      - x[np.concatenate([draw.choice(worse, PARTNERS * len(better)), np.repeat(worse, PARTNERS)])])
        wrong = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
        curve = (difference * (wrong * (1 - wrong))[:, None]).T @ difference
        return np.concatenate([[len(difference)], difference.T @ wrong, curve.ravel()])

    for _ in range(steps):
        found = total(pairs, np.add)
        found = found[1:] / max(found[0], 1)
        move = np.linalg.solve(found[width:].reshape(width, width) + penalty * np.eye(width), found[:width] - penalty * weights)
        weights = weights + move
        if np.abs(move).max() < 1e-6:
            break
    # As many texts lie below the cut as are labelled bad; it sits midway to the next strength.
    return QualityModel(mean, scale, weights, _cut(total, lambda x: scaled(x) @ weights, n - n_good), 1.0)


def fit_ranking(matrix: np.ndarray, good: np.ndarray) -> QualityModel:
    """Fit on features that are at hand, as one block."""
    return _fit(lambda work, combine: work(matrix, good, 0) if len(matrix) else np.zeros(0))


def _labelled_blocks(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """(number, x, good): features and labels of the labelled documents, packed in blocks dealt by a hash of the id."""
    def run(batches):
        for batch in batches:
            start = 0
            for matrix in features(batch.column(1)):
                n, width = matrix.shape
                rows = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * width, pa.int32()), pa.array(matrix.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, n), rows], ["id", "x"])
                start += n

    def pack(rows: pa.Table) -> pa.Table:
        # The order of the rows decides which pairs are drawn.
        rows = rows.sort_by("id").combine_chunks()
        x, good = rows["x"].combine_chunks().flatten(), np.asarray(rows["good"])
        return pa.table({"number": rows["number"][:1], "x": [np.asarray(x).tobytes()], "good": [good.astype(bool).tobytes()]})

    measured = likely_rows(docs, labelled).mapInArrow(run, T.StructType([docs.schema["id"], T.StructField("x", T.ArrayType(T.DoubleType()))]))
    number = F.pmod(F.xxhash64("id"), F.lit(labelled.count() // TEXTS_PER_BLOCK + 1)).alias("number")
    return (measured.join(labelled, "id").select(number, "id", "x", (F.col("label") == 1).alias("good"))
            .groupBy("number").applyInArrow(pack, "number long, x binary, good binary"))


def train_quality_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                        text_column: str = "text", label_column: str = "quality") -> QualityModel:
    """Fit on all labelled documents.

    Rows with a null id or label are left out. The caller decides which labels may be seen.
    """
    labelled = checkpointed(labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label")).dropna()
                            .groupBy("id").agg(F.max("label").alias("label")))
    blocks = checkpointed(_labelled_blocks(docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")), labelled))

    def total(work, combine: np.ufunc) -> np.ndarray:
        def run(batches):
            result = None
            for batch in batches:
                for number, x, good in zip(*(column.to_pylist() for column in batch.columns)):
                    good = np.frombuffer(good, bool)
                    part = np.asarray(work(np.frombuffer(x).reshape(len(good), -1), good, number), float)
                    result = part if result is None else combine(result, part)
            if result is not None:
                yield pa.RecordBatch.from_arrays([pa.array([result.tolist()], pa.list_(pa.float64()))], ["result"])

        parts = blocks.mapInArrow(run, "result array<double>").toArrow()["result"].to_pylist()  # one for each task
        return combine.reduce(np.array(parts)) if parts else np.zeros(0)

    return _fit(total)


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text") -> DataFrame:
    """All columns of the documents and `score` (0 to 1); null texts count as empty. An existing `score` is replaced."""
    kept = [c for c in docs.columns if c != "score"]
    rows = docs.select(*[docs[c] for c in kept])

    def run(batches):
        for batch in batches:
            if len(batch):
                text = batch.column(kept.index(text_column))
                score = np.concatenate([model.score(m) for m in features(text)])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*kept, "score"])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("score", T.DoubleType())]))
