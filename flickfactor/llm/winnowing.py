"""Winnowing: choose hashes of a text so that long enough shared passages always share one.

In every window of consecutive k-gram hashes the smallest is chosen, the
rightmost one among equals. A passage of `gram + window - 1` code points that
two texts share therefore leaves at least one equal fingerprint in both.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from flickfactor.llm.textblocks import code_points, span_hashes, string_blocks

GRAM, WINDOW = 12, 48
_HEX = np.frombuffer("".join(f"{b:02x}" for b in range(256)).encode(), np.uint16)


def window_minima(values: np.ndarray, offsets: np.ndarray, window: int) -> np.ndarray:
    """Positions of the chosen values of each row, ascending.

    `values` are unsigned 32-bit hashes of all rows one after the other. A row
    with fewer values than the window counts as one window.
    """
    if not len(values):
        return np.zeros(0, np.int64)
    at = np.arange(len(values), dtype=np.uint64)
    key = (values.astype(np.uint64) << np.uint64(32)) | (np.uint64(0xFFFFFFFF) - at)
    counts = np.diff(offsets)
    short = np.flatnonzero((counts > 0) & (counts < window))
    chosen = []
    if len(short):
        edges = np.stack([offsets[short], offsets[short + 1]], 1).ravel()
        edges = edges[:-1] if edges[-1] == len(values) else edges
        chosen.append(np.minimum.reduceat(key, edges)[::2])
    span, low = 1, key
    while span < window and len(low) > 0:
        step = min(span, window - span)
        low = np.minimum(low[:-step], low[step:]) if len(low) > step else low[:0]
        span += step
    if len(low):
        begins = np.arange(len(low))
        inside = begins + window <= offsets[np.searchsorted(offsets, begins, "right")]
        inside[1:] &= (low[1:] != low[:-1]) | ~inside[:-1]
        chosen.append(low[inside])
    return np.unique(0xFFFFFFFF - (np.concatenate(chosen) & np.uint64(0xFFFFFFFF)).astype(np.int64))


def fingerprints(column: pa.Array, gram: int = GRAM, window: int = WINDOW):
    """Yield (row offsets, hashes, positions) for blocks of rows; positions count code points."""
    for _, _, data, offsets in string_blocks(column):
        points, at = code_points(data, offsets)
        sizes = np.diff(at)
        n = np.where(sizes >= gram, sizes - gram + 1, np.minimum(sizes, 1))
        grams = np.concatenate([[0], np.cumsum(n)])
        starts = np.arange(grams[-1]) + np.repeat(at[:-1] - grams[:-1], n)
        ends = np.minimum(starts + gram, np.repeat(at[1:], n))
        hashes = (span_hashes(points, starts, ends) >> np.uint64(32)).astype(np.uint32)
        kept = window_minima(hashes, grams, window)
        rows = np.searchsorted(kept, grams)
        yield rows, hashes[kept], (starts[kept] - np.repeat(at[:-1], np.diff(rows))).astype(np.uint32)


def as_text(rows: np.ndarray, hashes: np.ndarray, positions: np.ndarray) -> pa.Array:
    """One string per row: 8 hex digits of the hash and 8 of its position for each fingerprint."""
    pairs = np.stack([hashes.astype(">u4"), positions.astype(">u4")], 1)
    digits = _HEX[np.frombuffer(pairs.tobytes(), np.uint8)]
    return pa.StringArray.from_buffers(len(rows) - 1, pa.py_buffer((16 * rows).astype(np.int32).tobytes()),
                                       pa.py_buffer(digits.tobytes()))


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Share of common distinct hashes of each row (Dice), 1 where both rows have none."""
    sets = []
    for rows, hashes in (a, b):
        owner = np.repeat(np.arange(len(rows) - 1, dtype=np.uint64), np.diff(rows))
        sets.append(np.unique((owner << np.uint64(32)) | hashes))
    n = len(a[0]) - 1
    count = lambda keys: np.bincount((keys >> np.uint64(32)).astype(np.int64), minlength=n)
    both = count(np.intersect1d(*sets, assume_unique=True))
    total = count(sets[0]) + count(sets[1])
    return np.where(total > 0, 2 * both / np.maximum(total, 1), 1.0)


def fingerprint_texts(docs: DataFrame, texts: dict[str, str], compare: dict[str, tuple[str, str]] | None = None,
                      gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Fingerprint whole text columns and compare them row by row.

    `texts` maps each output column to the text column it describes, `compare`
    an output column to a pair of outputs or text columns whose likeness (0 to
    1) it holds. The text columns go, all others stay. Null counts as empty;
    an empty text has an empty fingerprint, and equal texts have equal ones.
    """
    compare = compare or {}
    sources = {**texts, **{c: c for pair in compare.values() for c in pair if c not in texts}}
    needed = sorted(set(sources.values()))
    kept = [c for c in docs.columns if c not in needed and c not in texts and c not in compare]
    rows = docs.select(*[docs[c] for c in kept], *[docs[c].alias(f"_text{k}") for k, c in enumerate(needed)])

    def run(batches):
        for batch in batches:
            found = {}
            for k, name in enumerate(needed):
                blocks = list(fingerprints(batch.column(len(kept) + k), gram, window)) or [(np.zeros(1, int),) * 3]
                sizes = np.concatenate([np.diff(b[0]) for b in blocks])
                found[name] = (np.concatenate([[0], np.cumsum(sizes)]), *[np.concatenate([b[j] for b in blocks]) for j in (1, 2)])
            columns = [batch.column(k) for k in range(len(kept))]
            columns += [as_text(*found[c]) for c in texts.values()]
            columns += [pa.array(likeness(found[sources[a]][:2], found[sources[b]][:2])) for a, b in compare.values()]
            yield pa.RecordBatch.from_arrays(columns, [*kept, *texts, *compare])

    schema = T.StructType([*rows.schema.fields[:len(kept)], *[T.StructField(c, T.StringType()) for c in texts],
                           *[T.StructField(c, T.DoubleType()) for c in compare]])
    return rows.mapInArrow(run, schema)
