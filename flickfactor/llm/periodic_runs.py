"""Stretches of a text that say the same words over and over, and the text without the repeats.

A run is a stretch of words in which words `period` places apart are identical,
for the smallest such period, that no neighbouring word extends. All runs of at
least two periods and `min_words` words are found, exactly:

* Periods under 8 are read off directly by comparing each word with the one
  that many places on.
* For longer ones, spans of 4, 8, 16 ... words get names, equal for equal spans.
  At each of these scales a few positions are selected: in every window, the one
  whose span has the smallest hash. Equal windows select equal places, so a run
  with a period of two to four spans holds two selected places one period apart,
  and pairs of selected places with equal spans propose all such periods.
* Spans inside a run of a much smaller period are left out of the selection, as
  they recur too often. Longer periods made of nothing else only occur where two
  such regions of one small period meet, and are proposed from these meetings.

Every proposed period is extended word by word, by equal names, as far as it holds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flickfactor.llm.textblocks import mix64, number_equal, ranges, string_blocks, string_spans, word_spans

MIN_WORDS = 12
DIRECT_PERIODS = 7
NO_PLACE = np.uint64(0xFFFFFFFFFFFFFFFF)
RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def _span_names(symbols: np.ndarray) -> list[np.ndarray]:
    """For k = 0, 1, ...: names of the 2**k symbols from each position on, while any of them recur."""
    names, size = [symbols], 1
    while len(names[-1]) > size:
        last = names[-1].astype(np.int64)
        recurs = np.bincount(last)[last] > 1
        open_ends = recurs[:-size] & recurs[size:]  # all other spans can only be unique
        codes, distinct = number_equal((last[:-size] * len(symbols) + last[size:])[open_ends])
        if distinct == len(codes):
            break
        name = (distinct - 1 + np.cumsum(~open_ends)).astype(np.int32)
        name[open_ends] = codes
        names.append(name)
        size *= 2
    return names


def _agreement(names: list[np.ndarray], a: np.ndarray, b: np.ndarray, forwards: bool) -> np.ndarray:
    """How many symbols agree from positions a and b (a < b) on, or before them."""
    length = np.zeros(len(a), np.int64)
    for k in reversed(range(len(names))):
        step = 1 << k
        i, j = (a + length, b + length) if forwards else (a - length - step, b - length - step)
        inside = (i >= 0) & (j < len(names[k]))
        same = names[k][np.where(inside, i, 0)] == names[k][np.where(inside, j, 0)]
        length += np.where(inside & same, step, 0)
    return length


def _extended(names: list[np.ndarray], at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Rows (start, stop, period) of the stretches around `at` that keep a period, of two periods or more."""
    start = at - _agreement(names, at, at + period, forwards=False)
    stop = at + period + _agreement(names, at, at + period, forwards=True)
    long = stop - start >= 2 * period
    return np.column_stack([start, stop, period])[long]


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Each stretch once: a run keeps the multiples of its period too."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def _direct_runs(symbols: np.ndarray) -> np.ndarray:
    found = [np.zeros((0, 3), np.int64)]
    for period in range(1, min(DIRECT_PERIODS, len(symbols) - 1) + 1):
        same = np.zeros(len(symbols) - period + 2, np.int8)
        same[1:-1] = symbols[period:] == symbols[:-period]
        edges = np.flatnonzero(np.diff(same))
        start, stop = edges[::2], edges[1::2]
        long = stop - start >= period
        found.append(np.column_stack([start, stop + period, np.full(len(start), period)])[long])
    return _smallest_periods(np.concatenate(found))


def _selected_places(name: np.ndarray, size: int, runs: np.ndarray) -> np.ndarray:
    """Positions of recurring spans with the smallest hash in some window of `size` positions."""
    dense = runs[(3 * runs[:, 2] <= size) & (runs[:, 1] - runs[:, 0] >= size)]
    depth = np.zeros(len(name) + 1, np.int64)
    np.add.at(depth, dense[:, 0], 1)
    np.add.at(depth, dense[:, 1] - size + 1, -1)
    usable = (np.bincount(name)[name] > 1) & (np.cumsum(depth)[:-1] == 0)
    if len(name) < size or not usable.any():
        return np.zeros(0, np.int64)
    # The position in the low half makes the leftmost of equal hashes the smallest.
    lowest = (mix64(name + 1) & ~np.uint64(0xFFFFFFFF)) | np.arange(len(name), dtype=np.uint64)
    lowest[~usable] = NO_PLACE
    width = 1
    while width < size:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    lowest = lowest[lowest != NO_PLACE]
    return np.unique(lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _proposed_periods(name: np.ndarray, places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places with equal spans, two to four spans apart: (place, distance)."""
    places = places[np.argsort(name[places], kind="stable")]
    at, period = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for step in range(1, len(places)):  # a span without a small period recurs a dozen times at most in this distance
        distance = places[step:] - places[:-step]
        near = (name[places[step:]] == name[places[:-step]]) & (distance < 4 * size)
        if not near.any():
            break
        near &= distance >= 2 * size
        at.append(places[:-step][near])
        period.append(distance[near])
    return np.concatenate(at), np.concatenate(period)


def _meeting_regions(names: list[np.ndarray], runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Periods that two touching regions of one smaller period may have together: (place, period)."""
    runs = runs[runs[:, 1] - runs[:, 0] >= 6 * runs[:, 2]]
    runs = runs[np.lexsort((runs[:, 0], runs[:, 2]))]
    meet = (runs[:-1, 2] == runs[1:, 2]) & (runs[1:, 0] <= runs[:-1, 1])
    first, second = runs[:-1][meet], runs[1:][meet]
    small = first[:, 2]
    # Where the last small period of the first region comes again at the start of the second one.
    pair = np.repeat(np.arange(len(small)), small)
    here, there = (first[:, 1] - small)[pair], ranges(second[:, 0], small)
    again = _agreement(names, here, there, forwards=True) >= small[pair]
    pair, distance = pair[again], (there - here)[again]
    first, second, small = first[pair], second[pair], small[pair]
    most = np.minimum.reduce([first[:, 1] - first[:, 0], second[:, 1] - second[:, 0], (second[:, 1] - first[:, 0]) // 2])
    times = np.maximum((most - distance) // small + 1, 0)
    pair = np.repeat(np.arange(len(small)), times)
    period = distance[pair] + small[pair] * ranges(np.zeros(len(times), np.int64), times)
    return np.maximum(first[pair, 0], second[pair, 0] - period), period


def word_runs(symbols: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows (start, stop, period) of all runs of a sequence of numbers below its length, by start, then period."""
    symbols = np.asarray(symbols)
    names = _span_names(symbols)
    runs = _direct_runs(symbols)
    for k in range(2, len(names)):
        places = _selected_places(names[k], 1 << k, runs)
        at, period = _proposed_periods(names[k], places, 1 << k)
        if len(at):
            runs = _smallest_periods(np.concatenate([runs, _extended(names, at, period)]))
    runs = _smallest_periods(np.concatenate([runs, _extended(names, *_meeting_regions(names, runs))]))
    runs = runs[runs[:, 1] - runs[:, 0] >= min_words]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _block_runs(data: np.ndarray, offsets: np.ndarray, min_words: int) -> tuple[pa.Array, pa.Array]:
    """Runs and shortened text of each row of a block of texts."""
    starts, ends, first_word = word_spans(data, offsets)
    words = string_spans(data, starts, ends)
    # Words of different rows get different numbers, so no run crosses rows.
    row = np.repeat(np.arange(len(first_word) - 1), np.diff(first_word))
    word = number_equal(words)[0].astype(np.int64)
    runs = word_runs(number_equal(word * len(first_word) + row)[0], min_words) if len(word) else np.zeros((0, 3), np.int64)

    repeats = np.zeros(len(starts) + 1, np.int64)
    np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeats, runs[:, 1], -1)
    kept = np.cumsum(repeats)[:-1] == 0
    kept_before = np.concatenate([[0], np.cumsum(kept)])[first_word].astype(np.int32)
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept_before), words.filter(pa.array(kept))), " ")

    first_run = np.searchsorted(runs[:, 0], first_word).astype(np.int32)
    start = runs[:, 0] - first_word[np.searchsorted(first_word, runs[:, 0], "right") - 1] if len(runs) else runs[:, 0]
    fields = [pa.array(start), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])]
    return pa.ListArray.from_arrays(pa.array(first_run), pa.StructArray.from_arrays(fields, RUN.names)), collapsed


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, text_column: str = "text") -> DataFrame:
    """All rows of `docs`, with the runs of each text and, in place of the text, one without its repeats.

    Adds `runs`, an array of (start, length, period) in words, by start and then
    period, and `collapsed`: the words, joined by one space, that no run contains
    beyond its first period. Columns of these names are replaced, all others but
    the text stay. Words are split
    at ASCII white space and compared as written. A null text counts as empty:
    no runs, and an empty `collapsed`. Repeated rows each get their own result.
    """
    rest = docs.drop("runs", "collapsed")
    others = [k for k, name in enumerate(rest.columns) if name != text_column]
    schema = T.StructType([*[rest.schema.fields[k] for k in others], T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])
    place = rest.columns.index(text_column)

    def run(batches):
        for batch in batches:
            for row, stop, data, offsets in string_blocks(batch.column(place)):
                runs, collapsed = _block_runs(data, offsets, min_words)
                yield pa.RecordBatch.from_arrays([*[batch.column(k).slice(row, stop - row) for k in others], runs, collapsed], schema.names)

    return rest.mapInArrow(run, schema)


def run_digests(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row per row of `periodic_runs`: number of runs, the longest one, and digests of all runs and of the short text.

    Of equally long runs, the first counts, then the one with the smaller
    period. `exponent_milli` says how often it goes round, in thousandths.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n")))
    length, start, period = best["length"], -best["col2"], -best["col3"]
    return found.select(
        id_column, F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
