"""Vectorised text handling for Arrow batches inside tasks: blocks, words and hashes.

Functions here see a slice of one Arrow column at a time, never a whole table,
and work on flat NumPy arrays instead of Python strings per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
BLOCK_ROWS = 2048
BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (splitmix finaliser); a bijection."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers_of(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64, kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(1 << max(10, (n - 1).bit_length()), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.cumprod(have, dtype=np.uint64)
    return have[:n]


def span_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of symbols[start:end] for every span, from one prefix sum."""
    prefix = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * _powers_of(BASE, len(symbols)), out=prefix[1:])
    return mix64((prefix[ends] - prefix[starts]) * _powers_of(_INVERSE, len(symbols) + 1)[starts])


def string_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about `block_bytes`.

    Yields (first row, row after the last, UTF-8 bytes, row offsets into them).
    A null counts as an empty text. One row is never cut.
    """
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    for start in range(0, len(column), BLOCK_ROWS):  # a cast copies the texts, so not of all rows at once
        part = column.slice(start, BLOCK_ROWS).cast(pa.large_string()).fill_null("")
        n = len(part)
        offsets = np.frombuffer(part.buffers()[1], np.int64, n + 1, part.offset * 8)
        data = part.buffers()[2]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        row = 0
        while row < n:
            stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
            stop = min(stop, n)
            yield start + row, start + stop, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
            row = stop


def code_points(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code points of UTF-8 bytes, and the row offsets counted in code points."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "surrogatepass"), np.uint32)
    lead = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=lead[1:])
    return points, lead[offsets]


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case; all others stay."""
    return _LOWER[data]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words (runs without ASCII white space) of each row.

    Returns byte starts, byte ends, and per row the index of its first word,
    with the total number of words as a last entry.
    """
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    ends = np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, first_word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of `size` consecutive words of each row, and the row offsets into them.

    A row with fewer words has its whole sequence as its only shingle; a row
    without words has none.
    """
    counts = np.diff(first_word)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - first_word[:-1], n)
    stop = np.repeat(first_word[1:], n)
    out = np.zeros(len(at), np.uint64)
    padded = np.append(words, np.uint64(0))
    for k in range(size):
        here = np.minimum(at + k, len(words))
        word = np.where(at + k < stop, padded[here] | np.uint64(1), np.uint64(0))
        out = mix64(out * np.uint64(BASE) + word)
    return out, offsets


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, `count` values each, one after the other."""
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(starts - before, counts)


def string_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts data[start:end] of UTF-8 bytes, which together stay below 2 GB."""
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    letters = np.ascontiguousarray(data[ranges(starts, lengths)])
    return pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])


def number_equal(values: np.ndarray | pa.Array) -> tuple[np.ndarray, int]:
    """Numbers from 0 that are equal for equal values only, and how many there are."""
    encoded = (values if isinstance(values, pa.Array) else pa.array(values)).dictionary_encode()
    return np.asarray(encoded.indices), len(encoded.dictionary)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values of each row."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[offsets])
