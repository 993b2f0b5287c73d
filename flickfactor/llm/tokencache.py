"""Token ids of repeated text pieces, remembered between batches of one worker."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from flickfactor.llm.textblocks import ranges

MAX_ENTRIES = 1_000_000


class TokenCache:
    """Sorted 64-bit keys of text pieces with their token ids.

    It only saves work: when it is full it starts afresh, and results stay equal.
    """

    def __init__(self) -> None:
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def encode(self, keys: np.ndarray, encode_at: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces, one after the other, and the number for each piece.

        `encode_at` gets positions in `keys` of pieces not seen before and
        returns their ids and counts in that order.
        """
        if len(self.keys) > MAX_ENTRIES:
            self.clear()
        unique, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
        slot = np.minimum(np.searchsorted(self.keys, unique), max(len(self.keys) - 1, 0))
        known = self.keys[slot] == unique if len(self.keys) else np.zeros(len(unique), bool)
        if not known.all():
            new = np.flatnonzero(~known)
            ids, counts = encode_at(first[new])
            merged = np.concatenate([self.keys, unique[new]])
            order = np.argsort(merged, kind="stable")
            self.keys = merged[order]
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])[order]
            self.counts = np.concatenate([self.counts, counts])[order]
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            slot = np.searchsorted(self.keys, unique)
        at = slot[inverse]
        counts = self.counts[at]
        return self.ids[ranges(self.starts[at], counts)], counts
