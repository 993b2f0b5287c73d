"""Keep the best few columns of score matrices that arrive tile by tile."""

from __future__ import annotations

import numpy as np

LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


class Best:
    """The k best partners of each of a number of rows: highest whole score first, then smallest id."""

    def __init__(self, rows: int, k: int):
        self.score = np.full((rows, k), LOWEST)
        self.id = np.full((rows, k), HIGHEST)
        self.filled = np.zeros((rows, k), bool)

    def add(self, at: np.ndarray, scores: np.ndarray, ids: np.ndarray, usable: np.ndarray) -> None:
        """Offer partners `ids` with their scores (a row for each of `at`, a column for each id), where `usable` says so."""
        k = self.score.shape[1]
        usable = usable & (scores >= self.score[at, -1][:, None])
        if np.count_nonzero(usable) > 8 * k * len(at) and len(ids) > k:
            least = np.partition(np.where(usable, scores, LOWEST), len(ids) - k, axis=1)[:, -k]
            usable &= scores >= least[:, None]
        row, column = np.nonzero(usable)
        score, name = scores[row, column], ids[column]
        better = (score > self.score[at[row], -1]) | (name < self.id[at[row], -1]) | ~self.filled[at[row], -1]
        if not better.any():
            return
        touched = np.unique(row[better])
        have_row, have_place = np.nonzero(self.filled[at[touched]])
        have = at[touched][have_row]
        row = np.concatenate([row[better], touched[have_row]])
        score = np.concatenate([score[better], self.score[have, have_place]])
        name = np.concatenate([name[better], self.id[have, have_place]])
        order = np.lexsort((name, ~score, row))
        row, score, name = row[order], score[order], name[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        first = place < k
        row, place = at[row[first]], place[first]
        self.score[row, place], self.id[row, place], self.filled[row, place] = score[first], name[first], True

    def found(self, row_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row id, score and partner of all that is kept."""
        row, place = np.nonzero(self.filled)
        return row_ids[row], self.score[row, place], self.id[row, place]
