"""Byte-level BPE token ids of whole texts with the `tokenizers` library.

Most words of a corpus repeat, so each distinct word goes through the tokenizer
once per worker. Texts are cut only at single spaces between two other
characters, where the tokenizer's own split pattern always starts a new token.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from flickfactor.llm.textblocks import code_points, ranges, span_hashes, string_blocks
from flickfactor.llm.tokencache import TokenCache

# Code points that any common definition counts as white space.
WHITE_SPACE = [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x200E),
               0x2028, 0x2029, 0x202F, 0x205F, 0x2060, 0x3000, 0xFEFF]
_WHITE = np.zeros(0x110000, bool)
_WHITE[WHITE_SPACE] = True
_JOINED = 200
# The tokenizer's results take far more memory than its input, so both the calls at a time and the blocks are small.
_CALLS = 64
_BLOCK_BYTES = 1 << 20


def _text(points: np.ndarray) -> str:
    return points.tobytes().decode("utf-32-le", "replace")


class ByteTokenizer:
    """Encodes Arrow string columns; build it from the tokenizer's JSON text.

    Control tokens that a text spells out get their control ids, as in the
    tokenizer's library, or are encoded like other text if `control_as_text`.
    """

    def __init__(self, json_text: str, control_as_text: bool = False) -> None:
        # A task has one core; more threads would only take memory. The library reads this setting at each call.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(json_text)
        self.tokenizer.encode_special_tokens = control_as_text
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        # Every character of a byte-level token stands for one byte.
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.cache = TokenCache()

    def _encode(self, points: np.ndarray, white: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and counts of the spans; words that start with a space are encoded many to a call."""
        sizes = ends - starts
        plain = (points[starts] == 32) & (sizes > 1) & ~white[np.minimum(starts + 1, ends - 1)] & ~white[ends - 1]
        joined, alone = np.flatnonzero(plain), np.flatnonzero(~plain)
        text = points[ranges(starts[joined], sizes[joined])]
        stops = np.cumsum(sizes[joined])
        cuts = np.concatenate([[0], stops[_JOINED - 1:-1:_JOINED], stops[-1:]]).astype(int)
        calls = [_text(text[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
        texts = calls + [_text(points[starts[k]:ends[k]]) for k in alone]
        parts = [np.array(e.ids, np.int32) for k in range(0, len(texts), _CALLS)
                 for e in self.tokenizer.encode_batch_fast(texts[k:k + _CALLS], add_special_tokens=False)]
        ids = np.concatenate([*parts, np.zeros(0, np.int32)])
        counts = np.zeros(len(starts), np.int64)
        if len(joined):
            width = 1 + (text >= 0x80) + (text >= 0x800) + (text >= 0x10000)
            lengths = self.token_bytes[ids[:sum(map(len, parts[:len(calls)]))]]
            counts[joined] = np.diff(np.searchsorted(np.cumsum(lengths), np.cumsum(width)[stops - 1]) + 1, prepend=0)
        counts[alone] = [len(p) for p in parts[len(calls):]]
        order = np.concatenate([joined, alone])
        begins = np.zeros(len(starts), np.int64)
        begins[order] = np.cumsum(counts[order]) - counts[order]
        return ids[ranges(begins, counts)], counts

    def encode(self, column: pa.Array):
        """Yield (first row, row after the last, ids, id offsets per row) for blocks of rows."""
        for row, stop, data, offsets in string_blocks(column, _BLOCK_BYTES):
            points, at = code_points(data, offsets)
            white = _WHITE[points]
            cut = np.zeros(len(points) + 1, bool)
            cut[1:-2] = (points[1:-1] == 32) & ~white[:-2] & ~white[2:] if len(points) > 2 else False
            cut[at] = True
            cut[-1] = True
            edges = np.flatnonzero(cut)
            starts, ends = edges[:-1], edges[1:]
            ids, counts = self.cache.encode(span_hashes(points, starts, ends),
                                            lambda k: self._encode(points, white, starts[k], ends[k]))
            total = np.concatenate([[0], np.cumsum(counts)])
            yield row, stop, ids, total[np.searchsorted(starts, at)]


