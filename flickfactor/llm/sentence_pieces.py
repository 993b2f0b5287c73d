"""SentencePiece encoding and decoding of text columns by a batched Viterbi search.

Texts are cut wherever no vocabulary piece spans the two neighbouring
characters, so the parts can be encoded on their own. Distinct parts of equal
length advance together through the search, one character at a time: hashes of
the substrings that end there are looked up among the sorted piece keys, and a
vectorised maximum over the candidates stores the back pointer.

For a BPE vocabulary the best path is the one whose neighbouring pieces could
not have merged earlier in another way; that path is unique and equals the
result of merging pairs one by one.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from flickfactor.llm.textblocks import BASE, code_points, mix64, ranges, span_hashes, string_blocks
from flickfactor.llm.tokencache import TokenCache

SPACE = 0x2581
BLOCK_PIECES = 1 << 19
BLOCK_BYTES = 2 << 20
LONG_PART = 256


class PieceModel:
    """Lookup tables of one SentencePiece BPE model with byte fallback."""

    def __init__(self, model_bytes: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=model_bytes)
        size = model.get_piece_size()
        names = [model.id_to_piece(k) for k in range(size)]
        normal = [k for k in range(size)
                  if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k))]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.surface = [b""] * size
        for k in normal:
            self.surface[k] = names[k].replace(chr(SPACE), " ").encode()
        for b, k in enumerate(self.byte_ids):
            self.surface[k] = bytes([b])
        self.id_of = {names[k]: k for k in normal}
        self.score = [model.get_score(k) for k in range(size)]
        order = sorted((k for k in normal if len(names[k]) > 1), key=lambda k: (-self.score[k], k))
        self.rank = np.full(size, -1, np.int64)
        self.rank[order] = np.arange(len(order))
        # The last merge that forms each piece; pieces that merging never forms are left out.
        self.left = np.zeros(size, np.int64)
        self.right = np.zeros(size, np.int64)
        formed = [k for k in normal if len(names[k]) == 1]
        for k in order:
            parts, last = self.merge(names[k])
            if len(parts) == 1:
                self.left[k], self.right[k] = last
                formed.append(k)
        characters = sorted({c for name in self.id_of for c in name})
        self.compact = np.zeros(0x110000, np.int32)
        self.compact[[ord(c) for c in characters]] = np.arange(1, len(characters) + 1)
        self.together = np.zeros((len(characters) + 1,) * 2, bool)
        for name in self.id_of:
            at = self.compact[[ord(c) for c in name]]
            self.together[at[:-1], at[1:]] = True
        self.single = np.full(len(characters) + 1, -1, np.int64)
        for c in characters:
            self.single[self.compact[ord(c)]] = self.id_of.get(c, -1)
        self.length = np.array([len(n) for n in names], np.int64)
        self.longest = int(max(self.length[formed]))
        # Keys of the pieces: the hash that span_hashes gives to their characters.
        self.base_power = np.cumprod(np.append(np.uint64(1), np.full(2 * self.longest, BASE, np.uint64)), dtype=np.uint64)
        self.raw = np.zeros(size, np.uint64)
        for k in formed:
            at = np.array([ord(c) for c in names[k]], np.uint64) + np.uint64(1)
            self.raw[k] = (at * self.base_power[:len(at)]).sum(dtype=np.uint64)
        keys = mix64(self.raw[formed])
        by_key = np.argsort(keys)
        self.keys, self.key_ids = keys[by_key], np.array(formed, np.int64)[by_key]

    def merge(self, text: str) -> tuple[list[int], tuple[int, int]]:
        """Piece ids of a text by merging the best neighbouring pair until none is left, and the last pair merged."""
        parts: list[str | None] = list(text)
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        queue: list[tuple[float, int, int, str]] = []

        def offer(a: int, b: int) -> None:
            if a >= 0 and b < len(parts) and (k := self.id_of.get(parts[a] + parts[b])) is not None:
                heapq.heappush(queue, (-self.score[k], a, b, parts[a] + parts[b]))

        for a in range(len(parts) - 1):
            offer(a, a + 1)
        last = (0, 0)
        while queue:
            _, a, b, joined = heapq.heappop(queue)
            if parts[a] is None or parts[b] is None or after[a] != b or parts[a] + parts[b] != joined:
                continue
            last = (self.id_of.get(parts[a], 0), self.id_of.get(parts[b], 0))
            parts[a], parts[b] = joined, None
            after[a] = after[b]
            if after[b] < len(parts):
                before[after[b]] = a
            offer(before[a], a)
            offer(a, after[a])
        out: list[int] = []
        for part in filter(None, parts):
            k = self.id_of.get(part)
            out += [k] if k is not None else self.byte_ids[list(part.encode("utf-8", "replace"))].tolist()
        return out, last

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Piece ids of substring keys, -1 where no piece has the key."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.key_ids[at], -1)

    def may_follow(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether merging leaves the two pieces side by side.

        Undoes the latest merges on both sides of the seam and checks that the
        parts at the seam had no better merge with each other at that time.
        """
        pairs, inverse = np.unique(first * len(self.rank) + second, return_inverse=True)
        a, b = np.divmod(pairs, len(self.rank))
        limit = np.full(len(a), np.iinfo(np.int64).max)
        fine = np.zeros(len(a), bool)
        open_ = np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            joined = self.find(mix64(self.raw[x] + self.raw[y] * self.base_power[self.length[x]]))
            holds = (joined < 0) | (self.rank[joined] >= limit[open_])
            open_, x, y = open_[holds], x[holds], y[holds]
            undo_first = self.rank[x] > self.rank[y]
            done = ~undo_first & (self.rank[y] < 0)
            fine[open_[done]] = True
            limit[open_] = np.where(undo_first, self.rank[x], self.rank[y] + 1)
            a[open_] = np.where(undo_first, self.right[x], x)
            b[open_] = np.where(undo_first, y, self.left[y])
            open_ = open_[~done]
        return fine[inverse]

    def search(self, points: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and counts of parts of one length: the Viterbi search over all of them at once."""
        n = len(starts)
        text = points[starts[:, None] + np.arange(length)].astype(np.uint64) + np.uint64(1)
        power = np.cumprod(np.append(np.uint64(1), np.full(length, BASE, np.uint64)), dtype=np.uint64)
        inverse = np.cumprod(np.append(np.uint64(1), np.full(length, pow(BASE, -1, 1 << 64), np.uint64)), dtype=np.uint64)
        prefix = np.zeros((n, length + 1), np.uint64)
        np.cumsum(text * power[:-1], axis=1, out=prefix[:, 1:])
        last = np.full((n, length + 1), -1, np.int64)
        for stop in range(1, length + 1):
            begins = np.arange(max(0, stop - self.longest), stop)
            pieces = self.find(mix64((prefix[:, stop, None] - prefix[:, begins]) * inverse[begins]))
            before = last[:, begins]
            possible = (pieces >= 0) & ((before >= 0) | (begins == 0))
            row, column = np.nonzero(possible & (begins > 0))
            possible[row, column] = self.may_follow(before[row, column], pieces[row, column])
            best = possible.argmax(axis=1)
            last[:, stop] = np.where(possible.any(axis=1), pieces[np.arange(n), best], -1)
        at, steps = np.full(n, length), []
        while (at > 0).any():
            piece = np.where(at > 0, last[np.arange(n), at], -1)
            steps.append(piece)
            at = at - np.where(piece >= 0, self.length[piece], at)
        table = np.array(steps[::-1]).T
        return table[table >= 0].astype(np.int32), (table >= 0).sum(axis=1)

    def encode_parts(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and counts of distinct parts."""
        sizes = ends - starts
        repeated_space = np.zeros(len(points) + 1, np.int64)
        repeated_space[2:] = np.cumsum((points[1:] == SPACE) & (points[:-1] == SPACE))
        # Runs of spaces tie in score, so order matters there; they and very long parts merge pair by pair.
        plain = (repeated_space[ends] == repeated_space[np.minimum(starts + 1, ends)]) & (sizes <= LONG_PART)
        known = self.single[self.compact[points[starts]]]
        order, ids, counts = [], [], []
        one = np.flatnonzero((sizes == 1) & (known >= 0))
        order.append(one), ids.append(known[one].astype(np.int32)), counts.append(np.ones(len(one), np.int64))
        for length in np.unique(sizes[plain & (sizes > 1)]):
            group = np.flatnonzero(plain & (sizes == length))
            found, n = self.search(points, starts[group], int(length))
            order.append(group), ids.append(found), counts.append(n)
        for k in np.flatnonzero((~plain & (sizes > 1)) | ((sizes == 1) & (known < 0))):
            found, _ = self.merge(points[starts[k]:ends[k]].tobytes().decode("utf-32-le", "replace"))
            order.append([k]), ids.append(np.array(found, np.int32)), counts.append([len(found)])
        order, ids, sized = np.concatenate(order).astype(int), np.concatenate(ids), np.concatenate(counts).astype(int)
        counts_out, begins = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        counts_out[order], begins[order] = sized, np.cumsum(sized) - sized
        return ids[ranges(begins, counts_out)], counts_out

    def encode(self, column: pa.Array, cache: TokenCache):
        """Yield (ids, id offsets per row) for blocks of rows."""
        for _, _, data, offsets in string_blocks(column, BLOCK_BYTES):
            points, at = code_points(data, offsets)
            filled = np.diff(at) > 0
            points = np.insert(points, at[:-1][filled], 0x20)  # a text starts like a word after a space
            at = at + np.concatenate([[0], np.cumsum(filled)])
            points[points == 0x20] = SPACE
            compact = self.compact[points]
            cut = np.ones(len(points) + 1, bool)
            if len(points):
                cut[1:-1] = ~self.together[compact[:-1], compact[1:]]
            cut[at] = True
            edges = np.flatnonzero(cut)
            starts, ends = edges[:-1], edges[1:]
            ids, counts = cache.encode(span_hashes(points, starts, ends),
                                       lambda k: self.encode_parts(points, starts[k], ends[k]))
            total = np.concatenate([[0], np.cumsum(counts)])
            yield ids, total[np.searchsorted(starts, at)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Texts of rows of piece ids; bytes that aren't UTF-8 become replacement characters."""
        if not hasattr(self, "surface_bytes"):
            self.surface_bytes = np.frombuffer(b"".join(self.surface), np.uint8)
            self.surface_sizes = np.array([len(s) for s in self.surface], np.int64)
            self.surface_starts = np.cumsum(self.surface_sizes) - self.surface_sizes
        sizes = self.surface_sizes[ids]
        data = self.surface_bytes[ranges(self.surface_starts[ids], sizes)]
        at = np.concatenate([[0], np.cumsum(sizes)])[offsets]
        lead = np.zeros(len(at) - 1, np.int64)
        filled = np.diff(at) > 0
        lead[filled] = data[at[:-1][filled]] == 0x20
        keep = np.ones(len(data), bool)
        keep[at[:-1][lead > 0]] = False
        data, at = data[keep], at - np.concatenate([[0], np.cumsum(lead)])
        try:
            data.tobytes().decode()
        except UnicodeDecodeError:
            return pa.array([data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(at[:-1], at[1:])], pa.string())
        return pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int32).tobytes()), pa.py_buffer(data.tobytes()))


_models: dict[int, tuple[PieceModel, TokenCache]] = {}


def _model(model_bytes: bytes) -> tuple[PieceModel, TokenCache]:
    """The model's tables, built once per Python worker."""
    key = hash(model_bytes)
    if key not in _models:
        _models[key] = (PieceModel(model_bytes), TokenCache())
    return _models[key]


def encode_texts(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Piece ids of every whole text: (id column, piece_ids array<int>).

    A null or empty text has no pieces. Ids equal those of the SentencePiece
    library. Repeated rows are encoded each; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(open(model_path, "rb").read())

    def run(batches):
        model, cache = _model(shared.value)
        for batch in batches:
            start = 0
            for ids, offsets in model.encode(batch.column(1), cache):
                pieces = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(pieces)), pieces], ["id", "piece_ids"])
                start += len(pieces)

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("piece_ids", T.ArrayType(T.IntegerType()))])
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def decode_texts(encoded: DataFrame, model_path: str, id_column: str = "doc_id", pieces_column: str = "piece_ids") -> DataFrame:
    """Texts of piece ids: (id column, n_pieces, piece ids, text); null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(open(model_path, "rb").read())

    def run(batches):
        model, _ = _model(shared.value)
        for batch in batches:
            total = np.concatenate([[0], np.cumsum(np.array(batch.column(1).value_lengths().fill_null(0), np.int64))])
            start = 0
            while start < batch.num_rows:
                stop = max(start + 1, int(np.searchsorted(total, total[start] + BLOCK_PIECES, "right")) - 1)
                names, pieces = batch.slice(start, stop - start).columns
                texts = model.decode(np.asarray(pieces.flatten()), total[start:stop + 1] - total[start])
                yield pa.RecordBatch.from_arrays([names, pa.array(np.diff(total[start:stop + 1])), pieces, texts],
                                                 ["id", "n_pieces", "piece_ids", "text"])
                start = stop

    rows = encoded.select(encoded[id_column].alias("id"), encoded[pieces_column].alias("piece_ids"))
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("n_pieces", T.LongType()),
                           T.StructField("piece_ids", T.ArrayType(T.IntegerType())), T.StructField("text", T.StringType())])
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)
