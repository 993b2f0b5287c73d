"""Pack tokenised documents into training sequences of a fixed length.

Piece lengths are whole numbers up to the capacity, so a histogram of at most
`capacity` counts describes the whole bin-packing instance, however many
documents there are. The driver plans on that histogram: it first fixes sets
that provably dominate every alternative (Martello and Toth's reduction), then
places what is left by best fit, longest first. Spark ranks the pieces of each
length and gives every piece its place in the plan.
"""

from __future__ import annotations

import bisect
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flickfactor.llm.byte_tokens import ByteTokenizer
from flickfactor.plans.workspace import checkpointed


@dataclass(frozen=True)
class Run:
    """Pieces `start` to `stop` of one length, `per_sequence` to a sequence from `first_sequence` on."""

    length: int
    start: int
    stop: int
    first_sequence: int
    per_sequence: int
    offset: int


def plan_sequences(counts: dict[int, int], capacity: int) -> tuple[list[Run], int]:
    """Place all pieces, given as counts by length; returns the runs and the number of sequences."""
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError("piece lengths must lie between 1 and the capacity")
    left = {length: n for length, n in counts.items() if n}
    used = dict.fromkeys(left, 0)
    runs: list[Run] = []
    sequences = 0

    def take(length: int, n: int, first: int, per_sequence: int, offset: int) -> None:
        runs.append(Run(length, used[length], used[length] + n, first, per_sequence, offset))
        used[length] += n
        left[length] -= n

    def largest_partner(sizes: list[int], length: int) -> int | None:
        at = bisect.bisect_right(sizes, capacity - length) - 1
        while at >= 0 and left[sizes[at]] - (sizes[at] == length) <= 0:
            at -= 1
        return sizes[at] if at >= 0 else None

    def smallest_two(sizes: list[int], length: int) -> int:
        total, found = 0, 0
        for size in sizes:
            n = min(2 - found, left[size] - (size == length))
            if n > 0:
                total, found = total + n * size, found + n
            if found == 2:
                return total
        return capacity + 1

    changed = True
    while changed:
        changed = False
        sizes = sorted(size for size, n in left.items() if n)
        for length in reversed(sizes):
            while left[length]:
                partner = largest_partner(sizes, length)
                if partner is None:  # nothing else fits beside it
                    n = left[length]
                    take(length, n, sequences, 1, 0)
                elif length + partner == capacity or smallest_two(sizes, length) > capacity - length:
                    # The pair fills the sequence, or no two pieces fit beside this one: no set is better.
                    n = left[length] // 2 if partner == length else min(left[length], left[partner])
                    if partner == length:
                        take(length, 2 * n, sequences, 2, 0)
                    else:
                        take(length, n, sequences, 1, 0)
                        take(partner, n, sequences, 1, length)
                else:
                    break
                sequences += n
                changed = True

    room: list[int] = []  # free lengths of open sequences, ascending
    open_: dict[int, list[tuple[int, int]]] = {}  # by free length: first sequence and number

    def reopen(free: int, first: int, n: int) -> None:
        if free and n:
            if free not in open_:
                bisect.insort(room, free)
                open_[free] = []
            open_[free].append((first, n))

    for length in sorted((size for size, n in left.items() if n), reverse=True):
        while left[length]:
            at = bisect.bisect_left(room, length)
            free = room[at] if at < len(room) else capacity
            each = free // length
            if at < len(room):
                first, n = open_[free].pop()
                if not open_[free]:
                    del open_[free], room[at]
            else:
                first, n = sequences, max(1, left[length] // each)
                sequences += n
            whole = min(n, left[length] // each)
            if whole:
                take(length, whole * each, first, each, capacity - free)
                reopen(free - each * length, first, whole)
                reopen(free, first + whole, n - whole)
            else:
                some = left[length]
                take(length, some, first, some, capacity - free)
                reopen(free - some * length, first, 1)
                reopen(free, first + 1, n - 1)
    return runs, sequences


_tokenizers: dict[int, ByteTokenizer] = {}


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0,
                     id_column: str = "doc_id", text_column: str = "text", control_as_text: bool = False) -> DataFrame:
    """Token ids of every whole text, ended by `end_id` and cut to fit the capacity.

    Returns (id column, piece, start, length, ids): `start` counts the
    document's ids before the piece, `ids` holds unsigned 32-bit little-endian
    ids. Only documents longer than the capacity are cut; their first piece
    takes the remainder. A null or empty text is the end id alone. Control tokens
    that a text spells out get their control ids, unless `control_as_text`.
    """
    shared = docs.sparkSession.sparkContext.broadcast(open(tokenizer_path, encoding="utf-8").read())

    def run(batches):
        key = hash((shared.value, control_as_text))
        if key not in _tokenizers:
            _tokenizers[key] = ByteTokenizer(shared.value, control_as_text)
        for batch in batches:
            for row, stop, ids, offsets in _tokenizers[key].encode(batch.column(1)):
                ended = np.insert(ids, offsets[1:], end_id).astype("<u4")
                offsets = offsets + np.arange(len(offsets))
                total = np.diff(offsets)
                pieces = -(-total // capacity)
                piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = total - (pieces - 1) * capacity
                start = np.where(piece > 0, np.repeat(first, pieces) + (piece - 1) * capacity, 0)
                length = np.where(piece > 0, capacity, np.repeat(first, pieces))
                at = np.append(np.repeat(offsets[:-1], pieces) + start, offsets[-1])
                data = pa.BinaryArray.from_buffers(pa.binary(), len(piece), [
                    None, pa.py_buffer((4 * at).astype(np.int32).tobytes()), pa.py_buffer(ended.tobytes())])
                owner = pa.array(np.repeat(np.arange(row, stop), pieces))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(owner), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), data],
                    ["id", "piece", "start", "length", "ids"])

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("piece", T.IntegerType()),
                           T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                           T.StructField("ids", T.BinaryType())])
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece a `sequence_id` and its `offset` there; all other columns stay.

    `length` must lie between 1 and the capacity. Sequences have no gaps.
    Repeated rows are separate pieces, and an empty table gives an empty one.
    Ranks within a length are counted per input partition and added up, so a
    length that many documents share is never gathered in one task. Columns
    already named sequence_id or offset are replaced.
    """
    spark = pieces.sparkSession
    rest = pieces.drop("sequence_id", "offset")
    stored = checkpointed(rest.select("length", F.struct(*[F.col(f"`{c}`") for c in rest.columns]).alias("_piece"), F.monotonically_increasing_id().alias("_row")))
    # The upper bits of the row key are the partition that wrote the row.
    stored = stored.withColumn("_part", F.shiftright("_row", 33))
    sizes = checkpointed(stored.groupBy("length", "_part").agg(F.count("*").alias("_n")))
    counts = {row["length"]: row["n"] for row in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    runs, _ = plan_sequences(counts, capacity)
    before = sizes.select("length", "_part", (F.sum("_n").over(
        Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias("_before"))
    plan = spark.createDataFrame(
        [(r.length, r.start, r.stop, r.first_sequence, r.per_sequence, r.offset) for r in runs],
        "length long, _start long, _stop long, _first long, _each long, _at long")
    within = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_row")) - 1
    ranked = (stored.withColumn("_rank", within).join(before, ["length", "_part"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")))
    nth = F.col("_rank") - F.col("_start")
    # The plan has a bounded number of runs for each of at most `capacity` lengths.
    placed = (ranked.join(F.broadcast(plan), "length")
              .where((F.col("_rank") >= F.col("_start")) & (F.col("_rank") < F.col("_stop")))
              .withColumn("sequence_id", F.col("_first") + F.floor(nth / F.col("_each")))
              .withColumn("offset", F.col("_at") + (nth % F.col("_each")) * F.col("length")))
    return placed.select("_piece.*", "sequence_id", "offset")
