"""Passages that documents share, found by chaining common word k-mers.

Winnowed k-mers of the texts are joined on their hash. An occurrence is linked
with at most two earlier documents that hold the same k-mer, never with all of
them. The links of a document with one source are chained in order, with a cost
for gaps, by a Fenwick tree over source positions. Each chain is then aligned
word by word, which finds where the passage really begins and ends and how
many words differ.

A passage made of parts that are common on their own may have all its k-mers
linked elsewhere. So wherever common k-mers are dense and no passage was found,
whole spans of the least length are joined with the first document that holds
the same span.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flickfactor.llm.id_filter import likely_rows
from flickfactor.llm.textblocks import lower_ascii, shingle_hashes, span_hashes, string_blocks, word_spans
from flickfactor.llm.winnowing import window_minima
from flickfactor.plans.workspace import checkpointed

SEED_WORDS, WINDOW = 8, 14
GAP_COST = 0.5
# Text to align around a k-mer: so many bytes, or more where so many words take more.
CONTEXT_BYTES, CONTEXT_WORDS = 600, 40
# Small edits to try after a difference: words to skip in the document and in the source.
_EDITS = [(1, 1), (1, 0), (0, 1), (2, 2), (2, 1), (1, 2), (2, 0), (0, 2), (3, 3), (3, 0), (0, 3), (4, 4), (5, 5)]
_AGREE = 4


def _reach(starts: np.ndarray, ends: np.ndarray, at: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Bytes to align on both sides of the starts of words `at`, whose texts have the words from `first` to before `stop`."""
    before = starts[at] - starts[np.maximum(at - CONTEXT_WORDS, first)]
    after = ends[np.minimum(at + CONTEXT_WORDS, stop - 1)] - starts[at]
    return np.maximum(np.maximum(before, after), CONTEXT_BYTES)


def _seeds(docs: DataFrame, min_words: int) -> DataFrame:
    """(hash, id, word, byte, reach): the chosen k-mers of each text that is long enough to hold a passage."""
    def run(batches):
        for batch in batches:
            for row, _, data, offsets in string_blocks(batch.column(1)):
                data = lower_ascii(data)
                starts, ends, first = word_spans(data, offsets)
                grams, at = shingle_hashes(span_hashes(data, starts, ends), first, SEED_WORDS)
                chosen = window_minima((grams >> np.uint64(32)).astype(np.uint32), at, WINDOW)
                owner = np.searchsorted(at, chosen, "right") - 1
                long_enough = np.diff(first)[owner] >= min_words
                chosen, owner = chosen[long_enough], owner[long_enough]
                # Of a run of equal k-mers, as in a word said over and over, the first and last are enough.
                equal = (np.diff(grams[chosen]) == 0) & (np.diff(owner) == 0)
                ends_run = ~(np.append(False, equal) & np.append(equal, False)) if len(chosen) else np.zeros(0, bool)
                chosen, owner = chosen[ends_run], owner[ends_run]
                word = chosen - at[owner]
                place = first[owner] + word
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams[chosen].view(np.int64)), batch.column(0).take(pa.array(row + owner)),
                     pa.array(word, pa.int32()), pa.array(starts[place] - offsets[owner], pa.int32()),
                     pa.array(_reach(starts, ends, place, first[owner], first[owner + 1]), pa.int32())],
                    ["hash", "id", "word", "byte", "reach"])

    schema = T.StructType([T.StructField("hash", T.LongType()), docs.schema["id"],
                           *[T.StructField(c, T.IntegerType()) for c in ("word", "byte", "reach")]])
    return docs.mapInArrow(run, schema)


def _dense_areas(linked: DataFrame, min_words: int) -> DataFrame:
    """(id, areas array<struct<low, high>>): words between which whole spans of common k-mers can start.

    Two equal spans choose the same k-mers in every window inside them, so a
    repeated span has common k-mers with no gap above a window.
    """
    by_place = Window.partitionBy("id").orderBy("word")
    new = F.coalesce((F.col("word") - F.lag("word").over(by_place) > WINDOW).cast("int"), F.lit(1))
    runs = (linked.select("id", "word").withColumn("new", new).withColumn("run", F.sum("new").over(by_place))
            .groupBy("id", "run").agg(F.min("word").alias("first"), F.max("word").alias("last"))
            .where(F.col("last") - F.col("first") >= min_words - 2 * (WINDOW - 1) - SEED_WORDS))
    return runs.groupBy("id").agg(F.collect_list(F.struct(
        (F.col("first") - WINDOW + 1).alias("low"), (F.col("last") + SEED_WORDS + WINDOW - 1 - min_words).alias("high"))).alias("areas"))


def _spans(texts: DataFrame, min_words: int) -> DataFrame:
    """(hash, id, word, byte, last_byte, reach): every span of `min_words` words that starts in an area of its text.

    Spans inside one of the text's `passages` (array<struct<start, end>> or null) are left out.
    `last_byte` is where the span's last k-mer starts.
    """
    names = ("word", "byte", "last_byte", "reach")

    def run(batches):
        for batch in batches:
            areas, passages = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            for row, _, data, offsets in string_blocks(batch.column(1)):
                data = lower_ascii(data)
                starts, ends, first = word_spans(data, offsets)
                hashes = span_hashes(data, starts, ends)
                for k in range(len(offsets) - 1):
                    n = first[k + 1] - first[k] - min_words + 1
                    if n <= 0:
                        continue
                    word = np.unique(np.concatenate([np.arange(max(a["low"], 0), min(a["high"] + 1, n)) for a in areas[row + k]]))
                    begin, end = starts[first[k] + word] - offsets[k], ends[first[k] + word + min_words - 1] - offsets[k]
                    for found in passages[row + k] or ():
                        outside = (begin < found["start"]) | (end > found["end"])
                        word, begin, end = word[outside], begin[outside], end[outside]
                    own = hashes[first[k]:first[k + 1]]
                    spans = span_hashes(own, word, word + min_words)
                    at = first[k] + word
                    places = (word, begin, starts[at + min_words - SEED_WORDS] - offsets[k],
                              np.maximum(*[_reach(starts, ends, p, first[k], first[k + 1]) for p in (at, at + min_words - SEED_WORDS)]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(spans.view(np.int64)), batch.column(0).take(pa.array(np.full(len(word), row + k))),
                         *[pa.array(v, pa.int32()) for v in places]], ["hash", "id", *names])

    schema = T.StructType([T.StructField("hash", T.LongType()), texts.schema["id"], *[T.StructField(c, T.IntegerType()) for c in names]])
    return texts.select("id", "text", "areas", "passages").mapInArrow(run, schema)


def _span_chains(rows: DataFrame, linked: DataFrame, found: DataFrame, min_words: int) -> DataFrame:
    """Chains of the spans that no found passage covers with the first document that holds the same span."""
    passages = found.groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("passages"))
    # A document that is the first to hold one of the k-mers of a span is the first to hold the span.
    later = checkpointed(_dense_areas(linked.where("first.id < id"), min_words).join(passages, "id", "left"))
    open_spans = checkpointed(_spans(likely_rows(rows, later).join(later, "id"), min_words))
    areas = checkpointed(_dense_areas(linked, min_words).withColumn("passages", F.lit(None).cast(later.schema["passages"].dataType)))
    place = F.struct("id", "word", "byte", "last_byte", "reach").alias("place")
    holders = likely_rows(_spans(likely_rows(rows, areas).join(areas, "id"), min_words).select(F.col("hash").alias("id"), place),
                          open_spans.select(F.col("hash").alias("id")))
    first = holders.groupBy(F.col("id").alias("hash")).agg(F.min("place").alias("first"))
    rest = open_spans.join(first, "hash").where("first.id < id")
    places = lambda at: F.collect_set(F.struct(F.col(at).alias("own"), F.col(f"first.{at}").alias("other")))
    chains = (rest.groupBy("id", F.col("first.id").alias("source"), (F.col("word") - F.col("first.word")).alias("diagonal"))
              .agg(F.array_sort(F.array_union(places("byte"), places("last_byte"))).alias("at"),
                   F.max("reach").alias("reach"), F.max("first.reach").alias("source_reach")))
    return chains.select("id", "source", F.col("at.own").alias("bytes"), F.col("at.other").alias("source_bytes"), "reach", "source_reach")


def chain_matches(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Collinear chains of k-mer matches at words x of a document and y of its source.

    Matches on one diagonal that overlap or touch form a segment first. The
    best chain that ends in a segment adds its words to the best earlier chain
    left of it in both texts, less the gap; with a gap cost that is linear in
    both distances, that is a prefix maximum over source positions, kept in a
    Fenwick tree. Returns the indexes of the matches of each chain, best first.
    """
    order = np.lexsort((x, x - y))
    x, y = x[order], y[order]
    new = np.append(True, (np.diff(x - y) != 0) | (np.diff(x) > SEED_WORDS + WINDOW))
    begins = np.flatnonzero(new)
    ends = np.append(begins[1:], len(x))
    x0, y0, x1, y1 = x[begins], y[begins], x[ends - 1] + SEED_WORDS, y[ends - 1] + SEED_WORDS
    if len(begins) == 1:
        return [order]
    places = np.unique(y1)
    tree = [(-np.inf, -1)] * (len(places) + 1)
    score, previous = np.zeros(len(begins)), np.full(len(begins), -1)
    waiting = np.argsort(x1, kind="stable")
    entered = 0
    for k in np.lexsort((y0, x0)):
        while entered < len(waiting) and x1[waiting[entered]] <= x0[k] + SEED_WORDS - 1:
            done = waiting[entered]
            if x0[done] >= x0[k]:
                break
            value = (score[done] + GAP_COST * (x1[done] + y1[done]), int(done))
            at = int(np.searchsorted(places, y1[done])) + 1
            while at < len(tree):
                tree[at] = max(tree[at], value)
                at += at & -at
            entered += 1
        at, best = int(np.searchsorted(places, y0[k] + SEED_WORDS - 1, "right")), (-np.inf, -1)
        while at > 0:
            best = max(best, tree[at])
            at -= at & -at
        gain = best[0] - GAP_COST * (x0[k] + y0[k])
        score[k] = x1[k] - x0[k] + max(gain, 0)
        previous[k] = best[1] if gain > 0 and y0[best[1]] < y0[k] else -1
    chains, used = [], np.zeros(len(begins), bool)
    for k in np.argsort(-score, kind="stable"):
        chain = []
        while k >= 0 and not used[k]:
            used[k] = True
            chain.append(order[begins[k]:ends[k]])
            k = previous[k]
        if chain:
            chains.append(np.concatenate(chain[::-1]))
    return chains


def _chains(links: DataFrame, min_words: int) -> DataFrame:
    """Chains of each document with each source that could span a whole passage."""
    grouped = links.groupBy("id").agg(F.collect_list(F.struct("source", "word", "byte", "reach", "source_word", "source_byte", "source_reach")).alias("links"))
    kind = links.schema["id"].dataType
    whole = T.ArrayType(T.IntegerType())
    schema = T.StructType([T.StructField("id", kind), T.StructField("source", kind), T.StructField("bytes", whole),
                           T.StructField("source_bytes", whole), T.StructField("reach", T.IntegerType()), T.StructField("source_reach", T.IntegerType())])

    def run(batches):
        for batch in batches:
            sizes = np.asarray(batch.column(1).value_lengths())
            flat = batch.column(1).flatten()
            source = flat.field("source")
            codes = np.asarray(source.dictionary_encode().indices)
            x, byte, y, source_byte = (np.asarray(flat.field(c)).astype(np.int64) for c in ("word", "byte", "source_word", "source_byte"))
            reaches = [np.asarray(flat.field(c)) for c in ("reach", "source_reach")]
            row = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((y, x, codes, row))
            groups = np.flatnonzero(np.append(True, (np.diff(codes[order]) != 0) | (np.diff(row[order]) != 0)))
            found = []
            for a, b in zip(groups, np.append(groups[1:], len(order))):
                at = order[a:b]
                # A passage has matches within a window of both of its ends.
                least = min_words - 2 * (WINDOW - 1) - SEED_WORDS
                if x[at[-1]] - x[at[0]] < least:
                    continue
                # Several places of a repetitive text may match one place of the source; only alignment tells how far.
                places, first = np.unique(y[at], return_index=True)
                repetitive = len(places) < len(at)
                once = at[np.sort(first)]
                chains = [once[chain] for chain in chain_matches(x[once], y[once])]
                found += [c for c in chains if repetitive or x[c[-1]] - x[c[0]] >= least]
                # What the document says again has its matches outside the long chains.
                if repetitive:
                    long = [c for c in chains if x[c[-1]] - x[c[0]] >= least]
                    again = at[~np.isin(at, np.concatenate([*long, np.zeros(0, np.int64)]))]
                    chains = [again[chain] for chain in chain_matches(x[again], y[again])] if len(again) else []
                    found += [c for c in chains if x[c[-1]] - x[c[0]] >= least]
            heads = pa.array([c[0] for c in found], pa.int64())
            offsets = pa.array(np.concatenate([[0], np.cumsum([len(c) for c in found])]), pa.int32())
            flat_found = np.concatenate([*found, np.zeros(0, np.int64)]).astype(np.int64)
            lists = [pa.ListArray.from_arrays(offsets, pa.array(v[flat_found], pa.int32())) for v in (byte, source_byte)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row[np.asarray(heads)])), source.take(heads), *lists,
                                              *[pa.array([max(r[c[0]], r[c[-1]]) for c in found], pa.int32()) for r in reaches]],
                                             schema.names)

    return grouped.mapInArrow(run, schema)


def _same_run(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two sequences share from their start."""
    n, at, step = min(len(a), len(b)), 0, 32
    while at < n:
        different = np.flatnonzero(a[at:min(n, at + step)] != b[at:min(n, at + step)])
        if len(different):
            return at + int(different[0])
        at, step = at + step, 4 * step
    return n


def _extend(a: np.ndarray, b: np.ndarray, anchors: list[tuple[int, int]]) -> tuple[int, int, int]:
    """Align from the start of both; returns the words covered in each, and how many words differ.

    `anchors` are later places known to match, to go on from where small edits don't explain a difference.
    """
    i = j = edits = 0
    while True:
        run = _same_run(a[i:], b[j:])
        i, j = i + run, j + run
        for di, dj in _EDITS:
            u, v = a[i + di:i + di + _AGREE], b[j + dj:j + dj + _AGREE]
            if len(u) == len(v) == _AGREE and (u == v).all():
                break
        else:
            ahead = next(((p, q) for p, q in anchors if p > i and q > j), None)
            if ahead is None:
                return i, j, edits
            di, dj = ahead[0] - i, ahead[1] - j
        i, j, edits = i + di, j + dj, edits + max(di, dj)


def _aligned(pairs: DataFrame, min_words: int, similarity: float) -> DataFrame:
    """Align each chain within the two slices of text around it."""
    kind = pairs.schema["id"].dataType
    schema = T.StructType([T.StructField("id", kind), T.StructField("source", kind),
                           *[T.StructField(c, T.LongType()) for c in ("start", "end", "source_start", "source_end", "n_words")],
                           T.StructField("identity", T.DoubleType())])

    def words(column: pa.Array):
        """Hashes, byte starts and byte ends of the words of each slice."""
        for _, _, data, offsets in string_blocks(column.cast(pa.large_binary()).view(pa.large_string())):
            starts, ends, first = word_spans(data, offsets)
            hashes = span_hashes(lower_ascii(data), starts, ends)
            for k in range(len(offsets) - 1):
                part = slice(first[k], first[k + 1])
                yield hashes[part], starts[part] - offsets[k], ends[part] - offsets[k]

    def run(batches):
        for batch in batches:
            rows, out = [], []
            low, source_low = np.asarray(batch.column(2)), np.asarray(batch.column(3))
            lists = zip(batch.column(4).to_pylist(), batch.column(5).to_pylist())
            for k, ((a, a0, a1), (b, b0, b1), (at, source_at)) in enumerate(zip(words(batch.column(6)), words(batch.column(7)), lists)):
                i = np.searchsorted(a0, np.array(at) - low[k])
                j = np.searchsorted(b0, np.array(source_at) - source_low[k])
                # Start afresh behind what is aligned, should a chain hold more than one passage.
                while len(i):
                    p, q = int(i[0]), int(j[0])
                    ahead, source_ahead, edits = _extend(a[p:], b[q:], [(int(u) - p, int(v) - q) for u, v in zip(i[1:], j[1:])])
                    back, source_back, before = _extend(a[:p][::-1], b[:q][::-1], [])
                    n = ahead + back
                    same = 1 - (edits + before) / max(n, source_ahead + source_back, 1)
                    if n >= min_words and same >= similarity:
                        rows.append(k)
                        out.append((low[k] + a0[p - back], low[k] + a1[p + ahead - 1], source_low[k] + b0[q - source_back],
                                    source_low[k] + b1[q + source_ahead - 1], n, same))
                    left = i >= p + max(ahead, 1)
                    i, j = i[left], j[left]
            at = pa.array(rows, pa.int64())
            values = list(zip(*out)) or [()] * 6
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at),
                                              *[pa.array(np.array(v, np.int64)) for v in values[:5]], pa.array(np.array(values[5], float))],
                                             schema.names)

    return pairs.mapInArrow(run, schema)


def _passages(rows: DataFrame, chains: DataFrame, min_words: int, similarity: float) -> DataFrame:
    """Align each chain on the parts of both texts around it."""
    chains = checkpointed(chains)
    slices = chains.select(F.explode(F.array(*[
        F.struct(F.lit(side).alias("side"), F.col(owner).alias("owner"), F.greatest(F.lit(0), F.element_at(at, 1) - F.col(reach)).alias("low"),
                 (F.element_at(at, -1) + F.col(reach)).alias("high"))
        for side, owner, at, reach in ((0, "id", "bytes", "reach"), (1, "source", "source_bytes", "source_reach"))])).alias("s"), "*")
    owners = slices.select(F.col("s.owner").alias("id")).distinct()
    cut = (slices.join(likely_rows(rows, owners).select(F.col("id").alias("owner_id"), F.col("text").cast("binary").alias("data")), F.col("s.owner") == F.col("owner_id"))
           .select("id", "source", "bytes", "source_bytes", F.struct("s.side", "s.low", F.expr("substring(data, s.low + 1, s.high - s.low)").alias("part")).alias("slice")))
    pairs = (cut.groupBy("id", "source", "bytes", "source_bytes").agg(F.array_sort(F.collect_list("slice")).alias("two"))
             .select("id", "source", *[F.col("two")[k]["low"].alias(f"low{k}") for k in (0, 1)], "bytes", "source_bytes",
                     *[F.col("two")[k]["part"].alias(f"part{k}") for k in (0, 1)]))
    return _aligned(pairs, min_words, similarity)


def repeated_passages(docs: DataFrame, min_words: int = 50, similarity: float = 0.8,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Passages of at least `min_words` words that an earlier document (smaller id) holds too.

    Returns (id column, source_<id column>, start, end, source_start, source_end,
    n_words, identity), positions as UTF-8 bytes, ends exclusive. Words are
    compared in ASCII lower case; `identity` is the share of words that agree, at
    least `similarity`. A passage may be listed with two sources. Null and short
    texts hold no passage. Ids must be unique; rows without id are left out.
    """
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).where("id is not null and text is not null")
    seeds = checkpointed(_seeds(rows, min_words))
    where = F.struct("id", "word", "byte", "reach")
    shared = seeds.groupBy("hash").agg(F.min(where).alias("first"), F.max("id").alias("last")).where("first.id != last").drop("last")
    linked = checkpointed(seeds.join(shared, "hash"))
    # A second source in another, fixed random order: one document may hold only a part of a passage.
    other = linked.groupBy("hash").agg(F.min(F.struct(F.xxhash64("id").alias("order"), "id", "word", "byte", "reach")).alias("other"))
    to = lambda found, c: found.select("id", "word", "byte", "reach", F.col(f"{c}.id").alias("source"), F.col(f"{c}.word").alias("source_word"),
                                       F.col(f"{c}.byte").alias("source_byte"), F.col(f"{c}.reach").alias("source_reach")).where("source < id")
    links = to(linked, "first").union(to(linked.join(other, "hash").where("other.id != first.id"), "other"))
    found = checkpointed(_passages(rows, _chains(links, min_words), min_words, similarity))
    rest = _passages(rows, _span_chains(rows, linked, found, min_words), min_words, similarity)
    found = found.union(rest).distinct()
    return found.select(F.col("id").alias(id_column), F.col("source").alias(f"source_{id_column}"), *found.columns[2:])


def remove_passages(docs: DataFrame, passages: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without the given byte spans of their texts; spans may overlap.

    Documents of which only white space is left go.
    """
    spans = (passages.groupBy(F.col(id_column).alias("_id"))
             .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("_spans")))
    data = docs[text_column].cast("binary")
    start = F.struct(F.lit("").cast("binary").alias("kept"), F.lit(0).cast("long").alias("at"))
    piece = lambda a, b: F.substring(data, (a + 1).cast("int"), F.greatest(b - a, F.lit(0)).cast("int"))
    step = lambda acc, s: F.struct(F.concat(acc["kept"], piece(acc["at"], s["start"])).alias("kept"),
                                   F.greatest(acc["at"], s["end"]).alias("at"))
    left = F.aggregate("_spans", start, step, lambda acc: F.concat(acc["kept"], piece(acc["at"], F.octet_length(data).cast("long"))))
    return (docs.join(spans, docs[id_column] == spans["_id"], "left")
            .withColumn(text_column, F.when(F.col("_spans").isNull(), docs[text_column]).otherwise(left.cast("string")))
            .where(F.col("_spans").isNull() | F.col(text_column).rlike(r"\S"))
            .drop("_id", "_spans"))
