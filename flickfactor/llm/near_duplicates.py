"""Near-duplicate documents by word shingles, found with a MinHash LSH forest.

Documents with equal shingle sets form a class; only one representative of each
class goes through the search. Its MinHash signature is read in several orders,
each a tree of the forest. Within an order, representatives that share a
prefix are a region. Candidates are neighbours in sorted order, which share the
longest prefixes, and, for each region, its members with the member that is
most central over all trees. So the number of candidates stays proportional to
the documents even where thousands of copies meet. Members of a region that this
leaves in different groups are then compared by their whole signatures, and the
closest are checked, so a document that is linked with a single one of thousands
of copies is found too. Where more of them look alike than are checked at first,
the document is compared with all of them on full sets in the end.
Every link is confirmed on the full shingle sets: first on 32 bits of each hash,
which halves what moves, and where collisions could matter on all 64.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flickfactor.llm.graph import connected_components
from flickfactor.llm.id_filter import likely_rows
from flickfactor.llm.textblocks import lower_ascii, mix64, shingle_hashes, span_hashes, string_blocks, word_spans
from flickfactor.plans.workspace import checkpointed

HASHES, DEPTH, REGION_DEPTH, TREES = 128, 8, 5, 26
# Members and neighbours up to two places away make all pairs of so many documents.
COMPARED_MEMBERS = 3
MEMBERS_PER_PART = 2000
# Of the members of other groups, so many with the most alike signatures are checked first.
CLOSEST_MEMBERS = 4
_FACTORS = mix64(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_straight = np.arange(HASHES).reshape(-1, DEPTH)
# Orders of the signature: contiguous runs, then strided ones, so that no two trees share more than one place.
_ORDERS = np.concatenate([_straight, np.arange(HASHES).reshape(DEPTH, -1).T])[:TREES]


def shingle_sets(column: pa.Array, size: int):
    """Yield (distinct shingle hashes, row offsets) for blocks of rows; words are compared in ASCII lower case."""
    for _, _, data, offsets in string_blocks(column):
        data = lower_ascii(data)
        starts, ends, first_word = word_spans(data, offsets)
        hashes, at = shingle_hashes(span_hashes(data, starts, ends), first_word, size)
        sets = [np.sort(hashes[a:b]) for a, b in zip(at[:-1], at[1:])]
        sets = [s[np.append(True, s[1:] != s[:-1])] if len(s) else s for s in sets]
        yield np.concatenate([*sets, np.zeros(0, np.uint64)]), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def signatures(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """16 bits of each MinHash of every row, shape (rows, HASHES); rows without shingles hold zeros."""
    out = np.zeros((len(offsets) - 1, HASHES), np.uint16)
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        for k, factor in enumerate(_FACTORS):
            out[filled, k] = (mix64(np.minimum.reduceat(hashes * factor, offsets[:-1][filled])) >> np.uint64(48))
    return out


def _signed(docs: DataFrame, size: int) -> DataFrame:
    """(id, n, two hashes of the whole set, signature) for each document."""
    def run(batches):
        for batch in batches:
            start = 0
            for hashes, offsets in shingle_sets(batch.column(1), size):
                n = len(offsets) - 1
                sums = [np.diff(np.concatenate([[0], np.cumsum(x, dtype=np.uint64)]).astype(np.uint64)[offsets])
                        for x in (hashes, mix64(hashes))]
                data = signatures(hashes, offsets).astype(">u2").tobytes()
                width = 2 * HASHES
                packed = pa.BinaryArray.from_buffers(pa.binary(), n, [
                    None, pa.py_buffer((np.arange(n + 1, dtype=np.int32) * width).tobytes()), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, n), pa.array(np.diff(offsets)),
                     *[pa.array(s.view(np.int64)) for s in sums], packed], ["id", "n", "h1", "h2", "signature"])
                start += n

    schema = T.StructType([docs.schema["id"], *[T.StructField(c, T.LongType()) for c in ("n", "h1", "h2")],
                           T.StructField("signature", T.BinaryType())])
    return docs.mapInArrow(run, schema)


def _full_sets(docs: DataFrame, size: int, short: bool = False) -> DataFrame:
    """(id, shingles) with the full distinct set of each document, as 64-bit hashes or their lower 32 bits."""
    def run(batches):
        for batch in batches:
            start = 0
            for hashes, offsets in shingle_sets(batch.column(1), size):
                values = hashes.astype(np.uint32).view(np.int32) if short else hashes.view(np.int64)
                sets = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(sets)), sets], ["id", "shingles"])
                start += len(sets)

    schema = T.StructType([docs.schema["id"], T.StructField("shingles", T.ArrayType(T.IntegerType() if short else T.LongType()))])
    return docs.mapInArrow(run, schema)


def _sorted_neighbours(rows: DataFrame) -> DataFrame:
    """Pairs next to each other, or one apart, in the sorted order of a tree and within one region."""
    ordered = (rows.select("region", "key", "id", "n")
               .repartitionByRange("region", "key", "id").sortWithinPartitions("region", "key", "id"))
    kind = rows.schema["id"].dataType

    def run(batches):
        tail = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([tail, table]) if tail is not None else table
            region = np.asarray(table["region"])
            ids, n = table["id"].combine_chunks(), table["n"].combine_chunks()
            for step in (1, 2):
                first = np.arange(max(0, len(table) - step))
                # Pairs wholly in the rows carried over were given before.
                first = first[first + step >= (len(tail) if tail is not None else 0)]
                first = first[region[first] == region[first + step]]
                yield pa.RecordBatch.from_arrays([c.take(pa.array(first + s)) for s in (0, step) for c in (ids, n)],
                                                 ["a", "na", "b", "nb"])
            tail = table.slice(max(0, len(table) - 2))

    return ordered.mapInArrow(run, T.StructType([T.StructField("a", kind), T.StructField("na", T.LongType()),
                                                 T.StructField("b", kind), T.StructField("nb", T.LongType())]))


class _Found:
    """Pairs of rows of two tables, and rows that need another look, of which either side is named."""

    def __init__(self, left: pa.Table, right: pa.Table):
        self.left, self.right = left, right
        self.first, self.second, self.more, self.partners = [], [], [], [np.zeros(0, np.int64)]

    def add(self, k: int, linked: np.ndarray, unsettled: np.ndarray) -> None:
        self.first.append(np.full(len(linked), k))
        self.second.append(linked)
        if len(unsettled):
            self.more.append(k)
            self.partners.append(unsettled)

    def table(self) -> pa.Table:
        more, partners = np.array(self.more, np.int64), np.unique(np.concatenate(self.partners))
        places = lambda *parts: pa.array(np.concatenate(parts), pa.int64(), mask=np.concatenate(parts) < 0)
        none = lambda rows: np.full(len(rows), -1)
        a = self.left["id"].combine_chunks().take(places(*self.first, more, none(partners)))
        b = self.right["id"].combine_chunks().take(places(*self.second, none(more), partners))
        return pa.table({"a": a, "b": b, "region": pa.array([self.left["region"][0].as_py() if len(a) else None] * len(a), pa.int64())})


def _found_schema(rows: DataFrame) -> T.StructType:
    kind = rows.schema["id"].dataType
    return T.StructType([T.StructField("a", kind), T.StructField("b", kind), T.StructField("region", T.LongType())])


def _left_apart(forest: DataFrame, signed: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs within one region but different groups with the most alike signatures: (a, b, region), repeats possible.

    Only documents outside a region's largest group are compared with its other
    members. Both sides are dealt out, so no task holds a whole region. Where a
    document has more such partners, a row without b names it, and rows without
    a name all the partners.
    """
    placed = (forest.where(F.col("crowd") > COMPARED_MEMBERS).select("region", "id", "n").join(groups, "id", "left")
              .withColumn("component_id", F.coalesce("component_id", "id")))
    sizes = placed.groupBy("region", "component_id").agg(F.count("*").alias("size"))
    mixed = (sizes.groupBy("region").agg(F.max(F.struct("size", "component_id")).alias("main"), F.sum("size").alias("all"))
             .where(F.col("all") > F.col("main.size"))
             .select("region", F.col("main.component_id").alias("main"), F.ceil((F.col("all") - F.col("main.size")) / MEMBERS_PER_PART).alias("outer_parts"),
                     F.ceil(F.col("all") / MEMBERS_PER_PART).alias("parts")))
    placed = checkpointed(placed.join(mixed, "region"))
    wanted = placed.select("id").distinct()
    rows = placed.join(signed.select("id", "signature").join(wanted, "id"), "id")
    dealt = lambda parts: F.pmod(F.xxhash64("id"), F.col(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))
    columns = ["id", "n", "component_id", "signature"]
    outer = rows.where("component_id != main").select("region", dealt("outer_parts").alias("i"), every("parts").alias("j"), *columns)
    # The other side's columns need identities of their own.
    inner = rows.select(F.col("region").alias("region"), every("outer_parts").alias("i"), dealt("parts").alias("j"), *[F.col(c).alias(c) for c in columns])
    least = percent / 100 * HASHES - 6 * (percent / 100 * (1 - percent / 100) * HASHES) ** 0.5  # six deviations below the mean

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        signature = lambda t: np.frombuffer(b"".join(t["signature"].to_pylist()), np.uint16).reshape(len(t), HASHES)
        one, other = signature(left), signature(right)
        n, group = (np.asarray(right[name].combine_chunks().cast(pa.int64()) if name == "n" else right[name].combine_chunks().dictionary_encode().indices)
                    for name in ("n", "component_id"))
        groups_ = right["component_id"].combine_chunks().dictionary_encode().dictionary
        own = np.asarray(pc.fill_null(pc.index_in(left["component_id"].combine_chunks(), groups_), -1))
        size = np.asarray(left["n"].combine_chunks())
        found = _Found(left, right)
        for k in range(len(one)):
            fits = np.flatnonzero((group != own[k]) & (100 * np.minimum(n, size[k]) >= percent * np.maximum(n, size[k])))
            agree = (other[fits] == one[k]).sum(axis=1)
            alike = fits[agree >= least]
            closest = fits[np.argsort(-agree, kind="stable")[:min(CLOSEST_MEMBERS, len(alike))]]
            found.add(k, closest, alike if len(alike) > CLOSEST_MEMBERS else alike[:0])
        return found.table()

    keys = ["region", "i", "j"]
    return outer.groupBy(*keys).cogroup(inner.groupBy(*keys)).applyInArrow(compare, _found_schema(forest))


def _doubt(sizes, percent: int):
    """How far from the limit an excess must be, so that collisions of 32-bit hashes can't matter."""
    return (100 + percent) * (3 + sizes * sizes / 2 ** 31)


def _links_in_regions(unsettled: DataFrame, rows: DataFrame, groups: DataFrame, size: int, percent: int, short: bool) -> DataFrame:
    """Links between documents a and partners b of other groups in the same region, of which each row names one: (a, b, region).

    Compares the full sets of all of them, and returns one link for each group
    that a document reaches. With `short` sets, rows that lack a or b name
    those for which 32 bits of each hash can't tell. The work grows with the
    product of both sides, which are dealt out, so no task holds a whole region.
    """
    members = (unsettled.select("region", F.coalesce("a", "b").alias("id"), F.col("a").isNotNull().alias("asks")).distinct()
               .join(groups, "id", "left").withColumn("component_id", F.coalesce("component_id", "id")))
    mixed = (members.groupBy("region").agg(F.count("*").alias("all"), F.min("component_id").alias("low"), F.max("component_id").alias("high"))
             .where("low != high").select("region", F.ceil(F.col("all") / MEMBERS_PER_PART).alias("parts")))
    members = checkpointed(members.join(mixed, "region"))
    wanted = checkpointed(members.select("id").distinct())
    sets = checkpointed(_full_sets(likely_rows(rows, wanted).join(wanted, "id"), size, short))
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    columns = ["id", "component_id", "shingles"]
    inner = members.where("not asks").join(sets, "id").select("region", every.alias("i"), part.alias("j"), *columns)
    outer = (members.where("asks").join(sets, "id")
             .select(F.col("region").alias("region"), part.alias("i"), every.alias("j"), *[F.col(c).alias(c) for c in columns]))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = _Found(left, right)
        if len(left) and len(right):
            sets = right["shingles"].combine_chunks()
            n = np.asarray(sets.value_lengths()).astype(np.int64)
            vocabulary, codes = np.unique(np.asarray(sets.flatten()), return_inverse=True)
            begin = np.cumsum(n) - n
            coded = right["component_id"].combine_chunks().dictionary_encode()
            group, names = np.asarray(coded.indices), coded.dictionary
            own = np.asarray(pc.fill_null(pc.index_in(left["component_id"].combine_chunks(), names), -1))
            for k, shingles in enumerate(left["shingles"].combine_chunks()):
                shingles = np.asarray(shingles.values)
                place = np.minimum(np.searchsorted(vocabulary, shingles), len(vocabulary) - 1)
                said = np.zeros(len(vocabulary), np.int32)
                said[place[vocabulary[place] == shingles]] = 1
                common, sizes = np.add.reduceat(said[codes], begin), n + len(shingles)
                excess = np.where(group != own[k], (100 + percent) * common.astype(np.int64) - percent * sizes, np.iinfo(np.int64).min // 2)
                doubt = _doubt(sizes, percent) if short else np.zeros(len(n))
                linked = np.flatnonzero(excess >= doubt)
                linked = linked[np.unique(group[linked], return_index=True)[1]]
                close = np.flatnonzero((excess > -doubt) & (excess < doubt))
                found.add(k, linked, close[~np.isin(group[close], group[linked])])
        return found.table()

    keys = ["region", "i", "j"]
    return outer.groupBy(*keys).cogroup(inner.groupBy(*keys)).applyInArrow(compare, _found_schema(rows))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least `percent`.

    Returns (id column, n_shingles, component_id, kept) for every document with
    an id: component_id is the smallest id reachable over links, and kept marks
    it. A text with fewer words than a shingle counts as one shingle. Null
    texts and texts without words have no shingles and are linked with nothing.
    Rows without id are left out; other columns are not read.
    """
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).where("id is not null")
    signed = checkpointed(_signed(rows, shingle_words))
    classes = signed.where("n > 0").groupBy("n", "h1", "h2").agg(F.min("id").alias("representative"))
    members = checkpointed(signed.select("id", "n", "h1", "h2").join(classes, ["n", "h1", "h2"], "left")
                           .select("id", "n", F.coalesce("representative", "id").alias("representative")))
    chosen = members.where("n > 0 and id = representative").select("id").distinct()
    trees = F.explode(F.array(*[
        F.struct(F.lit(t).alias("tree"), F.concat(*[F.substring("signature", int(2 * c + 1), 2) for c in order]).alias("key"))
        for t, order in enumerate(_ORDERS)])).alias("at")
    forest = (signed.where("n > 0").join(chosen, "id", "left_semi").select("id", "n", trees)
              .select("id", "n", "at.key", F.xxhash64("at.tree", F.substring("at.key", 1, 2 * REGION_DEPTH)).alias("region")))
    crowded = checkpointed(forest.groupBy("region").agg(F.count("*").alias("crowd")).where("crowd > 1"))
    # Most regions hold one document; their rows are left out before the join shuffles them.
    shared = likely_rows(forest, crowded, "region")
    forest = checkpointed(shared.join(crowded, "region"))
    central = forest.groupBy("id").agg(F.sum("crowd").alias("weight"))
    hubs = (forest.join(central, "id").groupBy("region")
            .agg(F.max(F.struct("weight", "id", "n")).alias("hub")))
    to_hub = (forest.join(hubs, "region")
              .select(F.col("id").alias("a"), F.col("n").alias("na"), F.col("hub.id").alias("b"), F.col("hub.n").alias("nb")))

    def possible(pairs: DataFrame) -> DataFrame:
        """Distinct pairs whose set sizes allow the similarity."""
        return (pairs.where("a != b").where(100 * F.least("na", "nb") >= percent * F.greatest("na", "nb"))
                .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())

    near = checkpointed(possible(to_hub))
    beside = checkpointed(possible(_sorted_neighbours(forest)).join(near, ["a", "b"], "left_anti"))

    def with_sets(pairs: DataFrame, short: bool) -> DataFrame:
        """(a, b, sizes, excess): sizes of both sets together, and an excess of 0 or more if they are alike enough."""
        wanted = checkpointed(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
        texts = likely_rows(rows, wanted).join(wanted, "id")
        sets = checkpointed(_full_sets(texts, shingle_words, short))
        joined = (pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb")), "b")
                  .join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), "a"))
        sizes = (F.size("sa") + F.size("sb")).cast("long")
        return joined.select("a", "b", sizes.alias("sizes"), ((100 + percent) * F.size(F.array_intersect("sa", "sb")) - percent * sizes).alias("excess"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs that reach the similarity on their full sets."""
        doubt = _doubt(F.col("sizes"), percent)
        judged = checkpointed(with_sets(pairs, True).where(F.col("excess") > -doubt).select("a", "b", (F.col("excess") >= doubt).alias("sure")))
        sure, close = judged.where("sure").select("a", "b"), judged.where("not sure").select("a", "b")
        return sure if close.isEmpty() else sure.union(with_sets(close, False).where("excess >= 0").select("a", "b"))

    links = checkpointed(confirmed(near))
    # Neighbours that are in one group already need no check.
    groups = connected_components(links)
    label = lambda side: groups.select(F.col("id").alias(side), F.col("component_id").alias(f"c{side}"))
    apart = (beside.join(label("a"), "a", "left").join(label("b"), "b", "left")
             .where(F.coalesce("ca", "a") != F.coalesce("cb", "b")).select("a", "b"))
    apart = checkpointed(apart)
    links = checkpointed(links.union(confirmed(apart)))
    groups = connected_components(links)
    rest = checkpointed(_left_apart(forest, signed, groups, percent).distinct())
    alike = rest.where("a is not null and b is not null").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    if not alike.isEmpty():
        links = checkpointed(links.union(confirmed(alike)))
        groups = connected_components(links)
    for short in (True, False):
        unsettled = rest.where("a is null or b is null")
        if unsettled.isEmpty():
            break
        rest = checkpointed(_links_in_regions(unsettled, rows, groups, shingle_words, percent, short))
        links = checkpointed(links.union(rest.where("a is not null and b is not null").select("a", "b")))
        groups = connected_components(links)
    return (members.join(groups.withColumnRenamed("id", "representative"), "representative", "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "representative").alias("component_id"))
            .withColumn("kept", F.col(id_column) == F.col("component_id")))
