"""Exact top-k search with BM25 over an inverted index that each task builds for its shard.

Queries go to the shards in blocks of bounded size. A shard adds up the
contributions of its rare terms from their postings. For its most frequent terms,
which have most of the postings, it keeps the highest contribution in each block
of documents. Both together tell which blocks can't reach a query's current k-th
score; they are skipped. In all others the frequent terms are scored as a product
of matrices in single precision, and the few documents that may be among the
best are scored exactly. Term statistics are counted over the whole corpus
first, so the shards' lists merge into the exact result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flickfactor.llm.textblocks import lower_ascii, ranges, span_hashes, string_blocks, word_spans
from flickfactor.plans.workspace import checkpointed

K1, B = 1.2, 0.75
BLOCK_DOCS = 64
SHARD_BYTES = 8 << 20
COMMON_TERMS = 512
QUERIES_AT_ONCE = 256
# More than single precision can lose in a sum of as many products as there are common terms.
SLACK = 3e-4


def _terms(column: pa.Array):
    """Yield (first row, rows, words per row, row of each distinct term, term, times) for blocks of rows."""
    for row, stop, data, offsets in string_blocks(column, SHARD_BYTES):
        data = lower_ascii(data)
        starts, ends, first = word_spans(data, offsets)
        terms = span_hashes(data, starts, ends)
        owner = np.repeat(np.arange(stop - row), np.diff(first))
        order = np.lexsort((owner, terms))
        terms, owner = terms[order], owner[order]
        new = np.flatnonzero(np.append(True, (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1]))) if len(terms) else np.zeros(0, int)
        yield row, stop - row, np.diff(first), owner[new], terms[new], np.diff(np.append(new, len(terms)))


def _frequencies(docs: DataFrame) -> DataFrame:
    """(term, n): documents with each term, added up within a block before the shuffle; term null counts documents and words."""
    def run(batches):
        for batch in batches:
            for _, rows, words, _, terms, _ in _terms(batch.column(0)):
                starts = np.flatnonzero(np.append(True, terms[1:] != terms[:-1])) if len(terms) else np.zeros(0, int)
                n = np.diff(np.append(starts, len(terms)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(terms[starts].view(np.int64), 0), mask=np.append(np.zeros(len(n), bool), True)),
                     pa.array(np.append(n, rows)), pa.array(np.append(np.zeros(len(n), np.int64), words.sum()))], ["term", "n", "words"])

    return (docs.select("text").mapInArrow(run, "term long, n long, words long")
            .groupBy("term").agg(F.sum("n").alias("n"), F.sum("words").alias("words")))


class Shard:
    """Inverted index of a run of documents, limited to the terms of a query block."""

    def __init__(self, rows: int, words: np.ndarray, owner: np.ndarray, terms: np.ndarray, times: np.ndarray,
                 vocabulary: np.ndarray, mean_words: float) -> None:
        slot = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
        asked = vocabulary[slot] == terms
        slot, self.doc, times = slot[asked], owner[asked], times[asked]
        self.blocks = -(-rows // BLOCK_DOCS)
        self.worth = times * (K1 + 1) / (times + K1 * (1 - B + B * words[self.doc] / mean_words))
        self.begin = np.searchsorted(slot, np.arange(len(vocabulary) + 1))
        # The worth of the most frequent terms by document, and the highest in each block.
        n = np.diff(self.begin)
        common = np.flatnonzero(n > rows / BLOCK_DOCS)
        common = common[np.argsort(-n[common], kind="stable")[:COMMON_TERMS]]
        self.column = np.full(len(vocabulary), -1)
        self.column[common] = np.arange(len(common))
        column = self.column[slot]
        table = np.zeros((self.blocks * BLOCK_DOCS, len(common)), np.float32)
        table[self.doc[column >= 0], column[column >= 0]] = self.worth[column >= 0]
        self.table = table.reshape(self.blocks, BLOCK_DOCS, len(common))
        self.top = self.table.max(axis=1)
        # The same postings by document.
        order = np.argsort(self.doc, kind="stable")
        self.doc_slot, self.doc_worth = slot[order], self.worth[order]
        self.doc_begin = np.searchsorted(self.doc[order], np.arange(rows + 1))

    def exact(self, docs: np.ndarray, slots: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Scores of some documents for one query with ascending slots."""
        n = self.doc_begin[docs + 1] - self.doc_begin[docs]
        at = ranges(self.doc_begin[docs], n)
        place = np.minimum(np.searchsorted(slots, self.doc_slot[at]), len(slots) - 1)
        gain = np.where(slots[place] == self.doc_slot[at], weights[place], 0) * self.doc_worth[at]
        return np.bincount(np.repeat(np.arange(len(docs)), n), gain, minlength=len(docs))

    def search(self, slots: np.ndarray, weights: np.ndarray, begin: np.ndarray, least: np.ndarray, k: int):
        """Yield (query, documents, exact scores) with all documents that may be among the k best and reach the query's `least`.

        The slots and weights of query q are those from begin[q] to begin[q + 1].
        """
        query, column, n = np.repeat(np.arange(len(least)), np.diff(begin)), self.column[slots], np.diff(self.begin)[slots]
        rare, common = np.flatnonzero((column < 0) & (n > 0)), np.flatnonzero(column >= 0)
        for first in range(0, len(least), QUERIES_AT_ONCE):
            last = min(len(least), first + QUERIES_AT_ONCE)
            r, c = (x[slice(*np.searchsorted(x, begin[[first, last]]))] for x in (rare, common))
            at = ranges(self.begin[slots[r]], n[r])
            shape = (last - first, self.blocks, BLOCK_DOCS)
            score = np.bincount(np.repeat((query[r] - first) * self.blocks * BLOCK_DOCS, n[r]) + self.doc[at],
                                np.repeat(weights[r], n[r]) * self.worth[at], minlength=np.prod(shape)).reshape(shape).astype(float, copy=False)
            asked = np.zeros((last - first, self.top.shape[1]), np.float32)
            asked[query[c] - first, column[c]] = weights[c]
            floor = least[first:last, None] * (1 - SLACK)
            alive = score.max(axis=2) + asked @ self.top.T >= floor
            if alive.all():
                score += (asked @ self.table.reshape(self.blocks * BLOCK_DOCS, asked.shape[1]).T).reshape(shape)
            else:
                for block in np.flatnonzero(alive.any(axis=0)):
                    here = np.flatnonzero(alive[:, block])
                    score[here, block] += asked[here] @ self.table[block].T
            score = score.reshape(last - first, -1)
            reached = (score > 0) & (score >= floor)
            for q in np.flatnonzero(reached.any(axis=1)):
                docs = np.flatnonzero(reached[q])
                if len(docs) > k:
                    about = score[q, docs]
                    docs = docs[about >= np.partition(about, len(about) - k)[-k] * (1 - SLACK)]
                part = slice(begin[first + q], begin[first + q + 1])
                yield first + q, docs, self.exact(docs, slots[part], weights[part])


def search(docs: DataFrame, queries: DataFrame, k: int = 10, block_queries: int = 4096,
           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The k best documents of each query: (query_id, rank, id column, score).

    Query and document texts are whole texts, words compared in ASCII lower
    case; a word counts as often as the query says it. Scores have 6 decimals,
    ties go to the smaller id. Documents without a common word don't match, so
    null and empty texts neither find nor are found. Ids must not be null; rows
    without id are left out. `block_queries` bounds what is sent to the tasks at once.
    """
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).where("id is not null")
    asked = checkpointed(queries.select(queries[id_column].alias("id"), queries[text_column].alias("text")).where("id is not null")
                         .withColumn("block", F.row_number().over(Window.partitionBy(F.pmod(F.xxhash64("id"), F.lit(64))).orderBy("id")))
                         .withColumn("block", F.floor(F.col("block") * 64 / block_queries)))
    frequencies = checkpointed(_frequencies(rows))
    total = frequencies.where("term is null").first()
    corpus, mean_words = (total["n"], max(total["words"], 1) / max(total["n"], 1)) if total else (0, 1.0)
    kind = rows.schema["id"].dataType

    def query_terms(batches):
        for batch in batches:
            for row, _, _, owner, terms, times in _terms(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row + owner)), pa.array(terms.view(np.int64)), pa.array(times)],
                                                 ["query_id", "term", "times"])

    found = []
    for block in [r["block"] for r in asked.select("block").distinct().orderBy("block").collect()]:
        terms = (asked.where(F.col("block") == block).select("id", "text")
                 .mapInArrow(query_terms, T.StructType([T.StructField("query_id", kind), T.StructField("term", T.LongType()), T.StructField("times", T.LongType())]))
                 .join(frequencies.select("term", "n"), "term").toArrow().combine_chunks())
        if not len(terms):
            continue
        key = np.asarray(terms["term"]).view(np.uint64)
        vocabulary, slot = np.unique(key, return_inverse=True)
        n = np.asarray(terms["n"])
        weight = np.asarray(terms["times"]) * np.log1p((corpus - n + 0.5) / (n + 0.5))
        ids = terms["query_id"].combine_chunks().dictionary_encode()
        query = np.asarray(ids.indices)
        order = np.lexsort((slot, query))
        begin = np.searchsorted(query[order], np.arange(len(ids.dictionary) + 1))
        shared = docs.sparkSession.sparkContext.broadcast((vocabulary, slot[order], weight[order], begin, ids.dictionary))

        def run(batches, shared=shared):
            vocabulary, slots, weights, begin, names = shared.value
            best: list[list] = [[] for _ in names]
            least = np.zeros(len(names))
            for batch in batches:
                for row, size, words, owner, terms, times in _terms(batch.column(1)):
                    shard = Shard(size, words, owner, terms, times, vocabulary, mean_words)
                    here = batch.column(0).slice(row, size)
                    for q, doc, score in shard.search(slots, weights, begin, least, k):
                        score = np.round(score, 6)
                        if len(doc) > k:
                            keep = score >= np.partition(score, len(score) - k)[-k]
                            doc, score = doc[keep], score[keep]
                        best[q] += zip((-score).tolist(), here.take(pa.array(doc)).to_pylist())
                        best[q] = sorted(best[q])[:k]
                        if len(best[q]) == k:
                            least[q] = -best[q][-1][0] - 1e-6  # rounding may lift a score
            flat = [(q, name, -score) for q, hits in enumerate(best) for score, name in hits]
            if flat:
                q, name, score = zip(*flat)
                yield pa.RecordBatch.from_arrays([names.take(pa.array(q)), pa.array(name, names.type), pa.array(score)], ["query_id", "id", "score"])

        schema = T.StructType([T.StructField("query_id", kind), T.StructField("id", kind), T.StructField("score", T.DoubleType())])
        found.append(checkpointed(rows.mapInArrow(run, schema)))
    empty = rows.select(F.col("id").alias("query_id"), "id", F.lit(0.0).alias("score")).limit(0)
    for part in found:
        empty = empty.union(part)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (empty.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))
