"""Quality rules for documents: counts within a text, and lines that a whole site repeats.

Menus, notices and licence lines come back on document after document of one
site. Every line is normalised and hashed, and the documents of a site that hold
it are counted. Lines in more of them than the limit are common lines; a
document that mostly consists of common lines is depleted, and is rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flickfactor.llm.textblocks import number_equal, row_sums, span_hashes, string_blocks, string_spans, word_spans
from flickfactor.plans.workspace import checkpointed

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A line is common in more than this share of a site's documents, and in more than this many.
SITE_SHARE = 0.01
SITE_DOCUMENTS = 10
MIN_SHARE_LEFT = 0.5
BROADCAST_LINES = 1_000_000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LINE = T.StructType([T.StructField("line", T.LongType()), T.StructField("words", T.LongType())])
_IN_WORD = ~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
# A-Z count as a-z, and all digits as 0, so that dates and page numbers don't tell lines apart.
_NORMAL = np.arange(256, dtype=np.uint8)
_NORMAL[65:91] += 32
_NORMAL[48:58] = 48


def _repeated_window_words(words: np.ndarray, size: int = 3) -> np.ndarray:
    """Marks the words in windows of `size` that occur twice or more; equal numbers are equal words of one row."""
    at, window = np.arange(len(words)), words
    for k in range(1, size + 1):
        repeated = np.bincount(window, minlength=1)[window] > 1
        at, window = at[repeated], window[repeated].astype(np.int64)
        if k < size:
            inside = at + k < len(words)
            at, window = at[inside], window[inside]
            window = number_equal(window * (len(words) + 1) + words[at + k])[0]
    marked = np.zeros(len(words), bool)
    for k in range(size):
        marked[at + k] = True
    return marked


def _lines(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Lines with a word: byte start, byte end, number of words, hash of the normalised words."""
    begin = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1]))
    begin = begin[begin < len(data)]
    end = np.append(begin[1:], len(data))
    end = end - (data[end - 1] == 10) if len(begin) else begin
    first, after = np.searchsorted(starts, begin), np.searchsorted(starts, end)
    full = after > first
    return begin[full], end[full], (after - first)[full], span_hashes(span_hashes(_NORMAL[data], starts, ends), first[full], after[full])


def _block_counts(data: np.ndarray, offsets: np.ndarray) -> tuple[list[np.ndarray], pa.Array]:
    """The counts of each row of a block, and its different normalised lines with their words."""
    rows = len(offsets) - 1
    starts, ends, first_word = word_spans(data, offsets)
    word_row = np.repeat(np.arange(rows), np.diff(first_word))
    word = number_equal(string_spans(data, starts, ends))[0].astype(np.int64)
    repeated = _repeated_window_words(number_equal(word * rows + word_row)[0])
    begin, end, size, line = _lines(data, offsets, starts, ends)
    row = np.searchsorted(offsets, begin, "right") - 1
    raw = number_equal(string_spans(data, begin, end))[0].astype(np.int64)
    different = np.bincount(np.unique(raw * rows + row) % rows, minlength=rows)
    counts = [np.diff(first_word), row_sums(_IN_WORD[data] & ((data & 0xC0) != 0x80), offsets), row_sums(_IS_SYMBOL[data], offsets),
              np.bincount(row, minlength=rows) - different, row_sums(repeated, first_word)]

    order = np.lexsort((line, row))
    row, line, size = row[order], line[order], size[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (line[1:] != line[:-1])
    new = np.flatnonzero(new)
    size = np.add.reduceat(size, new) if len(new) else size
    lines = pa.StructArray.from_arrays([pa.array(line[new].view(np.int64)), pa.array(size)], LINE.names)
    return counts, pa.ListArray.from_arrays(pa.array(np.searchsorted(row[new], np.arange(rows + 1)).astype(np.int32)), lines)


def text_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """`docs` without its texts, but with counts of each text and its `lines`.

    n_words; word_chars: characters in words; n_symbols: characters of
    #*$%&|<>; n_dup_lines: lines with a word that equal an earlier line;
    n_repeat_words: words in three-word windows that occur twice or more in the
    text. `lines` has each different normalised line as a hash, with the number
    of words that the text says on it. A null text counts as empty. Columns of
    these names are replaced.
    """
    rest = docs.drop(*COUNTS, "lines")
    place = rest.columns.index(text_column)
    fields = [f for f in rest.schema.fields if f.name != text_column]
    schema = T.StructType([*fields, *[T.StructField(name, T.LongType()) for name in COUNTS], T.StructField("lines", T.ArrayType(LINE))])

    def run(batches):
        for batch in batches:
            for row, stop, data, offsets in string_blocks(batch.column(place)):
                counts, lines = _block_counts(data, offsets)
                others = [column for k, column in enumerate(batch.slice(row, stop - row).columns) if k != place]
                yield pa.RecordBatch.from_arrays([*others, *[pa.array(c.astype(np.int64)) for c in counts], lines], schema.names)

    return rest.mapInArrow(run, schema)


def _common_lines(documents: DataFrame, share: float, least: int) -> DataFrame:
    """Lines in more documents of a site than the limit: (site, line, n_documents)."""
    sizes = documents.groupBy("site").agg(F.count("*").alias("site_documents"))
    found = documents.select("site", F.explode("lines.line").alias("line")).groupBy("site", "line").agg(F.count("*").alias("n_documents"))
    return (found.where(F.col("n_documents") > least).join(sizes, "site")
            .where(F.col("n_documents") > share * F.col("site_documents")).select("site", "line", "n_documents"))


def _lines_on_list(documents: DataFrame, common: DataFrame) -> DataFrame:
    """The common lines of each document: (row, line, words)."""
    lines = documents.select("row", "site", F.explode("lines").alias("at")).select("row", "site", "at.line", "at.words")
    total = documents.agg(F.sum(F.size("lines"))).first()[0] or 0
    # At most BROADCAST_LINES lines are in more documents than this. No other line is in so many that its rows crowd a task.
    often = F.col("n_documents") > total / BROADCAST_LINES
    found = lines.join(F.broadcast(common.where(often)), ["site", "line"])
    rest = common.where(~often)
    if not rest.isEmpty():
        found = found.union(lines.join(rest, ["site", "line"]))
    return found.select("row", "line", "words")


def rate_documents(docs: DataFrame, share: float = SITE_SHARE, least: int = SITE_DOCUMENTS, id_column: str = "doc_id",
                   text_column: str = "text", site_column: str = "source") -> DataFrame:
    """One row per row of `docs`: its id, the counts of `text_counts`, n_common_words, base_failed and kept.

    A line is common if more than `least` documents of its site hold it, and
    more than a `share` of them. Lines are compared without ASCII case, with
    all digits alike, and whatever the white space between words. base_failed:
    under 50 words, or over half of them in repeated three-word windows. A
    document is kept if that is false and at least half of its words are on
    lines that aren't common. Null and empty texts fail. Documents without a site
    count as one site, and repeated rows as documents of their own.
    """
    rows = docs.select(docs[id_column].alias("id"), F.coalesce(docs[site_column].cast("string"), F.lit("")).alias("site"), docs[text_column].alias("text"))
    documents = checkpointed(text_counts(rows).withColumn("row", F.monotonically_increasing_id()))
    common = checkpointed(_common_lines(documents, share, least))
    common_words = _lines_on_list(documents, common).groupBy("row").agg(F.sum("words").alias("common_words"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.col("n_common_words")
    return (documents.drop("lines").join(common_words, "row", "left")
            .withColumn("n_common_words", F.coalesce("common_words", F.lit(0)))
            .select(F.col("id").alias(id_column), *COUNTS, "n_common_words", failed.alias("base_failed"),
                    (~failed & (left >= MIN_SHARE_LEFT * F.col("n_words"))).alias("kept")))


def without_common_lines(docs: DataFrame, share: float = SITE_SHARE, least: int = SITE_DOCUMENTS,
                         text_column: str = "text", site_column: str = "source") -> DataFrame:
    """`docs` with every common line taken out of its text; all rows and columns stay.

    Lines are common as in `rate_documents`; lines without a word stay. A null
    text stays null.
    """
    rows = checkpointed(docs.select(F.struct(*docs.columns).alias("doc"), F.coalesce(docs[site_column].cast("string"), F.lit("")).alias("site"))
                        .withColumn("row", F.monotonically_increasing_id()))
    documents = checkpointed(text_counts(rows.select("row", "site", F.col(f"doc.{text_column}").alias("text"))))
    common = _common_lines(documents, share, least)
    gone = _lines_on_list(documents, checkpointed(common)).groupBy("row").agg(F.collect_set("line").alias("gone"))
    marked = rows.join(gone, "row", "left").select("doc.*", "gone")
    text_place = docs.columns.index(text_column)

    def run(batches):
        for batch in batches:
            columns = batch.columns
            lists, texts = columns.pop(), []
            for row, stop, data, offsets in string_blocks(columns[text_place]):
                starts, ends, _ = word_spans(data, offsets)
                begin, end, _, line = _lines(data, offsets, starts, ends)
                bounds = np.searchsorted(begin, offsets)
                for k in range(stop - row):
                    out = lists[row + k].as_py()
                    here = slice(bounds[k], bounds[k + 1])
                    drop = np.isin(line[here].view(np.int64), out or [])
                    keep = np.ones(offsets[k + 1] - offsets[k], bool)
                    for a, b in zip(begin[here][drop] - offsets[k], end[here][drop] - offsets[k]):
                        keep[a:b + 1] = False  # with its line break
                    texts.append(data[offsets[k]:offsets[k + 1]][keep].tobytes().decode() if columns[text_place][row + k].is_valid else None)
            columns[text_place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, docs_schema.names)

    docs_schema = docs.schema
    return marked.mapInArrow(run, docs_schema)
