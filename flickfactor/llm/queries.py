"""Corpus jobs over the tables of one data folder, each `(spark, data_dir) -> DataFrame`."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flickfactor.llm.article_text import extract_articles
from flickfactor.llm.line_frequency import rate_documents
from flickfactor.llm.near_duplicates import near_duplicates
from flickfactor.llm.packing import pack_pieces, tokenized_pieces
from flickfactor.llm.quality_ranking import THRESHOLD, score_quality, train_quality_model
from flickfactor.llm.ranked_search import search
from flickfactor.llm.repeated_passages import repeated_passages
from flickfactor.llm.secrets import RULES, find_secrets
from flickfactor.llm.sentence_pieces import decode_texts, encode_texts

SEQUENCE_TOKENS = 2048
HELD_OUT_PARTS = 5


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in `folder`, which defaults to the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(id_column: str = "doc_id"):
    """A fifth of the ids, whose labels training never sees."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % HELD_OUT_PARTS == 0


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, with the text that they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    return decode_texts(encode_texts(table(spark, data_dir, "documents"), model), model)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences, with a checksum of its ids."""
    pieces = tokenized_pieces(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), SEQUENCE_TOKENS)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document holds too."""
    return repeated_passages(table(spark, data_dir, "documents"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_articles(table(spark, data_dir, "pages").select("page_id", "url", "html"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each hundredth document as a query, by BM25."""
    docs = table(spark, data_dir, "documents")
    return search(docs, docs.where("doc_id % 100 = 0"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of secrets in every document, with a digest of the base kinds' places."""
    found = find_secrets(table(spark, data_dir, "documents"))
    base = [rule.kind for rule in RULES[:3]]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[number(kind) for kind in base],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of word pairs agree to 80 percent or more."""
    return near_duplicates(table(spark, data_dir, "documents"), shingle_words=2, percent=80)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from labelled documents outside the held-out part."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_quality_model(docs, table(spark, data_dir, "labels").where(~held_out()))
    return (score_quality(docs, model)
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document, and whether it passes the quality rules within and across documents."""
    return rate_documents(table(spark, data_dir, "documents"))
