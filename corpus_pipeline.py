"""From raw documents to packed training sequences, in stages that each read the table the last one wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flickfactor.llm.near_duplicates import near_duplicates
from flickfactor.llm.packing import pack_pieces, tokenized_pieces
from flickfactor.llm.quality_ranking import THRESHOLD, score_quality, train_quality_model
from flickfactor.llm.queries import SEQUENCE_TOKENS, held_out, table, tokenizer_file
from flickfactor.llm.repeated_passages import remove_passages, repeated_passages
from flickfactor.llm.secrets import find_secrets, redact_secrets
from flickfactor.plans.workspace import checkpointed


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    model = train_quality_model(docs, table(spark, data_dir, "labels").where(~held_out()))
    # The other columns go along as one, so that a column `score` of the documents stays. Texts are sent once.
    rows = docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("doc"))
    return (score_quality(rows, model).where(F.col("score") >= THRESHOLD)
            .select(*[F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns]))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without those that are near-duplicates of one with a smaller id in their group."""
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; documents of which nothing is left go."""
    return remove_passages(docs, repeated_passages(docs)).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a mask in place of every secret."""
    return redact_secrets(docs, find_secrets(docs)).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents with their places in training sequences; control tokens in texts stay text."""
    pieces = tokenized_pieces(docs, tokenizer_file("byte_bpe_50k.json"), SEQUENCE_TOKENS, control_as_text=True)
    return pack_pieces(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", drop_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = checkpointed(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
