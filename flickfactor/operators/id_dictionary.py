"""Codes for ids that last: a dictionary that only grows, in committed versions.

Ids come in batches by month. New ids get the next free codes, in order of
month and id, and are written to the batch's own partition; a batch counts once
its commit record is there. The dictionary as it stood after a batch is the
partitions committed up to it, so codes that a saved model uses never change.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flickfactor.operators.batches import BatchLog, write_batch_partitions
from flickfactor.operators.encoding import ordered_codes
from flickfactor.plans.workspace import checkpointed

COLUMNS = T.StructType([T.StructField("kind", T.StringType()), T.StructField("id", T.LongType()), T.StructField("code", T.LongType()),
                        T.StructField("batch_month", T.StringType()), T.StructField("batch", T.StringType())])


def read_dictionary(spark: SparkSession, table_dir: str, until: str | None = None) -> DataFrame:
    """(kind, id, code, batch_month) of all committed batches, or of those up to one batch."""
    batches = BatchLog(spark, table_dir).applied()
    if until is not None:
        batches = batches[:batches.index(until) + 1]
    if not batches:
        return spark.createDataFrame([], COLUMNS).drop("batch")
    # A batch without new ids has no partition.
    return spark.read.schema(COLUMNS).parquet(os.path.join(table_dir, "data")).where(F.col("batch").isin(batches)).drop("batch")


def extend_dictionary(spark: SparkSession, ids: DataFrame, table_dir: str, stop_after: int | None = None, months_per_job: int = 60) -> DataFrame:
    """Give every new id a code and return the dictionary.

    `ids` has (kind, id, month), repeats allowed. Months are applied in order and
    committed after each job; committed ones are skipped, so a call after a stop
    goes on where the last one ended. Ids that arrive late for a committed month
    form a batch of their own, named after that month. `stop_after` applies at most
    that many batches.
    """
    log = BatchLog(spark, table_dir)
    done = log.applied()
    known = read_dictionary(spark, table_dir)
    new = checkpointed(ids.groupBy("kind", "id").agg(F.min("month").alias("month")).join(known, ["kind", "id"], "left_anti"))
    months = sorted(row["month"] for row in ids.select("month").distinct().collect())
    late = {row["month"] for row in new.select("month").distinct().collect()} & set(done)
    batches = [(month, f"{month}+{len(done)}") for month in sorted(late)] + [(month, month) for month in months if month not in done]
    batches = batches[:stop_after]
    kinds = [row["kind"] for row in ids.select("kind").distinct().collect()]
    used = {row["kind"]: row["n"] for row in known.groupBy("kind").agg(F.count("*").alias("n")).collect()}
    for start in range(0, len(batches), months_per_job):
        chunk = batches[start:start + months_per_job]
        # The later a batch, the smaller its number: ordered_codes counts down.
        place = spark.createDataFrame([(month, label, -k) for k, (month, label) in enumerate(chunk)], "month string, batch string, place long")
        rows = checkpointed(new.join(F.broadcast(place), "month"))
        for kind in sorted(kinds):
            part = rows.where(F.col("kind") == kind)
            codes = ordered_codes(part, "id", "place", "position").select("id", (F.col("position") - 1 + used.get(kind, 0)).alias("code"))
            coded = part.join(codes, "id").select("kind", "id", "code", F.col("month").alias("batch_month"), "batch")
            merged = coded if kind == min(kinds) else merged.union(coded)
        written = checkpointed(merged)
        write_batch_partitions(written, table_dir, "batch")
        log.record_many(len(done) + start, [label for _, label in chunk])
        for row in written.groupBy("kind").agg(F.count("*").alias("n")).collect():
            used[row["kind"]] = used.get(row["kind"], 0) + row["n"]
    return read_dictionary(spark, table_dir)
