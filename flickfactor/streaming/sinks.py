"""Stream plumbing shared by the streaming jobs.

Sources read Parquet files of one table from a folder as they appear. Each
job keeps at most one stateful operator in the stream (a deduplication or an
aggregation); its sink is `foreachBatch`, which writes the micro-batch's
rows into a folder named by the batch id. A replayed batch (after a failure
between writing and committing) overwrites its own folder with the same rows,
so output is exactly-once with the checkpoint. The maintained result is the
reduction of the batch folders (sum, min or max by key), which Spark reads
back as one table.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from flickfactor.sources.schemas import SCHEMAS


def read_stream(spark: SparkSession, source_dir: str, table: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Files of a table as they appear: those in `source_dir` that match `glob`, or else the table's own file or folder."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    else:
        # Streams take a single file only by a pattern.
        source_dir = os.path.join(source_dir, f"{table}.parque[t]")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def batch_folder_sink(out_dir: str, transform: Callable[[DataFrame], DataFrame]):
    """foreachBatch function writing transform(batch) to out_dir/updates/batch=<id>."""
    def write(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(os.path.join(out_dir, "updates", f"batch={batch_id:012d}"))
    return write


def run_until_caught_up(stream: DataFrame, out_dir: str, sink, output_mode: str = "append") -> None:
    """Process everything available now, then stop; progress lives in out_dir/checkpoint."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
             .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_updates(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    path = os.path.join(out_dir, "updates")
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:  # nothing processed yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
