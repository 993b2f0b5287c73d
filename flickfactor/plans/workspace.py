"""Where jobs write their tables: the cluster's shared checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir; jobs never fall back to a local temp folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared root."""
    return os.path.join(shared_root(spark), "flickfactor", job, uuid.uuid4().hex)


def checkpointed(df: DataFrame) -> DataFrame:
    """Write `df` once as a Parquet table under the shared checkpoint folder and read it back.

    Used for intermediates that a job reads several times (actions that size
    later steps, then the plan itself). The read-back has no lineage to
    recompute, holds no executor memory, and survives the loss of executors;
    unlike `DataFrame.checkpoint` it computes its input only once.
    """
    spark = df.sparkSession
    path = run_folder(spark, "intermediate")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
