"""Read input tables with their declared schema.

Parquet is the native format. CSV exports are read with the same schema,
RFC 4180 quoting (doubled quotes inside quoted fields) and, for free-text
tables, multi-line records.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flickfactor.sources.schemas import SCHEMAS

# Tables whose text fields may hold newlines; such CSV files cannot be split.
_MULTILINE = {"video_comments", "movies", "movie_tags"}


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(data_dir, f"{name}.{fmt}")


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table `name` from `data_dir` with its explicit schema."""
    schema = SCHEMAS[name]
    path = table_path(data_dir, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return (spark.read.schema(schema)
                .option("header", True)
                .option("quote", '"')
                .option("escape", '"')
                .option("multiLine", name in _MULTILINE)
                .option("mode", "PERMISSIVE")
                .csv(path))
    raise ValueError(f"unsupported format {fmt!r}")
