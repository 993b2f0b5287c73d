"""Read CSV exports by their header names, and keep what can't be read.

Each file is read by its own header, so files may order their columns in any
way. Records that don't fit (a value that isn't the number it should be, a
missing or an extra field) are not guessed at: they keep their raw text, line
breaks included, for a quarantine table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW = "raw_record"
FILE = "source_file"

# The comment export's column names and types, and the names used here.
COMMENT_EXPORT = {
    "index": ("row_id", T.LongType()),
    "video_id": ("video_id", T.LongType()),
    "comment_text": ("comment_text", T.StringType()),
    "create_time": ("create_time", T.LongType()),
    "comment_user_uid": ("comment_user_uid", T.StringType()),
    "desc": ("description", T.StringType()),
    "tag": ("tag", T.StringType()),
}


def file_headers(spark: SparkSession, path: str) -> DataFrame:
    """The first line of each file: (file, header), with a closing carriage return if the file has them."""
    lines = spark.read.option("lineSep", "\n").text(path).where(F.col("_metadata.file_block_start") == 0)
    return (lines.select(F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("at"))
            .groupBy("file").agg(F.min_by("value", "at").alias("header")))


def header_names(header: str) -> list[str]:
    return [name.strip().strip('"') for name in header.removeprefix("﻿").rstrip("\r").split(",")]


def read_by_header(spark: SparkSession, path: str, columns: dict[str, tuple[str, T.DataType]]) -> DataFrame:
    """All records of the CSV files under `path`, with each column found by its name in the file's own header.

    `columns` maps a header name to the column's name and type in the result;
    other columns of a file are left out. Adds `raw_record`, the text of a record
    that doesn't fit and null otherwise, and `source_file`. Empty fields are
    null, quoted or not; all other text stays as it is, outer spaces and line
    breaks included. Empty files have no records. A file whose header lacks one of
    the columns is refused with a ValueError before any record is read.
    """
    headers = file_headers(spark, path).groupBy("header").agg(F.collect_list("file").alias("files")).collect()
    for row in headers:
        missing = sorted(set(columns) - set(header_names(row["header"])))
        if missing:
            raise ValueError(f"no column {', '.join(missing)} in the header of {', '.join(sorted(row['files'])[:5])}")
    parts = [_read_files(spark, path, row["files"], row["header"], columns) for row in headers]
    fields = [T.StructField(name, kind) for name, kind in columns.values()]
    empty = spark.createDataFrame([], T.StructType([*fields, T.StructField(RAW, T.StringType()), T.StructField(FILE, T.StringType())]))
    return reduce(DataFrame.unionByName, parts, empty)


def _read_files(spark: SparkSession, path: str, files: list[str], header: str, columns: dict) -> DataFrame:
    """The records of the files that share a header."""
    names = header_names(header)
    # Fields go by position within one header; unwanted ones are read as text under names of their own.
    fields = [T.StructField(*columns[name]) if name in columns and name not in names[:k] else T.StructField(f"_other{k}", T.StringType())
              for k, name in enumerate(names)]
    rows = (spark.read.schema(T.StructType([*fields, T.StructField(RAW, T.StringType())]))
            .options(header=True, multiLine=True, quote='"', escape='"', mode="PERMISSIVE", columnNameOfCorruptRecord=RAW,
                     lineSep="\r\n" if header.endswith("\r") else "\n", enforceSchema=True)
            .csv(path).where(F.col("_metadata.file_path").isin(files)))
    text = [F.when(F.col(name) != "", F.col(name)).alias(name) if isinstance(kind, T.StringType) else F.col(name)
            for name, kind in columns.values()]
    return rows.select(*text, RAW, F.col("_metadata.file_path").alias(FILE))
