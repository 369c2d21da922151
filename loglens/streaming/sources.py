"""Streaming sources over Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def exact_file_glob(path: str) -> str:
    """A glob matching exactly ``path``, so a file source can watch a single Parquet file."""
    head, name = os.path.split(path.rstrip("/"))
    return f"{head}/[{name[0]}]{name[1:]}"


def parquet_stream(spark: SparkSession, path: str, schema: StructType, files_per_trigger: int | None = None) -> DataFrame:
    """Rows of Parquet files at ``path`` (a folder, or one file) as a stream, in file order."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    target = path if os.path.isdir(path) or "://" in path else exact_file_glob(path)
    return reader.parquet(target)
