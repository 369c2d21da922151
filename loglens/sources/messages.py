"""Pushed messages from files, as a batch or a stream, in the push-request shape.

Parquet holds (request_id, received_at, body) rows. Text holds one push body per line
(for example JSON lines exported from a broker); such rows get ``received_at`` null and
a ``request_id`` hashed from the file and line text, so each line keeps one id across
re-reads while every operator downstream only needs ``body``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens import schemas
from loglens.streaming.sources import parquet_stream


def read_messages(spark: SparkSession, path: str, stream: bool = False, fmt: str = "parquet",
                  files_per_trigger: int | None = None) -> DataFrame:
    if fmt == "parquet":
        if stream:
            return parquet_stream(spark, path, schemas.PUSH_REQUEST_SCHEMA, files_per_trigger)
        return spark.read.schema(schemas.PUSH_REQUEST_SCHEMA).parquet(path)
    if fmt != "text":
        raise ValueError(f"unsupported message format {fmt!r}")
    reader = spark.readStream if stream else spark.read
    if stream and files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    lines = reader.text(path)
    return lines.select(
        F.xxhash64(F.input_file_name(), F.col("value")).alias("request_id"),
        F.lit(None).cast("timestamp").alias("received_at"),
        F.col("value").alias("body"),
    )
