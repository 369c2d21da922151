"""Small storage helpers on the session's Hadoop file system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, in ascending order; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in fs.listStatus(hpath) if f.isDirectory())


def read_parquet_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parquet at ``path`` with ``schema``; an empty frame when nothing was written there yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def append_version(df: DataFrame, path: str, version: int, partition_by: str | None = None) -> None:
    """Append rows tagged with ``version`` to an append-only table of evaluations.

    A replayed micro-batch appends rows equal to the first attempt's, which the
    latest-version view collapses, so nothing is ever rewritten or deleted.
    """
    from pyspark.sql import functions as F

    writer = df.withColumn("version", F.lit(version).cast("long")).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def latest_versions(spark: SparkSession, path: str, keys: list[str]) -> DataFrame | None:
    """Per key, the row of the highest version (the newest evaluation)."""
    from pyspark.sql import functions as F

    if not path_exists(spark, path):
        return None
    rows = spark.read.parquet(path)
    value_cols = [c for c in rows.columns if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col("version")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols if c != "version"])
