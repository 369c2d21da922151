"""Reading the raw tables of a table folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens import schemas

TABLE_SCHEMAS = {
    "app_logs": schemas.LOG_SCHEMA,
    "log_push_requests": schemas.PUSH_REQUEST_SCHEMA,
    "incident_push_requests": schemas.PUSH_REQUEST_SCHEMA,
    "incident_store": schemas.INCIDENT_SCHEMA,
    "model_replies": schemas.MODEL_REPLY_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, so no schema is inferred from the files."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def app_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "app_logs")


def log_push_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_push_requests")


def incident_push_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incident_push_requests")


def incident_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incident_store")


def model_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_replies")
