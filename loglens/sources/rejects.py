"""Quarantine of messages that cannot be stored."""

from pyspark.sql import DataFrame


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Append rejected messages (raw body and reason) to a Parquet table."""
    rejects.write.mode("append").option("compression", "zstd").parquet(path)
