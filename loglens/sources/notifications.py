"""Incident notification sink: one JSON document per line."""

from pyspark.sql import DataFrame


def write_notifications(notifications: DataFrame, path: str, column: str = "payload") -> None:
    notifications.select(column).write.mode("append").text(path)
