"""loglens: log ingestion, anomaly detection and incident analysis on Spark.

Every operator is a function from DataFrames to DataFrames. Storage is touched
only by ``loglens.sources`` and ``loglens.streaming``; ``loglens.jobs`` wires the
operators to a folder of tables with default parameters.
"""

__version__ = "0.1.0"
