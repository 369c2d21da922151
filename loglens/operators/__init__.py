"""Operators: functions from DataFrames to DataFrames, one per step of the pipelines."""
