"""Each job with an expected-result SQL file must return the same rows as DuckDB over the same tables."""

import os

import pytest

from loglens import jobs
from tests.compare import assert_same, duckdb_rows, spark_rows
from tests.conftest import data_root

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "loglens", "operators", "sql")
NAMES = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


@pytest.mark.parametrize("extract", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_expected_sql(spark, name, extract):
    tables_dir = os.path.join(data_root(), extract)
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        sql = f.read()
    expected = duckdb_rows(tables_dir, sql)
    # Jobs that store their output have a writing variant returning the same rows.
    variants = [n for n in (name, f"{name}_stored", f"{name}_published") if hasattr(jobs, n)]
    for variant in variants:
        assert_same(spark_rows(getattr(jobs, variant)(spark, tables_dir)), expected)
