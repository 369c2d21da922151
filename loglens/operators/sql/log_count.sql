-- Expected result in DuckDB SQL over the raw tables, for testing the Spark job of the same name.
SELECT count(*) AS log_count FROM app_logs
