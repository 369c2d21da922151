-- Expected result in DuckDB SQL over the raw tables, for testing the Spark job of the same name.
SELECT make_timestamp(epoch_us(ts)) AS ts, service, severity, status_code, latency_ms, error_signature, message,
       trace_id, request_path, env, deploy_id, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS log_date
FROM app_logs
