-- Expected result in DuckDB SQL over the raw tables, for testing the Spark job of the same name.
SELECT CAST(row_number() OVER (ORDER BY ts DESC, service, message, trace_id, severity NULLS LAST, status_code NULLS LAST,
         latency_ms NULLS LAST, error_signature NULLS LAST, request_path NULLS LAST, env NULLS LAST, deploy_id NULLS LAST) AS INTEGER) AS rank,
       make_timestamp(epoch_us(ts)) AS ts, service, severity, status_code, latency_ms, error_signature, message, trace_id, request_path, env, deploy_id
FROM app_logs
ORDER BY ts DESC, service, message, trace_id NULLS LAST, severity NULLS LAST, status_code NULLS LAST,
         latency_ms NULLS LAST, error_signature NULLS LAST, request_path NULLS LAST, env NULLS LAST, deploy_id NULLS LAST
LIMIT 5
