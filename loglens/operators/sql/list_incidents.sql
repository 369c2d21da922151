-- Expected result in DuckDB SQL over the raw tables, for testing the Spark job of the same name.
SELECT CAST(row_number() OVER (ORDER BY start_ts DESC, id DESC) AS INTEGER) AS rank, id, status, severity, service, make_timestamp(epoch_us(start_ts)) AS start_ts, make_timestamp(epoch_us(end_ts)) AS end_ts, impacted_services, error_count, baseline_rate, current_rate, anomaly_type, ai_status, ai_summary, ai_root_cause, ai_steps, confidence, make_timestamp(epoch_us(created_at)) AS created_at, make_timestamp(epoch_us(updated_at)) AS updated_at, debugging_queries, ai_raw_response
FROM incident_store WHERE start_ts IS NOT NULL
ORDER BY start_ts DESC, id DESC LIMIT 50
