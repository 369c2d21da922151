-- Expected result in DuckDB SQL over the raw tables, for testing the Spark job of the same name.
WITH now_p AS (SELECT epoch_us(max(updated_at)) AS now_us FROM incident_store),
cur AS (
  SELECT id, status, coalesce(severity, 'WARNING') AS severity, coalesce(service, 'unknown') AS service,
         coalesce(epoch_us(start_ts), now_us - 300000000) AS start_us, coalesce(epoch_us(end_ts), now_us) AS end_us,
         impacted_services, coalesce(error_count, 0) AS error_count, coalesce(baseline_rate, 0.0) AS baseline_rate,
         coalesce(current_rate, 0.0) AS current_rate, coalesce(anomaly_type, 'ERROR_SPIKE') AS anomaly_type,
         ai_status, ai_summary, ai_root_cause, ai_steps, confidence, created_at, updated_at, debugging_queries, ai_raw_response
  FROM incident_store, now_p)
SELECT id, status, severity, service, make_timestamp(start_us) AS start_ts, make_timestamp(end_us) AS end_ts, impacted_services,
       error_count, baseline_rate, current_rate, anomaly_type, ai_status, ai_summary, ai_root_cause, ai_steps,
       confidence, make_timestamp(epoch_us(created_at)) AS created_at, make_timestamp(epoch_us(updated_at)) AS updated_at, debugging_queries, ai_raw_response
FROM cur
