-- Expected result in DuckDB SQL over the raw tables, for testing the Spark job of the same name.
WITH now_p AS (SELECT epoch_us(max(updated_at)) AS now_us FROM incident_store),
cur AS (
  SELECT id, status, coalesce(severity, 'WARNING') AS severity, coalesce(service, 'unknown') AS service,
         coalesce(epoch_us(start_ts), now_us - 300000000) AS start_us, coalesce(epoch_us(end_ts), now_us) AS end_us,
         impacted_services, coalesce(error_count, 0) AS error_count, coalesce(baseline_rate, 0.0) AS baseline_rate,
         coalesce(current_rate, 0.0) AS current_rate, coalesce(anomaly_type, 'ERROR_SPIKE') AS anomaly_type,
         ai_status, ai_summary, ai_root_cause, ai_steps, confidence, created_at, updated_at, debugging_queries, ai_raw_response
  FROM incident_store, now_p),
l AS (SELECT *, epoch_us(ts) AS us FROM app_logs),
pairs AS (
  SELECT cur.id, l.* FROM cur JOIN l ON l.service = cur.service AND l.us >= cur.start_us AND l.us <= cur.end_us),
s AS (
  SELECT id, avg(CAST(latency_ms AS DOUBLE)) AS avg_latency, CAST(quantile_disc(latency_ms, 0.5) AS BIGINT) AS p50,
         CAST(quantile_disc(latency_ms, 0.95) AS BIGINT) AS p95, CAST(quantile_disc(latency_ms, 0.99) AS BIGINT) AS p99
  FROM pairs WHERE latency_ms IS NOT NULL GROUP BY id)
SELECT cur.id, coalesce(avg_latency, 0.0) AS avg_latency, coalesce(p50, 0) AS p50, coalesce(p95, 0) AS p95, coalesce(p99, 0) AS p99
FROM cur LEFT JOIN s USING (id)
