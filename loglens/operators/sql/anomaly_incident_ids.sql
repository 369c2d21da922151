-- Expected result in DuckDB SQL over the raw tables, for testing the Spark job of the same name.
-- The evaluation instant is one minute after the busiest error minute of any single service.
WITH l AS (SELECT *, epoch_us(ts) AS us FROM app_logs),
p AS (
  SELECT m + 60000000 AS as_of FROM (
    SELECT service, (us // 60000000) * 60000000 AS m, count(*) AS n
    FROM l WHERE severity = 'ERROR' GROUP BY service, m
    ORDER BY n DESC, m, service LIMIT 1) AS peak),
r AS (
  SELECT service, count(*) AS total_requests, count(*) FILTER (WHERE severity = 'ERROR') AS error_count,
         min(us) AS mn, max(us) AS mx
  FROM l, p WHERE us >= as_of - 300000000 AND us < as_of GROUP BY service),
b AS (
  SELECT service, CAST(count(*) FILTER (WHERE severity = 'ERROR') AS DOUBLE) / CAST(count(*) AS DOUBLE) AS rate
  FROM l, p WHERE us >= as_of - 3600000000 AND us < as_of - 300000000 GROUP BY service),
sp AS (
  SELECT r.*, CAST(error_count AS DOUBLE) / CAST(total_requests AS DOUBLE) AS cur, b.rate
  FROM r LEFT JOIN b USING (service)),
spikes AS (
  SELECT service, (mn // 60000000) * 60000000 AS ws_us, (mx // 60000000) * 60000000 AS we_us, error_count, total_requests,
         cur AS current_error_rate, coalesce(rate, CAST(0 AS DOUBLE)) AS baseline_error_rate
  FROM sp
  WHERE error_count >= 3
    AND (cur >= coalesce(rate, CAST(0.01 AS DOUBLE)) * CAST(2 AS DOUBLE)
         OR (coalesce(rate, CAST(0 AS DOUBLE)) < CAST(0.05 AS DOUBLE) AND cur >= CAST(0.15 AS DOUBLE)))),
lr AS (
  SELECT service, CAST(quantile_disc(latency_ms, 0.95) AS BIGINT) AS p95, count(*) AS n, min(us) AS mn
  FROM l, p WHERE us >= as_of - 300000000 AND us < as_of AND latency_ms IS NOT NULL GROUP BY service),
lb AS (
  SELECT service, CAST(quantile_disc(latency_ms, 0.95) AS BIGINT) AS bp
  FROM l, p WHERE us >= as_of - 3600000000 AND us < as_of - 300000000 AND latency_ms IS NOT NULL GROUP BY service),
slow AS (
  SELECT lr.service, (mn // 60000000) * 60000000 AS ws_us, p95 AS current_p95, coalesce(bp, 0) AS baseline_p95
  FROM lr LEFT JOIN lb USING (service) WHERE n >= 10 AND p95 >= coalesce(bp, 100) * 2),
se AS (SELECT *, upper(substr(sha256(CASE WHEN regexp_full_match(coalesce(message, ''), '[\t\n\x{0B}\f\r\x{85}\p{Z}]*') THEN NULL ELSE trim(regexp_replace(regexp_replace(regexp_replace(message, '\b[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\b', '<UUID>', 'g'), '\p{Nd}+', '<NUM>', 'g'), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')) END), 1, 16)) AS sig FROM l WHERE severity = 'ERROR'),
rc AS (
  SELECT service, sig, count(*) AS occurrence_count, min(us) AS first_us
  FROM se, p WHERE sig IS NOT NULL AND us >= as_of - 600000000 AND us < as_of GROUP BY service, sig),
kn AS (
  SELECT DISTINCT service, sig FROM se, p
  WHERE sig IS NOT NULL AND us >= as_of - 86400000000 AND us < as_of - 600000000),
novel AS (
  SELECT rc.* FROM rc WHERE occurrence_count >= 3
    AND NOT EXISTS (SELECT 1 FROM kn WHERE kn.service = rc.service AND kn.sig = rc.sig)),
anomalies AS (
  SELECT service, ws_us, we_us, error_count, total_requests, current_error_rate, baseline_error_rate,
         'ERROR_SPIKE' AS anomaly_type, CAST(NULL AS BIGINT) AS current_p95, CAST(NULL AS BIGINT) AS baseline_p95,
         CAST(NULL AS VARCHAR) AS error_signature, CAST(NULL AS BIGINT) AS occurrence_count FROM spikes
  UNION ALL
  SELECT service, ws_us, NULL, 0, 0, CAST(0 AS DOUBLE), CAST(0 AS DOUBLE), 'LATENCY_SPIKE', current_p95, baseline_p95,
         NULL, NULL FROM slow
  UNION ALL
  SELECT service, first_us, NULL, 0, 0, CAST(0 AS DOUBLE), CAST(0 AS DOUBLE), 'NOVEL_SIGNATURE', NULL, NULL, sig,
         occurrence_count FROM novel),
graded AS (
  SELECT *,
         substr(sha256(service || '|' || strftime(make_timestamp(ws_us), '%Y-%m-%dT%H:%M:%S') || '.' || lpad(CAST(ws_us % 1000000 AS VARCHAR), 6, '0') || '0Z' || '|' || anomaly_type), 1, 16) AS id,
         CASE WHEN anomaly_type = 'ERROR_SPIKE' THEN
                CASE WHEN current_error_rate >= 0.5 THEN 'CRITICAL' WHEN current_error_rate >= 0.2 THEN 'WARNING' ELSE 'INFO' END
              WHEN anomaly_type = 'LATENCY_SPIKE' THEN
                CASE WHEN current_p95 >= 10000 THEN 'CRITICAL' WHEN current_p95 >= 5000 THEN 'WARNING' ELSE 'INFO' END
              ELSE 'WARNING' END AS severity
  FROM anomalies)
SELECT service, make_timestamp(ws_us) AS window_start, anomaly_type, error_signature, id FROM graded
