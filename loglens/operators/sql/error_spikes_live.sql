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
s AS (
  SELECT r.*, CAST(error_count AS DOUBLE) / CAST(total_requests AS DOUBLE) AS cur, b.rate
  FROM r LEFT JOIN b USING (service))
SELECT service, make_timestamp((mn // 60000000) * 60000000) AS window_start, make_timestamp((mx // 60000000) * 60000000) AS window_end,
       error_count, total_requests, cur AS current_error_rate,
       coalesce(rate, CAST(0 AS DOUBLE)) AS baseline_error_rate, 'ERROR_SPIKE' AS anomaly_type
FROM s
WHERE error_count >= 3
  AND (cur >= coalesce(rate, CAST(0.01 AS DOUBLE)) * CAST(2 AS DOUBLE)
       OR (coalesce(rate, CAST(0 AS DOUBLE)) < CAST(0.05 AS DOUBLE) AND cur >= CAST(0.15 AS DOUBLE)))
ORDER BY error_count DESC, service
