-- Expected result in DuckDB SQL over the raw tables, for testing the Spark job of the same name.
-- The evaluation instant is one minute after the busiest error minute of any single service.
WITH l AS (SELECT *, epoch_us(ts) AS us FROM app_logs),
p AS (
  SELECT m + 60000000 AS as_of FROM (
    SELECT service, (us // 60000000) * 60000000 AS m, count(*) AS n
    FROM l WHERE severity = 'ERROR' GROUP BY service, m
    ORDER BY n DESC, m, service LIMIT 1) AS peak),
r AS (
  SELECT service, CAST(quantile_disc(latency_ms, 0.95) AS BIGINT) AS p95,
         avg(CAST(latency_ms AS DOUBLE)) AS avg_latency, count(*) AS request_count,
         make_timestamp((min(us) // 60000000) * 60000000) AS window_start
  FROM l, p WHERE us >= as_of - 300000000 AND us < as_of AND latency_ms IS NOT NULL GROUP BY service),
b AS (
  SELECT service, CAST(quantile_disc(latency_ms, 0.95) AS BIGINT) AS bp,
         avg(CAST(latency_ms AS DOUBLE)) AS avg_latency, count(*) AS request_count,
         make_timestamp((min(us) // 60000000) * 60000000) AS window_start
  FROM l, p WHERE us >= as_of - 3600000000 AND us < as_of - 300000000 AND latency_ms IS NOT NULL GROUP BY service)
SELECT r.service, r.window_start, r.p95 AS current_p95, coalesce(b.bp, 0) AS baseline_p95,
       r.request_count, 'LATENCY_SPIKE' AS anomaly_type
FROM r LEFT JOIN b USING (service)
WHERE r.request_count >= 10 AND r.p95 >= coalesce(b.bp, 100) * 2
ORDER BY current_p95 DESC, r.service
