-- Expected result in DuckDB SQL over the raw tables, for testing the Spark job of the same name.
-- The evaluation instant is one minute after the busiest error minute of any single service.
WITH l AS (SELECT *, epoch_us(ts) AS us FROM app_logs),
p AS (
  SELECT m + 60000000 AS as_of FROM (
    SELECT service, (us // 60000000) * 60000000 AS m, count(*) AS n
    FROM l WHERE severity = 'ERROR' GROUP BY service, m
    ORDER BY n DESC, m, service LIMIT 1) AS peak),
a AS (
  SELECT count(*) AS total_logs, count(*) FILTER (WHERE severity = 'ERROR') AS total_errors,
         avg(CAST(latency_ms AS DOUBLE)) AS avg_latency
  FROM l, p WHERE us > as_of - 3600000000 AND us < as_of),
r AS (SELECT *, CASE WHEN total_logs > 0 THEN CAST(total_errors AS DOUBLE) / CAST(total_logs AS DOUBLE) END AS error_rate FROM a)
SELECT total_logs, total_errors, error_rate, avg_latency,
       coalesce(round(error_rate * 100, 1), 0.0) AS error_rate_pct,
       coalesce(CAST(round(avg_latency) AS BIGINT), 0) AS avg_latency_ms,
       coalesce(error_rate > 0.1, false) AS high_error_rate
FROM r
