-- Expected result in DuckDB SQL over the raw tables, for testing the Spark job of the same name.
-- The evaluation instant is one minute after the busiest error minute of any single service.
WITH l AS (SELECT *, epoch_us(ts) AS us FROM app_logs),
p AS (
  SELECT m + 60000000 AS as_of FROM (
    SELECT service, (us // 60000000) * 60000000 AS m, count(*) AS n
    FROM l WHERE severity = 'ERROR' GROUP BY service, m
    ORDER BY n DESC, m, service LIMIT 1) AS peak)
SELECT service, count(*) AS total_requests, count(*) FILTER (WHERE severity = 'ERROR') AS error_count,
       CAST(count(*) FILTER (WHERE severity = 'ERROR') AS DOUBLE) / CAST(count(*) AS DOUBLE) AS error_rate
FROM l, p WHERE us >= as_of - 3600000000 AND us < as_of - 300000000
GROUP BY service
