-- Expected result in DuckDB SQL over the raw tables, for testing the Spark job of the same name.
WITH l AS (SELECT *, epoch_us(ts) AS us FROM app_logs)
SELECT service, make_timestamp((us // 60000000) * 60000000) AS minute, count(*) AS total_requests,
       count(*) FILTER (WHERE severity = 'ERROR') AS error_count, count(latency_ms) AS latency_count,
       sum(latency_ms) AS latency_sum
FROM l GROUP BY service, minute
