-- Expected result in DuckDB SQL over the raw tables, for testing the Spark job of the same name.
WITH l AS (SELECT *, epoch_us(ts) AS us FROM app_logs)
SELECT service, make_timestamp((us // 3600000000) * 3600000000) AS hour, count(*) AS total_requests,
       count(*) FILTER (WHERE severity = 'ERROR') AS error_count,
       CAST(count(*) FILTER (WHERE severity = 'ERROR') AS DOUBLE) / CAST(count(*) AS DOUBLE) AS error_rate,
       CAST(quantile_disc(latency_ms, 0.95) AS BIGINT) AS p95
FROM l GROUP BY service, hour
