-- Expected result in DuckDB SQL over the raw tables, for testing the Spark job of the same name.
-- Refresh instants are multiples of 30 seconds; a row counts in every refresh e with e - 1 h < ts < e.
WITH l AS (SELECT *, epoch_us(ts) AS us FROM app_logs),
e AS (
  SELECT DISTINCT ((us // 30000000) + k) * 30000000 AS e_us FROM l, range(0, 122) AS r(k)),
w AS (
  SELECT e.e_us, count(*) AS total_logs, count(*) FILTER (WHERE severity = 'ERROR') AS total_errors,
         avg(CAST(latency_ms AS DOUBLE)) AS avg_latency
  FROM e JOIN l ON l.us > e.e_us - 3600000000 AND l.us < e.e_us GROUP BY e.e_us)
SELECT make_timestamp(e_us) AS refresh_at, total_logs, total_errors,
       CAST(total_errors AS DOUBLE) / CAST(total_logs AS DOUBLE) AS error_rate, avg_latency
FROM w
