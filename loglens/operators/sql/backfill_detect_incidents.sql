-- Expected result in DuckDB SQL over the raw tables, for testing the Spark job of the same name.
-- Error-spike detection replayed at every whole minute from the first stored row to one past the last.
WITH l AS (SELECT *, epoch_us(ts) AS us FROM app_logs),
span AS (SELECT (min(us) // 60000000) * 60000000 AS lo, (max(us) // 60000000) * 60000000 + 60000000 AS hi FROM l),
b AS (SELECT service, (us // 60000000) * 60000000 AS m, count(*) AS n, count(*) FILTER (WHERE severity = 'ERROR') AS e FROM l GROUP BY service, m),
t AS (
  SELECT DISTINCT b.service, b.m + k * 60000000 AS tick FROM b, range(1, 6) AS r(k), span
  WHERE b.m + k * 60000000 BETWEEN span.lo AND span.hi),
w AS (
  SELECT t.service, t.tick,
         sum(b.n) FILTER (WHERE b.m >= t.tick - 300000000) AS total_requests,
         sum(b.e) FILTER (WHERE b.m >= t.tick - 300000000) AS error_count,
         min(b.m) FILTER (WHERE b.m >= t.tick - 300000000) AS first_m,
         max(b.m) FILTER (WHERE b.m >= t.tick - 300000000) AS last_m,
         sum(b.n) FILTER (WHERE b.m < t.tick - 300000000) AS bn,
         sum(b.e) FILTER (WHERE b.m < t.tick - 300000000) AS be
  FROM t JOIN b ON b.service = t.service AND b.m >= t.tick - 3600000000 AND b.m < t.tick
  GROUP BY t.service, t.tick),
s AS (
  SELECT *, CAST(error_count AS DOUBLE) / CAST(total_requests AS DOUBLE) AS cur,
         CASE WHEN coalesce(bn, 0) > 0 THEN CAST(be AS DOUBLE) / CAST(bn AS DOUBLE) END AS rate
  FROM w WHERE total_requests > 0),
fired AS (
  SELECT * FROM s
  WHERE error_count >= 3
    AND (cur >= coalesce(rate, CAST(0.01 AS DOUBLE)) * CAST(2 AS DOUBLE)
         OR (coalesce(rate, CAST(0 AS DOUBLE)) < CAST(0.05 AS DOUBLE) AND cur >= CAST(0.15 AS DOUBLE)))),
ided AS (
  SELECT *, substr(sha256(service || '|' || strftime(make_timestamp(first_m), '%Y-%m-%dT%H:%M:%S') || '.' || lpad(CAST(first_m % 1000000 AS VARCHAR), 6, '0') || '0Z' || '|ERROR_SPIKE'), 1, 16) AS id,
         CASE WHEN cur >= 0.5 THEN 'CRITICAL' WHEN cur >= 0.2 THEN 'WARNING' ELSE 'INFO' END AS severity
  FROM fired),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY tick) AS rn FROM ided) AS x WHERE rn = 1)
SELECT id, make_timestamp(tick) AS first_tick, service, severity, 'ERROR_SPIKE' AS anomaly_type, make_timestamp(first_m) AS start_ts,
       make_timestamp(last_m) AS end_ts, CAST(error_count AS BIGINT) AS error_count, cur AS current_rate,
       coalesce(rate, CAST(0 AS DOUBLE)) AS baseline_rate, CAST(NULL AS BIGINT) AS current_p95,
       CAST(NULL AS VARCHAR) AS error_signature, CAST(NULL AS BIGINT) AS occurrence_count
FROM firsts WHERE id NOT IN (SELECT id FROM incident_store WHERE id IS NOT NULL)
