-- Expected result in DuckDB SQL over the raw tables, for testing the Spark job of the same name.
WITH l AS (SELECT *, epoch_us(ts) AS us FROM app_logs),
span AS (SELECT (min(us) // 60000000) * 60000000 AS lo, (max(us) // 60000000) * 60000000 + 360000000 AS hi FROM l),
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
f AS (
  SELECT 'live' AS preset, * FROM s
  WHERE error_count >= 3 AND (cur >= coalesce(rate, 0.01) * CAST(2 AS DOUBLE) OR (coalesce(rate, 0) < CAST(0.05 AS DOUBLE) AND cur >= CAST(0.15 AS DOUBLE)))
  UNION ALL SELECT 'strict', * FROM s
  WHERE error_count >= 5 AND (cur >= coalesce(rate, 0) * CAST(3 AS DOUBLE) OR (coalesce(rate, 0) < CAST(0.05 AS DOUBLE) AND cur >= CAST(0.2 AS DOUBLE)))),
e AS (SELECT *, coalesce(tick - lag(tick) OVER (PARTITION BY preset, service ORDER BY tick) > 60000000, true) AS opens FROM f)
SELECT preset, service, count(*) AS firing_ticks, count(DISTINCT first_m) AS incidents, count(*) FILTER (WHERE opens) AS episodes,
       make_timestamp(min(tick)) AS first_tick, make_timestamp(max(tick)) AS last_tick
FROM e GROUP BY preset, service
