-- Expected result in DuckDB SQL over the raw tables, for testing the Spark job of the same name.
-- Ticks run over every whole minute from the first stored row to one past the last.
WITH l AS (SELECT *, epoch_us(ts) AS us FROM app_logs),
span AS (SELECT (min(us) // 60000000) * 60000000 AS lo, (max(us) // 60000000) * 60000000 + 60000000 AS hi FROM l),
lat AS (SELECT service, us, latency_ms FROM l WHERE latency_ms IS NOT NULL),
b AS (SELECT DISTINCT service, (us // 60000000) * 60000000 AS m FROM lat),
t AS (
  SELECT DISTINCT b.service, b.m + k * 60000000 AS tick FROM b, range(1, 6) AS r(k), span
  WHERE b.m + k * 60000000 BETWEEN span.lo AND span.hi),
rs AS (
  SELECT t.service, t.tick, quantile_disc(lat.latency_ms, 0.95) AS p95, count(*) AS n, min(lat.us) AS mn
  FROM t JOIN lat ON lat.service = t.service AND lat.us >= t.tick - 300000000 AND lat.us < t.tick
  GROUP BY t.service, t.tick),
bs AS (
  SELECT t.service, t.tick, quantile_disc(lat.latency_ms, 0.95) AS bp
  FROM t JOIN lat ON lat.service = t.service AND lat.us >= t.tick - 3600000000 AND lat.us < t.tick - 300000000
  GROUP BY t.service, t.tick)
SELECT make_timestamp(rs.tick) AS tick, rs.service, make_timestamp((mn // 60000000) * 60000000) AS window_start, CAST(p95 AS BIGINT) AS current_p95,
       coalesce(CAST(bp AS BIGINT), 0) AS baseline_p95, n AS request_count
FROM rs LEFT JOIN bs ON bs.service = rs.service AND bs.tick = rs.tick
WHERE n >= 10 AND p95 >= coalesce(bp, 100) * 2
