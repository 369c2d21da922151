-- Expected result in DuckDB SQL over the raw tables, for testing the Spark job of the same name.
WITH now_p AS (SELECT epoch_us(max(updated_at)) AS now_us FROM incident_store),
cur AS (
  SELECT id, coalesce(service, 'unknown') AS service,
         coalesce(epoch_us(start_ts), now_us - 300000000) AS start_us, coalesce(epoch_us(end_ts), now_us) AS end_us
  FROM incident_store, now_p),
l AS (SELECT *, epoch_us(ts) AS us FROM app_logs),
pairs AS (
  SELECT cur.id, l.* FROM cur JOIN l ON l.service = cur.service AND l.us >= cur.start_us AND l.us <= cur.end_us),
g AS (
  SELECT id, message, upper(substr(sha256(CASE WHEN regexp_full_match(coalesce(message, ''), '[\t\n\x{0B}\f\r\x{85}\p{Z}]*') THEN NULL ELSE trim(regexp_replace(regexp_replace(regexp_replace(message, '\b[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\b', '<UUID>', 'g'), '\p{Nd}+', '<NUM>', 'g'), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')) END), 1, 16)) AS error_signature, status_code, request_path, count(*) AS count
  FROM pairs WHERE severity = 'ERROR' GROUP BY id, message, status_code, request_path),
r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY count DESC, message NULLS LAST, error_signature NULLS LAST,
                                status_code NULLS LAST, request_path NULLS LAST) AS rk FROM g),
tops AS (
  SELECT id, list(struct_pack(message := message, error_signature := error_signature, status_code := status_code,
                              request_path := request_path, count := count) ORDER BY rk) AS top_errors
  FROM r WHERE rk <= 10 GROUP BY id),
lat AS (
  SELECT id, avg(CAST(latency_ms AS DOUBLE)) AS avg_latency, CAST(quantile_disc(latency_ms, 0.5) AS BIGINT) AS p50,
         CAST(quantile_disc(latency_ms, 0.95) AS BIGINT) AS p95, CAST(quantile_disc(latency_ms, 0.99) AS BIGINT) AS p99
  FROM pairs WHERE latency_ms IS NOT NULL GROUP BY id)
SELECT cur.id, cur.service, make_timestamp(start_us) AS start_ts, make_timestamp(end_us) AS end_ts,
       CASE WHEN tops.top_errors IS NULL THEN [] ELSE tops.top_errors END AS top_errors,
       struct_pack(avg_latency := coalesce(lat.avg_latency, CAST(0 AS DOUBLE)), p50 := coalesce(lat.p50, 0),
                   p95 := coalesce(lat.p95, 0), p99 := coalesce(lat.p99, 0)) AS latency
FROM cur LEFT JOIN tops ON tops.id = cur.id LEFT JOIN lat ON lat.id = cur.id
