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
                                status_code NULLS LAST, request_path NULLS LAST) AS rk FROM g)
SELECT cur.id, coalesce(string_agg('  - [' || CAST(r.count AS VARCHAR) || 'x] (HTTP ' || coalesce(CAST(r.status_code AS VARCHAR), '')
                                   || ') ' || substr(r.message, 1, 100), chr(10) ORDER BY r.rk), '') AS digest
FROM cur LEFT JOIN r ON r.id = cur.id AND r.rk <= 5
GROUP BY cur.id
