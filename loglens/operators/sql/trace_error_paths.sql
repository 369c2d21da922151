-- Expected result in DuckDB SQL over the raw tables, for testing the Spark job of the same name.
WITH l AS (SELECT DISTINCT * FROM app_logs WHERE trace_id <> ''),
s AS (
  SELECT *, coalesce(severity = 'ERROR', false) AS err,
         row_number() OVER (PARTITION BY trace_id ORDER BY ts, service, message, coalesce(severity = 'ERROR', false) DESC) AS n,
         CASE WHEN severity = 'ERROR' THEN upper(substr(sha256(CASE WHEN regexp_full_match(coalesce(message, ''), '[\t\n\x{0B}\f\r\x{85}\p{Z}]*') THEN NULL ELSE trim(regexp_replace(regexp_replace(regexp_replace(message, '\b[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\b', '<UUID>', 'g'), '\p{Nd}+', '<NUM>', 'g'), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')) END), 1, 16)) END AS sig
  FROM l)
SELECT trace_id, make_timestamp(min(epoch_us(ts))) AS started_at, list(service ORDER BY n) AS services, list(sig ORDER BY n) AS error_signatures,
       count(*) FILTER (WHERE err) AS error_count, min(n) FILTER (WHERE err) AS first_error_step,
       arg_min(service, n) FILTER (WHERE err) AS first_error_service, (list(sig ORDER BY n) FILTER (WHERE err))[1] AS first_error_signature
FROM s GROUP BY trace_id HAVING count(*) > 1
