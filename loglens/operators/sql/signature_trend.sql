-- Expected result in DuckDB SQL over the raw tables, for testing the Spark job of the same name.
WITH l AS (SELECT *, epoch_us(ts) AS us FROM app_logs),
se AS (
  SELECT service, us,
         upper(substr(sha256(CASE WHEN regexp_full_match(coalesce(message, ''), '[\t\n\x{0B}\f\r\x{85}\p{Z}]*') THEN NULL ELSE trim(regexp_replace(regexp_replace(regexp_replace(message, '\b[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\b', '<UUID>', 'g'), '\p{Nd}+', '<NUM>', 'g'), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')) END), 1, 16)) AS sig
  FROM l WHERE severity = 'ERROR'),
h AS (
  SELECT service, sig, (us // 3600000000) * 3600000000 AS h_us, count(*) AS occurrence_count
  FROM se WHERE sig IS NOT NULL GROUP BY service, sig, h_us),
f AS (SELECT *, min(h_us) OVER (PARTITION BY service, sig) AS first_us FROM h)
SELECT service, sig AS error_signature, make_timestamp(h_us) AS hour, occurrence_count,
       make_timestamp(first_us) AS first_hour, h_us = first_us AS is_first_hour
FROM f
