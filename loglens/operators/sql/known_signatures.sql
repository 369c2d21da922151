-- Expected result in DuckDB SQL over the raw tables, for testing the Spark job of the same name.
-- The evaluation instant is one minute after the busiest error minute of any single service.
WITH l AS (SELECT *, epoch_us(ts) AS us FROM app_logs),
p AS (
  SELECT m + 60000000 AS as_of FROM (
    SELECT service, (us // 60000000) * 60000000 AS m, count(*) AS n
    FROM l WHERE severity = 'ERROR' GROUP BY service, m
    ORDER BY n DESC, m, service LIMIT 1) AS peak),
se AS (SELECT *, upper(substr(sha256(CASE WHEN regexp_full_match(coalesce(message, ''), '[\t\n\x{0B}\f\r\x{85}\p{Z}]*') THEN NULL ELSE trim(regexp_replace(regexp_replace(regexp_replace(message, '\b[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\b', '<UUID>', 'g'), '\p{Nd}+', '<NUM>', 'g'), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')) END), 1, 16)) AS sig, CASE WHEN regexp_full_match(coalesce(message, ''), '[\t\n\x{0B}\f\r\x{85}\p{Z}]*') THEN NULL ELSE trim(regexp_replace(regexp_replace(regexp_replace(message, '\b[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\b', '<UUID>', 'g'), '\p{Nd}+', '<NUM>', 'g'), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')) END AS tpl FROM l WHERE severity = 'ERROR')
SELECT DISTINCT service, sig AS error_signature
FROM se, p WHERE sig IS NOT NULL AND us >= as_of - 86400000000 AND us < as_of - 600000000
