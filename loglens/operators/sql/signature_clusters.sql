-- Expected result in DuckDB SQL over the raw tables, for testing the Spark job of the same name.
WITH l AS (SELECT *, epoch_us(ts) AS us FROM app_logs),
se AS (SELECT *, upper(substr(sha256(CASE WHEN regexp_full_match(coalesce(message, ''), '[\t\n\x{0B}\f\r\x{85}\p{Z}]*') THEN NULL ELSE trim(regexp_replace(regexp_replace(regexp_replace(message, '\b[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\b', '<UUID>', 'g'), '\p{Nd}+', '<NUM>', 'g'), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')) END), 1, 16)) AS sig, CASE WHEN regexp_full_match(coalesce(message, ''), '[\t\n\x{0B}\f\r\x{85}\p{Z}]*') THEN NULL ELSE trim(regexp_replace(regexp_replace(regexp_replace(message, '\b[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\b', '<UUID>', 'g'), '\p{Nd}+', '<NUM>', 'g'), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')) END AS tpl FROM l WHERE severity = 'ERROR')
SELECT service, sig AS error_signature, min(tpl) AS template, count(*) AS occurrence_count,
       count(DISTINCT message) AS distinct_messages, make_timestamp(min(us)) AS first_seen, make_timestamp(max(us)) AS last_seen
FROM se WHERE sig IS NOT NULL GROUP BY service, sig
