-- Expected result in DuckDB SQL over the raw tables, for testing the Spark job of the same name.
-- Ticks run over every whole minute from the first stored row to one past the last.
WITH l AS (SELECT *, epoch_us(ts) AS us FROM app_logs),
span AS (SELECT (min(us) // 60000000) * 60000000 AS lo, (max(us) // 60000000) * 60000000 + 60000000 AS hi FROM l),
se AS (SELECT service, us, upper(substr(sha256(CASE WHEN regexp_full_match(coalesce(message, ''), '[\t\n\x{0B}\f\r\x{85}\p{Z}]*') THEN NULL ELSE trim(regexp_replace(regexp_replace(regexp_replace(message, '\b[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\b', '<UUID>', 'g'), '\p{Nd}+', '<NUM>', 'g'), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')) END), 1, 16)) AS sig FROM l WHERE severity = 'ERROR'),
sg AS (SELECT * FROM se WHERE sig IS NOT NULL),
b AS (SELECT DISTINCT service, sig, (us // 60000000) * 60000000 AS m FROM sg),
t AS (
  SELECT DISTINCT b.service, b.sig, b.m + k * 60000000 AS tick FROM b, range(1, 11) AS r(k), span
  WHERE b.m + k * 60000000 BETWEEN span.lo AND span.hi),
rc AS (
  SELECT t.service, t.sig, t.tick, count(*) AS occurrence_count, min(sg.us) AS first_us
  FROM t JOIN sg ON sg.service = t.service AND sg.sig = t.sig AND sg.us >= t.tick - 600000000 AND sg.us < t.tick
  GROUP BY t.service, t.sig, t.tick)
SELECT make_timestamp(tick) AS tick, service, sig AS error_signature, occurrence_count, make_timestamp(first_us) AS window_start
FROM rc
WHERE occurrence_count >= 3
  AND NOT EXISTS (SELECT 1 FROM sg x WHERE x.service = rc.service AND x.sig = rc.sig
                  AND x.us >= rc.tick - 86400000000 AND x.us < rc.tick - 600000000)
