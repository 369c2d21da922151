-- Expected result in DuckDB SQL over the raw tables, for testing the Spark job of the same name: all pairs of incidents compared.
WITH now_p AS (SELECT epoch_us(max(updated_at)) AS now_us FROM incident_store),
cur AS (
  SELECT id, coalesce(service, 'unknown') AS service, ai_summary, ai_root_cause, ai_steps,
         coalesce(epoch_us(start_ts), now_us - 300000000) AS start_us, coalesce(epoch_us(end_ts), now_us) AS end_us
  FROM incident_store, now_p),
l AS (SELECT service, epoch_us(ts) AS us, upper(substr(sha256(CASE WHEN regexp_full_match(coalesce(message, ''), '[\t\n\x{0B}\f\r\x{85}\p{Z}]*') THEN NULL ELSE trim(regexp_replace(regexp_replace(regexp_replace(message, '\b[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\b', '<UUID>', 'g'), '\p{Nd}+', '<NUM>', 'g'), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')) END), 1, 16)) AS sig FROM app_logs WHERE severity = 'ERROR'),
s AS (SELECT DISTINCT cur.id, l.sig FROM cur JOIN l ON l.service = cur.service AND l.us >= cur.start_us AND l.us <= cur.end_us WHERE l.sig IS NOT NULL),
n AS (SELECT id, count(*) AS n FROM s GROUP BY id),
pairs AS (
  SELECT a.id, b.id AS past_id, b.start_us, count(*) AS shared
  FROM cur AS a JOIN cur AS b ON a.service = b.service AND b.end_us < a.start_us AND coalesce(b.ai_summary, '') <> ''
  JOIN s AS x ON x.id = a.id JOIN s AS y ON y.id = b.id AND x.sig = y.sig GROUP BY ALL),
r AS (
  SELECT pairs.id, past_id, CAST(shared AS DOUBLE) / (na.n + nb.n - shared) AS similarity, shared, start_us
  FROM pairs JOIN n AS na ON na.id = pairs.id JOIN n AS nb ON nb.id = past_id),
k AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY similarity DESC, start_us DESC, past_id) AS rank FROM r)
SELECT k.id, CAST(rank AS INTEGER) AS rank, past_id, similarity, shared AS shared_signatures, ai_summary AS past_summary, ai_root_cause AS past_root_cause, ai_steps AS past_steps
FROM k JOIN cur ON cur.id = past_id WHERE rank <= 3
