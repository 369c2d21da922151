-- Expected result in DuckDB SQL over the raw tables, for testing the Spark job of the same name.
-- Incident windows take the analysis defaults; "now" is the latest update in the store.
WITH now_p AS (SELECT epoch_us(max(updated_at)) AS now_us FROM incident_store),
cur AS (
  SELECT id, coalesce(service, 'unknown') AS service,
         coalesce(epoch_us(start_ts), now_us - 300000000) // 60000000 AS s,
         coalesce(epoch_us(end_ts), now_us) // 60000000 AS e
  FROM incident_store, now_p),
m AS (SELECT id, service, s, unnest(generate_series(s - 60, e)) AS idx FROM cur WHERE s <= e),
b AS (
  SELECT service, epoch_us(ts) // 60000000 AS idx, count(*) AS n, count(*) FILTER (WHERE severity = 'ERROR') AS en
  FROM app_logs GROUP BY service, idx)
SELECT m.id, make_timestamp(m.idx * 60000000) AS minute, coalesce(b.n, 0) AS total_requests,
       coalesce(b.en, 0) AS error_count, m.idx >= m.s AS in_window
FROM m LEFT JOIN b ON b.service = m.service AND b.idx = m.idx
