-- Expected result in DuckDB SQL over the raw tables, for testing the Spark job of the same name.
WITH l AS (SELECT *, epoch_us(ts) AS us FROM app_logs),
r AS (SELECT service, deploy_id, min(us) AS f FROM l WHERE deploy_id <> '' GROUP BY service, deploy_id),
b AS (
  SELECT r.service, r.deploy_id, count(*) AS n, avg(CASE WHEN severity = 'ERROR' THEN 1.0 ELSE 0.0 END) AS rate,
         CAST(quantile_disc(latency_ms, 0.95) AS BIGINT) AS p95
  FROM r JOIN l ON l.service = r.service AND us >= f - 3600000000 AND us < f GROUP BY ALL),
a AS (
  SELECT r.service, r.deploy_id, count(*) AS n, avg(CASE WHEN severity = 'ERROR' THEN 1.0 ELSE 0.0 END) AS rate,
         CAST(quantile_disc(latency_ms, 0.95) AS BIGINT) AS p95
  FROM r JOIN l ON l.service = r.service AND us >= f AND us < f + 3600000000 GROUP BY ALL),
i AS (
  SELECT r.service, r.deploy_id, list(DISTINCT id ORDER BY id) AS ids
  FROM r JOIN incident_store s ON s.service = r.service AND epoch_us(start_ts) >= f AND epoch_us(start_ts) < f + 3600000000 GROUP BY ALL)
SELECT r.service, r.deploy_id, make_timestamp(f) AS first_seen,
       coalesce(b.n, 0) AS before_requests, b.rate AS before_error_rate, b.p95 AS before_p95,
       coalesce(a.n, 0) AS after_requests, a.rate AS after_error_rate, a.p95 AS after_p95, coalesce(ids, []) AS incident_ids
FROM r LEFT JOIN b USING (service, deploy_id) LEFT JOIN a USING (service, deploy_id) LEFT JOIN i USING (service, deploy_id)
