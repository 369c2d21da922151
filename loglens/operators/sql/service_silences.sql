-- Expected result in DuckDB SQL over the raw tables, for testing the Spark job of the same name.
WITH present AS (SELECT epoch_us(max(ts)) AS as_of FROM app_logs),
seen AS (SELECT service, epoch_us(ts) AS us, count(*) AS n FROM app_logs GROUP BY ALL),
gaps AS (
  SELECT service, us, lead(us) OVER (PARTITION BY service ORDER BY us) AS next_us,
         CAST(sum(n) OVER (PARTITION BY service ORDER BY us RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW) AS BIGINT) AS usual_rows
  FROM seen),
due AS (SELECT *, CAST(coalesce(next_us, as_of) - us AS HUGEINT) * usual_rows AS row_micros FROM gaps, present)
SELECT service, make_timestamp(us) AS last_seen, make_timestamp(next_us) AS resumed_at, usual_rows,
       CAST(row_micros AS DOUBLE) / 86400000000 AS expected_rows
FROM due WHERE row_micros >= 864000000000
