-- Days from sampling to arrival per organization and sample year.
WITH d AS (
  SELECT org_id, CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) AS sd, CAST(timezone('UTC', loaded_at) AS DATE) AS ld
  FROM wq_results WHERE (regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(start_date, '%Y-%m-%d') IS NOT NULL)
)
SELECT org_id, CAST(year(sd) AS INTEGER) AS sample_year, count(*) AS n_records, count(*) FILTER (WHERE ld - sd > 365) AS n_late,
  CAST(quantile_disc(ld - sd, 0.5) AS INTEGER) AS median_lag_days, CAST(max(ld - sd) AS INTEGER) AS max_lag_days
FROM d GROUP BY ALL
