-- Attempts by outcome, rows received and units per fetch run.
SELECT run_id, count(*) AS attempts,
  count(*) FILTER (WHERE lower(status) = 'ok') AS n_ok, count(*) FILTER (WHERE lower(status) = 'empty') AS n_empty,
  count(*) FILTER (WHERE lower(status) = 'timeout') AS n_timeout, count(*) FILTER (WHERE lower(status) = 'error') AS n_error,
  count(*) FILTER (WHERE status IS NULL OR lower(status) NOT IN ('ok', 'empty', 'timeout', 'error')) AS n_other,
  CAST(coalesce(sum(n_rows) FILTER (WHERE lower(status) = 'ok'), 0) AS BIGINT) AS rows_received,
  count(DISTINCT (site_id, characteristic)) AS units
FROM fetch_log GROUP BY run_id
