-- Units whose latest attempt in a run did not succeed.
SELECT run_id, site_id, characteristic, last_status, last_error, last_requested_at, attempts FROM (
  SELECT run_id, site_id, characteristic, status AS last_status, error_text AS last_error, requested_at AS last_requested_at,
    count(*) OVER (PARTITION BY run_id, site_id, characteristic) AS attempts,
    row_number() OVER (PARTITION BY run_id, site_id, characteristic ORDER BY requested_at DESC, attempt_id DESC) AS rn
  FROM fetch_log
) WHERE rn = 1 AND coalesce(lower(last_status) <> 'ok', true)
