-- Results delivered in more than one version.
SELECT result_id, count(DISTINCT loaded_at) AS n_versions, count(*) AS n_rows, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
  count(DISTINCT coalesce(value, chr(0) || 'null')) > 1 AS value_changed
FROM wq_results GROUP BY result_id HAVING count(DISTINCT loaded_at) >= 2
