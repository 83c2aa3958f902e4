-- Result site ids with no station row.
SELECT site_id, count(*) AS n_records, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM wq_results r WHERE NOT EXISTS (SELECT 1 FROM wq_stations s WHERE s.site_id = r.site_id) GROUP BY site_id
