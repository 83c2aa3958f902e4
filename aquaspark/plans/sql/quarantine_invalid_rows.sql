-- Rows lacking a site, a characteristic or a valid date, with the first reason.
SELECT *, CASE WHEN site_id IS NULL THEN 'no_site' WHEN characteristic IS NULL THEN 'no_characteristic' ELSE 'bad_date' END AS reason
FROM wq_results WHERE site_id IS NULL OR characteristic IS NULL OR NOT coalesce((regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(start_date, '%Y-%m-%d') IS NOT NULL), false)
