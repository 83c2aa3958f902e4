-- Raw rows matching the default request.
SELECT * FROM wq_results WHERE media IN ('Water', 'water') AND characteristic IN (SELECT char_name FROM param_crosswalk WHERE parameter IN ('temperature', 'conductivity')) AND (regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(start_date, '%Y-%m-%d') IS NOT NULL) AND start_date >= '2000-01-01' AND start_date <= '2020-12-31' AND site_id IN (SELECT site_id FROM wq_stations WHERE site_type = 'Stream')
