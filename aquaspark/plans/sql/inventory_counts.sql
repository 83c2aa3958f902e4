-- Matching records per site and characteristic with the station's stored location and cell.
WITH counts AS (SELECT site_id, characteristic, count(*) AS result_count FROM wq_results WHERE media IN ('Water', 'water') AND characteristic IN (SELECT char_name FROM param_crosswalk WHERE parameter IN ('temperature', 'conductivity')) AND (regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(start_date, '%Y-%m-%d') IS NOT NULL) AND start_date >= '2000-01-01' AND start_date <= '2020-12-31' AND site_id IN (SELECT site_id FROM wq_stations WHERE site_type = 'Stream') GROUP BY ALL)
SELECT c.site_id, c.characteristic, s.lon, s.lat, s.datum, CASE WHEN s.lon BETWEEN -180 AND 180 AND s.lat BETWEEN -90 AND 90 THEN CAST(CAST(least(floor((s.lat + 90.0) / 2.0), 89) * 180 + least(floor((s.lon + 180.0) / 2.0), 179) + 1 AS BIGINT) AS VARCHAR) END AS grid_id, c.result_count
FROM counts c LEFT JOIN wq_stations s ON c.site_id = s.site_id
