-- The 2-degree cell of each station's stored coordinates.
SELECT site_id, lon, lat, CASE WHEN lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 THEN CAST(CAST(least(floor((lat + 90.0) / 2.0), 89) * 180 + least(floor((lon + 180.0) / 2.0), 179) + 1 AS BIGINT) AS VARCHAR) END AS grid_id FROM wq_stations
