-- Units added, removed, changed or the same between the snapshot before 2024 and the whole table,
-- compared as exact multisets of rows.
WITH cells AS (SELECT site_id, CASE WHEN lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 THEN
         CAST(CAST(least(floor((lat + 90.0) / 2.0), 89) * 180 + least(floor((lon + 180.0) / 2.0), 179) + 1 AS BIGINT) AS VARCHAR) END AS grid_id FROM wq_stations),
placed AS (SELECT r.*, c.grid_id FROM wq_results r JOIN cells c USING (site_id) WHERE c.grid_id IS NOT NULL),
o AS (SELECT * FROM placed WHERE loaded_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'),
no AS (SELECT grid_id, characteristic, count(*) AS n FROM o GROUP BY ALL),
nn AS (SELECT grid_id, characteristic, count(*) AS n FROM placed GROUP BY ALL),
diff AS (
  SELECT DISTINCT grid_id, characteristic FROM (
    (SELECT * FROM placed EXCEPT ALL SELECT * FROM o) UNION ALL (SELECT * FROM o EXCEPT ALL SELECT * FROM placed)))
SELECT coalesce(nn.grid_id, no.grid_id) AS grid_id, coalesce(nn.characteristic, no.characteristic) AS characteristic,
  CASE WHEN no.n IS NULL THEN 'added' WHEN nn.n IS NULL THEN 'removed'
       WHEN EXISTS (SELECT 1 FROM diff d WHERE d.grid_id = coalesce(nn.grid_id, no.grid_id) AND d.characteristic IS NOT DISTINCT FROM coalesce(nn.characteristic, no.characteristic)) THEN 'changed' ELSE 'same' END AS status,
  coalesce(no.n, 0) AS n_old, coalesce(nn.n, 0) AS n_new
FROM no FULL JOIN nn ON no.grid_id = nn.grid_id AND no.characteristic IS NOT DISTINCT FROM nn.characteristic
