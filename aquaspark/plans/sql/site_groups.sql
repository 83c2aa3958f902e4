-- Station ids in byte order, in groups of 500.
SELECT site_id, CAST(ceil(row_number() OVER (ORDER BY site_id) / 500) AS BIGINT) AS site_group
FROM (SELECT DISTINCT site_id FROM wq_stations WHERE site_id IS NOT NULL)
