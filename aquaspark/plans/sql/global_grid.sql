-- Cells of 2 by 2 degrees, west to east then south to north, with the stations in each.
WITH cells AS (
  SELECT i, j, j * 180 + i + 1 AS id FROM range(180) x(i), range(90) y(j)
),
placed AS (
  SELECT least(floor((lat + 90) / 2), 89) * 180 + least(floor((lon + 180) / 2), 179) + 1 AS id, count(*) AS n
  FROM wq_stations WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 GROUP BY 1
)
SELECT CAST(id AS VARCHAR) AS grid_id, CAST(2 * i - 180 AS DOUBLE) AS xmin, CAST(2 * j - 90 AS DOUBLE) AS ymin,
  CAST(2 * i - 178 AS DOUBLE) AS xmax, CAST(2 * j - 88 AS DOUBLE) AS ymax, coalesce(n, 0) AS n_stations
FROM cells LEFT JOIN placed USING (id)
